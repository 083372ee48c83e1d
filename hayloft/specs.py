"""Declarative table definitions: columns, types and constraints.

Parquet does not support constraints, so each table is defined once here and the loads,
quality checks and storage schemas are all derived from that definition.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import DataType, StringType, StructField, StructType

Columns = Mapping[str, Column]


class Default(Enum):
    """Default values that are resolved at run time."""

    RUN_DATE = "run date"


class ForeignKeyTarget(NamedTuple):
    """The target of a foreign key."""

    table: str
    column: str


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    `above` and `at_least` are exclusive and inclusive lower bounds. A `generated` column is
    computed from other columns and a `bookkeeping` column is populated by the load, so
    neither appears in feeds.
    """

    name: str
    type: DataType = StringType()
    max_length: int | None = None
    required: bool = True
    unique: bool = False
    allowed: tuple[str, ...] = ()
    above: int | None = None
    at_least: int | None = None
    parent: ForeignKeyTarget | None = None
    default: object = None
    generated: Callable[[Columns], Column] | None = None
    bookkeeping: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


@dataclass(frozen=True)
class RowRule:
    """A multi-column constraint. `broken` is true for violations, which `problem` describes."""

    problem: str
    broken: Callable[[Columns], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is the primary key.

    Compaction sorts the table by `cluster_by`, which lets scans that filter on those columns
    skip most files. This data skipping replaces an index.
    """

    name: str
    fields: tuple[Field, ...]
    rules: tuple[RowRule, ...] = ()
    short_name: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def label(self) -> str:
        """The table's display name in audits."""
        return self.short_name or self.name

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def feed_fields(self) -> list[Field]:
        """The fields that a feed supplies, in file order."""
        return [
            field
            for field in self.fields
            if not field.generated and not field.bookkeeping
        ]

    @property
    def feed_columns(self) -> list[str]:
        return [field.name for field in self.feed_fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parent_tables(self) -> set[str]:
        """The other tables referenced by this table's foreign keys."""
        return {field.parent.table for field in self.foreign_keys} - {self.name}

    @property
    def self_references(self) -> list[Field]:
        """The self-referencing foreign keys."""
        return [field for field in self.foreign_keys if field.parent.table == self.name]

    @property
    def unique_columns(self) -> list[str]:
        """The alternate keys."""
        return [field.name for field in self.fields if field.unique]
