"""Row-level constraints: types, required columns, enumerations, ranges and row rules.

Each check turns a `TableSpec` into `Violation` conditions. Loads combine them into one reason
per rejected record and quality reports list them individually, so the two always agree.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.functions.parsing import parse_text
from hayloft.operators.frames import select_evaluated_once
from hayloft.specs import Columns, Default, Field, TableSpec

MALFORMED = "malformed"
UNKNOWN_PARENT = "unknown_parent"


@dataclass(frozen=True)
class Violation:
    """A condition that makes a row invalid. A null in `found` passes, as in an SQL constraint."""

    problem: str
    found: Column
    column: str | None = None
    text: Column | None = None

    @property
    def reason(self) -> str:
        return f"{self.column}: {self.problem}" if self.column else self.problem


@dataclass(frozen=True)
class Record:
    """A row to validate, with each field's raw (`given`) and parsed (`typed`) value."""

    spec: TableSpec
    given: Columns
    typed: Columns

    @classmethod
    def of_texts(cls, spec: TableSpec, raw_cols: Columns) -> "Record":
        """Build a record by parsing raw string columns."""
        return cls(
            spec,
            raw_cols,
            {f.name: parse_field(f, raw_cols[f.name]) for f in spec.feed_fields},
        )

    @classmethod
    def of_columns(cls, spec: TableSpec) -> "Record":
        """Build a record from the columns named after its fields, without parsing."""
        columns = {name: F.col(name) for name in spec.feed_columns}
        return cls(spec, columns, columns)

    def fault(self, problem: str, field: Field, condition: Column) -> Violation:
        return Violation(problem, condition, field.name, self.given.get(field.name))


Check = Callable[[Record], Iterator[Violation]]


def parse_field(field: Field, raw_value: Column) -> Column:
    """Parse a raw field. Text is left unchanged, except that empty optional text becomes null."""
    if not field.is_text:
        return parse_text(raw_value, field.type)
    return raw_value if field.required else F.when(raw_value != "", raw_value)


def check_not_null(record: Record) -> Iterator[Violation]:
    """Check for nulls in required fields. An empty string does not count as null."""
    for field in record.spec.feed_fields:
        if field.required:
            yield record.fault("missing", field, record.given[field.name].isNull())


def check_types(record: Record) -> Iterator[Violation]:
    """Check for over-long strings, unparseable values and overflow in generated columns."""
    for field in record.spec.feed_fields:
        raw_value = record.given[field.name]
        if field.max_length is not None:
            yield record.fault(
                "too_long", field, F.length(raw_value) > field.max_length
            )
        elif not field.is_text:
            parse_failed = raw_value.isNotNull() & record.typed[field.name].isNull()
            yield record.fault("unreadable", field, parse_failed)
    for field in record.spec.fields:
        if field.generated:
            exact_value = field.generated(record.typed)
            overflows = (
                exact_value.isNotNull() & exact_value.try_cast(field.type).isNull()
            )
            yield record.fault("overflow", field, overflows)


def check_domain(record: Record) -> Iterator[Violation]:
    """Check for values outside their column's enumeration."""
    for field in record.spec.feed_fields:
        if field.allowed:
            yield record.fault(
                "not_allowed", field, ~record.typed[field.name].isin(*field.allowed)
            )


def check_range(record: Record) -> Iterator[Violation]:
    """Check numbers against their lower bound after rounding to the column's scale."""
    for field in record.spec.feed_fields:
        if field.above is not None:
            yield record.fault(
                "out_of_range", field, record.typed[field.name] <= field.above
            )
        if field.at_least is not None:
            yield record.fault(
                "out_of_range", field, record.typed[field.name] < field.at_least
            )


def check_row(record: Record) -> Iterator[Violation]:
    """Check rules that span multiple columns."""
    for rule in record.spec.rules:
        yield Violation(rule.problem, rule.broken(record.typed))


def build_violations(record: Record) -> list[Violation]:
    """Build the violation conditions for all row-level constraints."""
    checks = (check_not_null, check_types, check_domain, check_range, check_row)
    return [violation for check in checks for violation in check(record)]


def collect_violations(violations: Iterable[Violation]) -> Column:
    """Return an array with the `column_name`, `problem` and `value` of each violation in a row."""
    null_string = F.lit(None).cast("string")

    def to_struct(violation: Violation) -> Column:
        return F.struct(
            (F.lit(violation.column) if violation.column else null_string).alias(
                "column_name"
            ),
            F.lit(violation.problem).alias("problem"),
            (
                null_string if violation.text is None else violation.text.cast("string")
            ).alias("value"),
        )

    return F.array_compact(
        F.array(
            *[F.when(violation.found, to_struct(violation)) for violation in violations]
        )
    )


def validate(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse staged rows, add the generated columns, and record each row's violations.

    `reason` lists all of a row's violations, such as 'quantity: out_of_range; no_item', and is
    null for a valid row. No row is dropped, and columns that are not fields pass through.
    """
    parsed_cols, validated_cols = _build_validation_projections(spec)
    passthrough_cols = [
        name
        for name in staged_df.columns
        if name not in (*validated_cols, "well_formed")
    ]
    return select_evaluated_once(
        staged_df.withColumns(parsed_cols), passthrough_cols, validated_cols
    )


@cache
def _build_validation_projections(spec: TableSpec) -> tuple[Columns, Columns]:
    """Build two projections: one parses each field once, the other validates the parsed values.

    Cached because they take hundreds of JVM calls to build and a stream needs them every batch.
    """
    raw_cols = Record.of_columns(spec).given
    parsed_cols = {
        f"_{name}": value
        for name, value in Record.of_texts(spec, raw_cols).typed.items()
    }
    record = Record(spec, raw_cols, dict(zip(raw_cols, map(F.col, parsed_cols))))
    all_reasons = F.concat_ws(
        "; ", *[F.when(v.found, v.reason) for v in build_violations(record)]
    )
    reason = F.nullif(
        F.when(F.col("well_formed"), all_reasons).otherwise(MALFORMED), F.lit("")
    )
    return parsed_cols, {**record.typed, **_generated_columns(record), "reason": reason}


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed `validate`, without the rejection detail columns."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "raw_text")


def invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed `validate`."""
    return validated_df.filter(F.col("reason").isNotNull())


def with_generated_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's generated columns. A value that overflows its column becomes null."""
    return df.withColumns(_generated_columns(Record.of_columns(spec)))


def _generated_columns(record: Record) -> Columns:
    fields = [field for field in record.spec.fields if field.generated]
    return {
        field.name: field.generated(record.typed).try_cast(field.type)
        for field in fields
    }


def apply_defaults(
    df: DataFrame, fields: Iterable[Field], run_date: date, *, as_text: bool = False
) -> DataFrame:
    """Add the fields missing from `df`, filled with their default or null if they have none.

    Existing columns keep their values, including explicit nulls. Use `as_text` for a feed that
    has not been validated yet.
    """

    def build_default(field: Field) -> Column:
        value = run_date if field.default is Default.RUN_DATE else field.default
        return F.lit(value).cast("string" if as_text else field.type)

    return df.withColumns(
        {f.name: build_default(f) for f in fields if f.name not in df.columns}
    )
