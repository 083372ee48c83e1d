"""Cross-row constraints: primary, unique and foreign keys.

Each check returns one row per violating value: `column_name`, `problem`, `value` and the
number of `rows` that contain it. Values are pre-aggregated before any shuffle or join, so a
hot key costs one row per task.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence, Set
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.operators.constraints import (
    UNKNOWN_PARENT,
    Record,
    build_violations,
    collect_violations,
)
from hayloft.operators.frames import union_by_name
from hayloft.specs import TableSpec

MISSING = "missing"
REPEATED = "repeated"


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Return key values that are null ('missing') or duplicated ('repeated')."""
    is_missing = F.col("value").isNull()
    violations = _count_values(df, column).filter(is_missing | (F.col("rows") > 1))
    return _format_violations(
        violations, column, F.when(is_missing, MISSING).otherwise(REPEATED)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values, ignoring nulls."""
    return check_primary_key(df.filter(F.col(column).isNotNull()), column)


def check_foreign_key(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values with no matching parent row ('unknown_parent')."""
    fk_counts = _count_values(child_df.filter(F.col(column).isNotNull()), column)
    orphans = fk_counts.join(
        parent_df.select(F.col(parent_key).alias("value")), "value", "left_anti"
    )
    return _format_violations(orphans, column, F.lit(UNKNOWN_PARENT))


def check_tables(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Check typed tables against all constraints in their specs. Valid tables produce no rows.

    Returns one row per `tbl`, `column_name` and `problem`, with the number of `rows` affected
    and an `example` value. Each table is scanned three times: for row-level constraints,
    uniqueness and foreign keys. The uniqueness checks of all tables share one shuffle, as do
    the foreign key checks.
    """
    specs = list(specs)
    unique_keys = [
        (spec.name, name) for spec in specs for name in (spec.key, *spec.unique_columns)
    ]
    foreign_keys = {
        (spec.name, field.name): field.parent
        for spec in specs
        for field in spec.foreign_keys
    }
    violations = [_find_row_violations(tables[spec.name], spec) for spec in specs]
    duplicates = _count_unpivoted_values(tables, unique_keys).filter(F.col("rows") > 1)
    violations.append(_label_violations(duplicates, unique_keys, REPEATED))
    if foreign_keys:
        parents = list(dict.fromkeys(foreign_keys.values()))
        parent_index = F.get(
            F.lit([parents.index(target) for target in foreign_keys.values()]), "column"
        )
        fk_counts = _count_unpivoted_values(tables, list(foreign_keys)).withColumn(
            "parent", parent_index
        )
        parent_values = _unpivot_values(tables, parents).withColumnRenamed(
            "column", "parent"
        )
        orphans = fk_counts.join(parent_values, ["parent", "value"], "left_anti")
        violations.append(
            _label_violations(orphans, list(foreign_keys), UNKNOWN_PARENT)
        )
    return (
        union_by_name(violations)
        .groupBy("tbl", "column_name", "problem")
        .agg(F.sum("rows").alias("rows"), F.min("value").alias("example"))
    )


def find_violating_rows(
    tables: Mapping[str, DataFrame], spec: TableSpec, columns: Set[str]
) -> DataFrame:
    """Find rows that violate a primary, unique or foreign key in `columns`, keeping duplicates.

    Returns `tbl`, the `row` as JSON, and its `offences`, each a `column_name` and a `problem`.
    """
    df = tables[spec.name]
    annotated_df = df.select(F.struct("*").alias("row"))
    check_results = []
    for field in (field for field in spec.fields if field.name in columns):
        value = F.col("row")[field.name]
        problem = F.col(field.name)
        if field.parent:
            parent_table, parent_key = field.parent
            invalid_values = check_foreign_key(
                df, field.name, tables[parent_table], parent_key
            )
        else:
            invalid_values = check_unique(df, field.name)
            problem = F.when(value.isNull(), MISSING).otherwise(problem)
        invalid_values = invalid_values.select(
            "value", F.col("problem").alias(field.name)
        )
        # Replace null join keys with a row hash so they do not all land in one partition.
        join_key = F.coalesce(value.cast("string"), F.xxhash64("row").cast("string"))
        annotated_df = annotated_df.join(
            invalid_values, (join_key == F.col("value")) & value.isNotNull(), "left"
        )
        annotated_df = annotated_df.drop("value")
        check_results.append(
            F.struct(F.lit(field.name).alias("column_name"), problem.alias("problem"))
        )
    violations = F.filter(
        F.array(*check_results), lambda result: result["problem"].isNotNull()
    )
    return annotated_df.select(
        F.lit(spec.name).alias("tbl"),
        F.to_json("row").alias("row"),
        violations.alias("offences"),
    ).filter(F.size("offences") > 0)


def _find_row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    is_invalid, details = _build_violation_expressions(spec)
    labels = F.lit(spec.name).alias("tbl"), F.lit(1).alias("rows")
    return df.filter(is_invalid).select(F.inline(details), *labels)


@cache
def _build_violation_expressions(spec: TableSpec) -> tuple[Column, Column]:
    violations = build_violations(Record.of_columns(spec))
    return reduce(
        or_, [violation.found for violation in violations]
    ), collect_violations(violations)


def _unpivot_values(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot the non-null values of (table, column) pairs as strings, scanning each table once.

    The output `column` holds the pair's index in `columns`.
    """
    structs_by_table = defaultdict(list)
    for index, (table, name) in enumerate(columns):
        value = F.col(name).cast("string").alias("value")
        structs_by_table[table].append(F.struct(F.lit(index).alias("column"), value))
    values = union_by_name(
        tables[name].select(F.inline(F.array(*structs)))
        for name, structs in structs_by_table.items()
    )
    return values.filter(F.col("value").isNotNull())


def _count_unpivoted_values(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    return (
        _unpivot_values(tables, columns)
        .groupBy("column", "value")
        .agg(F.count("*").alias("rows"))
    )


def _label_violations(
    counts: DataFrame, columns: Sequence[tuple[str, str]], problem: str
) -> DataFrame:
    table_name, column_name = (
        F.get(F.lit(list(names)), "column") for names in zip(*columns)
    )
    labels = (
        table_name.alias("tbl"),
        column_name.alias("column_name"),
        F.lit(problem).alias("problem"),
    )
    return counts.select(*labels, "value", "rows")


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))


def _format_violations(counts: DataFrame, column: str, problem: Column) -> DataFrame:
    return counts.select(
        F.lit(column).alias("column_name"),
        problem.alias("problem"),
        F.col("value").cast("string"),
        "rows",
    )
