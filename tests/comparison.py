"""Helpers for inspecting Spark results and comparing them with DuckDB results."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hayloft.sources.dataset import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement over a dataset's tables in an in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in order as hashable tuples, rounding doubles to 12 significant digits."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra_rows = list(actual_counts - expected_counts)
    missing_rows = list(expected_counts - actual_counts)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        return (
            f"[{arrow_type.value_type}]"
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]
