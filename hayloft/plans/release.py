"""Validate warehouse tables and release them for reporting (write-audit-publish).

A release is a manifest of each table's files, recorded once all key and referential integrity
checks pass. Reports read those files, so they never see an invalid or partial refresh.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.operators.constraints import UNKNOWN_PARENT
from hayloft.operators.frames import union_by_name
from hayloft.operators.integrity import find_violating_rows
from hayloft.plans.audit import validate_layer
from hayloft.sources.tables import Layer, ParquetTable

VIOLATING_ROWS_SCHEMA = "tbl string, row string, offences array<struct<column_name: string, problem: string>>"


class BrokenWarehouse(Exception):
    """Raised on key or foreign key violations. `offenders` holds the violating rows."""

    def __init__(self, tables: list[str], violations: ParquetTable):
        super().__init__(
            f"Broken keys or references in {', '.join(tables)}; see {violations.path}."
        )
        self.offenders = violations.read()


def release(warehouse: Layer) -> None:
    """Validate and release all written tables, or raise `BrokenWarehouse`."""
    current_paths = {
        name: sorted(
            path.removeprefix(warehouse.root) for path in warehouse[name].live_paths()
        )
        for name in warehouse.specs
    }
    if current_paths == _get_released_paths(warehouse):
        return
    failed_columns = defaultdict(set)
    # Safe to collect: at most one row per declared constraint.
    for table, column, violation_type, *_ in validate_layer(warehouse).collect():
        spec = warehouse.specs[table]
        if violation_type == UNKNOWN_PARENT or column in (
            spec.key,
            *spec.unique_columns,
        ):
            failed_columns[table].add(column)
    if failed_columns:
        tables = warehouse.read_all()
        violations = warehouse.side_table("audit/offenders", VIOLATING_ROWS_SCHEMA)
        violation_dfs = (
            find_violating_rows(tables, warehouse.specs[name], failed_columns[name])
            for name in failed_columns
        )
        violations.replace(union_by_name(violation_dfs))
        raise BrokenWarehouse(sorted(failed_columns), violations)
    paths = pa.array(list(current_paths.values()), pa.list_(pa.string()))
    manifest = warehouse.spark.createDataFrame(
        pa.table({"tbl": list(current_paths), "paths": paths})
    )
    _get_release_table(warehouse).replace(manifest.coalesce(1))


def read_released_tables(warehouse: Layer) -> dict[str, DataFrame]:
    """Read every table as of the latest release. Tables are empty before the first release."""
    return {
        name: warehouse[name].scan([warehouse.root + path for path in paths])
        for name, paths in _get_released_paths(warehouse).items()
    }


def count_violating_rows(violations: DataFrame) -> DataFrame:
    """Count rows per `tbl` with key (`bad_keys`) and foreign key (`bad_references`) violations."""
    violation_types = F.col("offences.problem")
    return violations.groupBy("tbl").agg(
        F.count_if(F.exists(violation_types, lambda x: x != UNKNOWN_PARENT)).alias(
            "bad_keys"
        ),
        F.count_if(F.array_contains(violation_types, UNKNOWN_PARENT)).alias(
            "bad_references"
        ),
    )


def _get_release_table(warehouse: Layer) -> ParquetTable:
    return warehouse.side_table("release", "tbl string, paths array<string>")


def _get_released_paths(warehouse: Layer) -> dict[str, list[str]]:
    release_table = _get_release_table(warehouse)
    paths_by_table = (
        dict(release_table.read().collect()) if release_table.exists() else {}
    )
    return {name: paths_by_table.get(name, []) for name in warehouse.specs}
