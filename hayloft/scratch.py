"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hayloft.sources.filesystem import TemporaryFolder, literal_path


class Workspace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Results used after the `with` block must not depend on these tables, so write or
    `materialize` those results first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*[table for table, _ in self._tables])

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to shared storage and return a DataFrame that reads them back.

        This truncates the lineage like `checkpoint()`. Unlike a checkpoint, a Parquet table also
        supports column pruning downstream and gives the planner accurate size statistics.
        """
        folder = _create_temp_folder(self.spark, "step")
        path = f"{folder.path}/rows"
        rows.write.parquet(path, compression="zstd")
        table = rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `keep`. Call this as soon as they are no longer needed."""
        released_ids = {id(table) for table in tables}
        for table, folder in self._tables:
            if id(table) in released_ids:
                folder.remove()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in released_ids
        ]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `Workspace.keep`, retaining the result until the application ends."""
    return Workspace(rows.sparkSession).keep(rows)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect `aggregates` as observed metrics, avoiding a second job."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that is retained until the application ends."""
    return _create_temp_folder(spark, prefix).path


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, _get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='hayloft-')}"
