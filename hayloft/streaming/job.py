"""Base class for streaming jobs, providing a root folder, a checkpoint and exactly-once writes."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hayloft.concurrency import run_concurrently
from hayloft.sources.dataset import read_tables
from hayloft.sources.quarantine import Quarantine
from hayloft.sources.tables import ParquetTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `root`.

    On restart, Spark replays the unfinished batch through `process` with the same ID. Tables
    skip batch IDs they have already committed, so a job stays exactly-once as long as each write
    depends only on the batch and on the table state produced by earlier writes.

    `inputs` names the dataset tables that `prepare` takes as streams, and `lookups` names the
    static tables that the constructor takes after `root`.
    """

    inputs: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def on_dataset(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        """Create the job, reading its `lookups` from a dataset."""
        return cls(spark, root, *read_tables(spark, data_dir, *cls.lookups))

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into a single stream to process in micro-batches."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of the batches processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, schema: StructType | str) -> ParquetTable:
        """Return a table stored under the job's root."""
        return ParquetTable(self.spark, f"{self.root}/{name}", schema)

    def sorted_copy(self, name: str, lookup: DataFrame) -> DataFrame:
        """Return a copy of a narrow static table, sorted by its first column for data skipping.

        The copy is written once and rebuilt only if the source's file list or row count changes.
        """
        if not (files := lookup.inputFiles()):
            return lookup
        fingerprint = hashlib.sha256(
            repr([sorted(files), lookup.count()]).encode()
        ).hexdigest()[:16]
        table = self.table(f"lookups/{name}_{fingerprint}", lookup.schema)
        sort_key = lookup.columns[0]
        if not table.exists():
            table.replace(
                lookup.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
            )
        return table.read()

    def append_all(
        self, writes: Mapping[ParquetTable, DataFrame], batch_id: int
    ) -> None:
        """Append a batch's rows to several tables concurrently."""
        tasks = [partial(table.append, df, batch_id) for table, df in writes.items()]
        run_concurrently(self.spark, tasks)

    @property
    def quarantine(self) -> Quarantine:
        """The table of rows rejected by this job."""
        return Quarantine(self.spark, f"{self.root}/quarantine")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across writes. Partitions on a lost executor are recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
