"""Merge-on-read upserts whose cost scales with the batch size rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.operators.incremental import last_per_key
from hayloft.sources.tables import ParquetTable, Transform


class UpsertTable:
    """A keyed table that appends changed rows and returns the latest row per key on read.

    Compaction removes superseded rows every `compact_every` batches, which bounds the cost
    of a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ):
        self.changes = ParquetTable(spark, path, f"{columns}, batch_id bigint")
        self.keys = keys
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing at most one row per key. Idempotent per `batch_id`."""
        if self.changes.has_batch(batch_id):
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        self.changes.append(df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.changes.replace(self._newest(self.changes.read()).sort(*self.keys))

    def read(self, prefilter: Transform = lambda changes: changes) -> DataFrame:
        """Return the latest row per key. `prefilter` drops keys before the shuffle."""
        latest_df = self._newest(prefilter(self.changes.read()))
        return latest_df.select(*self.changes.schema.names).drop("batch_id")

    def _newest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["batch_id"])
