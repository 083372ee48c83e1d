"""The SCD Type 2 goat dimension, maintained from a stream of snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.model.dimensional import TRACKED_GOAT_COLUMNS
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import assign_keys
from hayloft.operators.scd2 import scd2_history
from hayloft.scratch import Workspace
from hayloft.streaming.job import StreamJob
from hayloft.streaming.lookups import prefilter_by_key_ranges
from hayloft.streaming.upserts import UpsertTable


class GoatDimension(StreamJob):
    """Maintains SCD2 goat history from snapshot rows that arrive in `taken_at` order.

    A batch may contain any number of snapshots. A row no newer than its goat's last-seen
    timestamp is ignored as a duplicate. Old versions are closed and new ones inserted in a single
    write, so each goat always has exactly one current version. Last-seen timestamps are stored
    separately, so an unchanged goat adds no rows to the history.
    """

    inputs = ("goat_snapshot",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.versions = UpsertTable(
            spark,
            f"{root}/dim_goat",
            "goat_key bigint, goat_code string, version int, breed_code string, name string, "
            "birth_date date, gender string, color string, health_status string, "
            "available boolean, valid_from date, valid_to date, is_current boolean, "
            "taken_at timestamp_ntz",
            keys=["goat_code", "version"],
        )
        self.sightings = UpsertTable(
            spark,
            f"{root}/last_seen",
            "goat_code string, seen_at timestamp_ntz",
            ["goat_code"],
        )
        self.last_key = self.table("last_key", "goat_key bigint")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            batch_last_seen = workspace.keep(
                batch.groupBy("goat_code").agg(F.max("taken_at").alias("seen_at"))
            )
            key_count = batch_last_seen.count()

            def prefilter_by_batch_keys(df: DataFrame) -> DataFrame:
                return prefilter_by_key_ranges(
                    df, batch_last_seen, "goat_code", key_count
                )

            stored_last_seen = workspace.keep(
                self.sightings.read(prefilter_by_batch_keys)
            )
            if not self.versions.changes.has_batch(batch_id):
                is_new = F.coalesce(F.col("taken_at") > F.col("seen_at"), F.lit(True))
                new_rows = (
                    batch.join(stored_last_seen, "goat_code", "left")
                    .filter(is_new)
                    .drop("seen_at")
                )
                current = workspace.keep(
                    self.versions.read(prefilter_by_batch_keys).filter("is_current")
                )
                self.versions.upsert(
                    self._changed_versions(current, new_rows), batch_id
                )
            written = self.versions.changes.read().filter(F.col("batch_id") == batch_id)
            surrogate_keys = union_by_name(
                [self.last_key.read(), written.select("goat_key")]
            )
            self.last_key.replace(
                surrogate_keys.agg(F.max("goat_key").alias("goat_key")), batch_id
            )
            # Update the timestamps last, so that a retry still treats the batch's rows as new.
            seen_by_goat = union_by_name([stored_last_seen, batch_last_seen]).groupBy(
                "goat_code"
            )
            self.sightings.upsert(
                seen_by_goat.agg(F.max("seen_at").alias("seen_at")), batch_id
            )

    def _changed_versions(self, current: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return new and newly closed versions, using each goat's current version as the baseline."""
        snapshots = union_by_name([current, new_rows])
        history = scd2_history(snapshots, "goat_code", TRACKED_GOAT_COLUMNS, "taken_at")
        version_offsets = current.select(
            "goat_code", (F.col("version") - 1).alias("closed_before")
        )
        changed = (
            history.filter(F.col("goat_key").isNull() | ~F.col("is_current"))
            .join(version_offsets, "goat_code", "left")
            .withColumn("version", F.col("version") + F.zeroifnull("closed_before"))
        )
        return assign_keys(changed, "goat_key", self.last_key.highest("goat_key"))

    def result(self) -> DataFrame:
        """Return each goat's current version, version count and last-seen date."""
        return (
            self.versions.read()
            .filter("is_current")
            .join(self.sightings.read(), "goat_code")
            .select(
                "goat_code",
                "name",
                *TRACKED_GOAT_COLUMNS,
                "valid_from",
                F.col("version").cast("long").alias("versions"),
                F.col("seen_at").cast("date").alias("last_seen"),
            )
        )
