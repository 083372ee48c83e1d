"""Strict loading with database semantics: one invalid record aborts its table's insert.

The result is the same as inserting the deliveries sequentially, but without scanning the stored
tables once per delivery. Each table validates all of its deliveries as one batch, removes those
that are guaranteed to abort, and retries the rest until no rows are rejected.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.concurrency import run_in_dependency_order
from hayloft.model.operational import TABLES
from hayloft.operators.admission import reject_early_arrivals
from hayloft.operators.constraints import invalid_rows, validate
from hayloft.operators.frames import union_by_name
from hayloft.plans.load import Batch, import_tables
from hayloft.scratch import materialize
from hayloft.sources.staging import stage_records
from hayloft.sources.tables import Layer
from hayloft.specs import TableSpec

logger = logging.getLogger(__name__)

DELIVERY_DATE_COLUMN = "delivered_on"
DELIVERY_AUDIT_SCHEMA = (
    "delivered_on date, feed string, records bigint, outcome string, inserted bigint, "
    "rows_after bigint, cause string, run_date date"
)


def load_deliveries_strictly(
    layer: Layer,
    records: DataFrame,
    run_date: date,
    initial: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Load deliveries in date order, with one atomic insert per delivery and feed.

    An aborted insert leaves its table unchanged and quarantines the rejected rows; later inserts
    still run. Writes and returns one audit row per insert, with a single `cause` for each
    aborted insert. Missing tables are seeded from `initial` if provided.
    """
    feeds: dict[str, _Feed] = {}

    def prepare_load(spec: TableSpec) -> Callable[[], None]:
        if initial:
            import_tables(layer, initial, [spec])
        feeds[spec.name] = _Feed(layer, spec, records)
        return partial(feeds[spec.name].load, feeds, run_date)

    run_in_dependency_order(layer.spark, TABLES, prepare_load)
    cumulative_inserted = F.sum("inserted").over(
        Window.partitionBy("feed").orderBy(DELIVERY_DATE_COLUMN)
    )
    audit_df = (
        union_by_name(feed.tallies() for feed in feeds.values())
        .groupBy(DELIVERY_DATE_COLUMN, "feed", "rows_before")
        .agg(
            F.count("is_record").alias("records"),
            F.count("is_inserted").alias("inserted"),
            F.min("reason").alias("cause"),
        )
        .withColumns(
            {
                "outcome": F.when(F.col("cause").isNull(), "loaded").otherwise(
                    "aborted"
                ),
                "rows_after": F.col("rows_before") + cumulative_inserted,
                "run_date": F.lit(run_date),
            }
        )
    )
    return layer.side_table("audit/deliveries", DELIVERY_AUDIT_SCHEMA).append(audit_df)


class _Feed:
    """Load state for one table: its records, validated once, and the batch of pending deliveries."""

    def __init__(self, layer: Layer, spec: TableSpec, records: DataFrame):
        self.layer = layer
        self.spec = spec
        self.rows_before = layer[spec.name].read().count()
        self.checked = materialize(validate(stage_records(records, spec), spec))
        self.offenders: list[DataFrame] = []
        # Collects only one row per delivery, regardless of its record count.
        delivery_stats = (
            self.checked.groupBy(DELIVERY_DATE_COLUMN)
            .agg(F.count("*"), F.count("reason"))
            .collect()
        )
        self.pending = {
            day: row_count
            for day, row_count, invalid_count in delivery_stats
            if not invalid_count
        }
        self.deliveries = len(delivery_stats)
        self.batch = self._pending_batch()

    def load(self, feeds: Mapping[str, "_Feed"], run_date: date) -> None:
        """Abort failing deliveries and append the rest. Parent `feeds` must already be loaded."""
        while not (violations_df := materialize(self._refusals(feeds))).isEmpty():
            self._abort(self.batch.with_raw_text(violations_df))
        if aborted_count := self.deliveries - len(self.pending):
            logger.warning(
                "%s: %d of %d inserts aborted",
                self.spec.name,
                aborted_count,
                self.deliveries,
            )
        rejected_df = union_by_name([invalid_rows(self.checked), *self.offenders])
        self.batch.store(self.batch.candidates, rejected_df, run_date)

    def tallies(self) -> DataFrame:
        """Return one row per input record, inserted row and rejection, for the audit counts."""
        audit_dfs = [
            self.checked.select(
                DELIVERY_DATE_COLUMN, "reason", F.lit(True).alias("is_record")
            ),
            self.batch.candidates.select(
                DELIVERY_DATE_COLUMN, F.lit(True).alias("is_inserted")
            ),
            *[
                rejected_df.select(DELIVERY_DATE_COLUMN, "reason")
                for rejected_df in self.offenders
            ],
        ]
        metadata_columns = {
            "feed": F.lit(self.spec.name),
            "rows_before": F.lit(self.rows_before),
        }
        return union_by_name(audit_dfs).withColumns(metadata_columns)

    def _abort(self, rejected_df: DataFrame) -> None:
        """Remove the pending deliveries that the rejected rows are guaranteed to abort.

        A parent row missing from another table stays missing. Unique constraints and self-references
        depend on earlier deliveries, so tables with either abort only the earliest failing delivery.
        """
        days = sorted(
            row[DELIVERY_DATE_COLUMN]
            for row in rejected_df.select(DELIVERY_DATE_COLUMN).distinct().collect()
        )
        if self.spec.unique_columns or self.spec.self_references:
            days = days[:1]
        self.offenders.append(
            rejected_df.filter(F.col(DELIVERY_DATE_COLUMN).isin(days))
        )
        self.pending = {
            day: row_count for day, row_count in self.pending.items() if day not in days
        }
        self.batch = self._pending_batch()

    def _pending_batch(self) -> Batch:
        pending_df = self.checked.filter(
            F.col(DELIVERY_DATE_COLUMN).isin(list(self.pending))
        )
        return Batch.of_checked(
            self.layer,
            self.spec,
            pending_df,
            sum(self.pending.values()),
            [DELIVERY_DATE_COLUMN],
        )

    def _refusals(self, feeds: Mapping[str, "_Feed"]) -> DataFrame:
        early_arrival_dfs = [
            reject_early_arrivals(
                self.batch.candidates,
                field,
                feeds[field.parent.table].batch.candidates,
                DELIVERY_DATE_COLUMN,
            )
            for field in self.spec.foreign_keys
        ]
        return union_by_name([self.batch.refusals(), *early_arrival_dfs])
