"""Streaming loads: CSV deliveries, order lines and sales facts.

Records are deduplicated against the target tables. A streaming state store would have to
retain every key indefinitely, since a duplicate can arrive at any time. Each batch reads only
the files that overlap its key ranges, and shuffles only the matching rows.
"""

from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hayloft.concurrency import run_concurrently
from hayloft.functions.dates import date_key
from hayloft.model.operational import ORDER_HEADER, ORDER_LINE, TABLES
from hayloft.model.periods import CALENDAR, Calendar
from hayloft.model.sales import line_type
from hayloft.operators.constraints import MALFORMED, invalid_rows, valid_rows, validate
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import (
    insert_if_absent,
    prefilter_by_batch_keys,
    filter_new_keys,
)
from hayloft.operators.skew import optional_lookup
from hayloft.sources.staging import stage_messages, stage_records
from hayloft.sources.tables import ParquetTable
from hayloft.specs import TableSpec
from hayloft.streaming.job import StreamJob, cached
from hayloft.streaming.lookups import prefilter_by_key_ranges

FILE_KEY = ["delivered_on", "feed", "file_name"]
ORDER_COLUMNS = ["order_code", "customer_code", "order_date", "status"]
FILE_COUNTS = ["records", "malformed", "invalid", "valid"]


def _build_record_schema(spec: TableSpec) -> StructType:
    """Build a schema of the non-bookkeeping columns plus `record_id`, the row's input position."""
    data_fields = [
        spec.schema[field.name] for field in spec.fields if not field.bookkeeping
    ]
    return StructType(data_fields).add("record_id", LongType())


class _Target(NamedTuple):
    """A stream's target table. `stored` holds the rows that existed before the stream started."""

    spec: TableSpec
    table: ParquetTable
    stored: DataFrame


def _insert_new_records(
    job: StreamJob, batch_df: DataFrame, batch_id: int, *targets: _Target
) -> list[DataFrame]:
    """Append the first valid row for each new key to its target, and return the inserted rows.

    Invalid rows are written to the job's quarantine table.
    """

    def append_new_rows(
        spec: TableSpec, table: ParquetTable, stored_df: DataFrame
    ) -> DataFrame:
        valid_df = valid_rows(validated_df.filter(F.col("feed") == spec.name)).select(
            *table.schema.names
        )
        existing_keys = union_by_name(
            [stored_df.select(spec.key), table.read().select(spec.key)]
        )
        existing_keys = prefilter_by_key_ranges(
            existing_keys, valid_df, spec.key, batch_size
        )
        return table.append(
            insert_if_absent(existing_keys, valid_df, spec.key, ["record_id"]), batch_id
        )

    with cached(batch_df) as validated_df:
        batch_size = validated_df.count()
        quarantine_task = partial(
            job.quarantine.append, invalid_rows(validated_df), batch_id
        )
        append_tasks = [partial(append_new_rows, *target) for target in targets]
        return run_concurrently(job.spark, [quarantine_task, *append_tasks])[1:]


class DeliveryRouter(StreamJob):
    """Routes valid CSV records to one typed table per feed and audits every file.

    Foreign key checks and deduplication are left to the downstream load.
    """

    inputs = ("csv_record",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.feeds = {
            spec.name: self.table(spec.name, _build_record_schema(spec))
            for spec in TABLES
        }
        self.audit = self.table(
            "audit",
            "delivered_on date, feed string, file_name string, "
            "records bigint, malformed bigint, invalid bigint, valid bigint",
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cache_stack:

            def route_feed(spec: TableSpec) -> DataFrame:
                validated_df = cache_stack.enter_context(
                    cached(validate(stage_records(batch_df, spec), spec))
                )
                self.feeds[spec.name].append(valid_rows(validated_df), batch_id)
                return validated_df.select(
                    *FILE_KEY, "line_no", "record_id", "raw_text", "reason"
                )

            validation_results = union_by_name(
                run_concurrently(
                    self.spark, [partial(route_feed, spec) for spec in TABLES]
                )
            )
            reason = F.col("reason")
            file_counts = validation_results.groupBy(*FILE_KEY).agg(
                F.count("*").alias("records"),
                F.count_if(reason == MALFORMED).alias("malformed"),
                F.count_if(reason != MALFORMED).alias("invalid"),
                F.count_if(reason.isNull()).alias("valid"),
            )
            self.append_all(
                {
                    self.quarantine: invalid_rows(validation_results),
                    self.audit: file_counts,
                },
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the total, malformed, invalid and valid record counts for each file."""
        return (
            self.audit.read()
            .groupBy(*FILE_KEY)
            .agg(*[F.sum(column).alias(column) for column in FILE_COUNTS])
        )


class OrderLineLoader(StreamJob):
    """Appends the first valid message of each order line that is not in `stored_lines`.

    Foreign keys are not checked, because an order may arrive after its lines.
    """

    inputs = ("stg_order_line",)
    lookups = ("order_line",)

    def __init__(self, spark: SparkSession, root: str, stored_lines: DataFrame):
        super().__init__(spark, root)
        self.stored_lines = self.sorted_copy(
            "line_codes", stored_lines.select(ORDER_LINE.key)
        )
        self.lines = self.table("order_line", _build_record_schema(ORDER_LINE))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return validate(stage_messages(messages, ORDER_LINE), ORDER_LINE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _insert_new_records(
            self, batch_df, batch_id, _Target(ORDER_LINE, self.lines, self.stored_lines)
        )

    def result(self) -> DataFrame:
        """Return the loaded lines, each with the `row_id` of its source message."""
        key, *value_columns = ORDER_LINE.feed_columns
        row_id = F.col("record_id").alias("row_id")
        return self.lines.read().select(key, row_id, *value_columns, "line_total")


class SalesFactLoader(StreamJob):
    """Builds sales facts from line and order messages, buffering lines until their order arrives.

    Only the first valid message for each new key is loaded. A line whose order has an unknown
    customer or a date outside the calendar produces no fact and is written to `refused`.
    """

    inputs = ("stg_order_line", "stg_order_header")
    lookups = ("order_line", "order_header", "shop_customer")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stored_lines: DataFrame,
        stored_orders: DataFrame,
        customers: DataFrame,
        calendar: Calendar = CALENDAR,
    ):
        super().__init__(spark, root)
        self.stored_lines = self.sorted_copy(
            "line_codes", stored_lines.select(ORDER_LINE.key)
        )
        self.stored_orders = self.sorted_copy(
            "orders", stored_orders.select(ORDER_COLUMNS)
        )
        self.customers = customers.select("customer_code")
        self.calendar = calendar
        self.orders = self.table("order_header", _build_record_schema(ORDER_HEADER))
        self.lines = self.table("order_line", _build_record_schema(ORDER_LINE))
        self.waiting = self.table("waiting", self.lines.schema)
        self.refused = self.table("refused", self.lines.schema)
        self.facts = self.table(
            "fact_sales",
            "order_line_code string, order_code string, date_key int, customer_code string, "
            "line_type string, item_code string, quantity int, line_total decimal(12,2), "
            "order_status string",
        )

    def prepare(self, line_messages: DataFrame, order_messages: DataFrame) -> DataFrame:
        feeds = ((line_messages, ORDER_LINE), (order_messages, ORDER_HEADER))
        return union_by_name(
            validate(stage_messages(df, spec), spec) for df, spec in feeds
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines, new_orders = _insert_new_records(
            self,
            batch_df,
            batch_id,
            _Target(ORDER_LINE, self.lines, self.stored_lines),
            _Target(ORDER_HEADER, self.orders, self.stored_orders),
        )
        new_order_count = new_orders.count()

        def filter_by_new_orders(buffered_lines: DataFrame) -> DataFrame:
            candidate_lines = prefilter_by_batch_keys(
                buffered_lines, new_orders, "order_code", new_order_count
            )
            return candidate_lines.join(new_orders, "order_code", "left_semi")

        lines = union_by_name([filter_by_new_orders(self.waiting.read()), new_lines])
        with cached(self._with_orders(lines)) as enriched_lines:
            has_order = F.col("order_status").isNotNull()
            is_loadable = F.col("loads")
            facts = enriched_lines.filter(is_loadable)
            rejected_lines = enriched_lines.filter(has_order & ~is_loadable)
            self.append_all({self.facts: facts, self.refused: rejected_lines}, batch_id)

            def get_unmatched_lines(df: DataFrame) -> DataFrame:
                return union_by_name(
                    [
                        filter_new_keys(df, new_orders, ["order_code"]),
                        enriched_lines.filter(~has_order),
                    ]
                )

            # Update the buffer last, so a retry can still find the buffered lines it must process.
            self.waiting.rewrite(filter_by_new_orders, get_unmatched_lines, batch_id)

    def _with_orders(self, lines: DataFrame) -> DataFrame:
        """Join lines to orders and add the fact columns. Unmatched lines get a null `order_status`."""
        line_count = lines.count()
        orders = union_by_name(
            [self.stored_orders, self.orders.read().select(ORDER_COLUMNS)]
        )
        orders = prefilter_by_key_ranges(orders, lines, "order_code", line_count)
        customers = prefilter_by_batch_keys(
            self.customers, orders, "customer_code", line_count
        )
        customers = customers.withColumn("has_customer", F.lit(True))
        is_loadable = F.col("has_customer").isNotNull() & self.calendar.covers(
            "order_date"
        )
        return (
            lines.join(orders, "order_code", "left")
            .transform(
                optional_lookup, customers, "customer_code", spread_by="order_line_code"
            )
            .withColumns(
                {
                    "date_key": date_key("order_date"),
                    "line_type": line_type(),
                    "item_code": F.coalesce("goat_code", "product_code"),
                    "order_status": F.col("status"),
                    "loads": is_loadable,
                }
            )
        )

    def result(self) -> DataFrame:
        """Return the sales facts loaded so far."""
        return self.facts.read()
