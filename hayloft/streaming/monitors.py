"""Streaming aggregates: daily revenue, latest order status and order line feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.functions.money import money_sum
from hayloft.model.operational import ORDER_LINE, ORDER_STATUSES
from hayloft.model.sales import is_not_cancelled, line_amount, line_type
from hayloft.operators.constraints import validate
from hayloft.operators.frames import union_by_name
from hayloft.sources.staging import stage_messages
from hayloft.streaming.job import StreamJob
from hayloft.streaming.lookups import prefilter_by_key_ranges
from hayloft.streaming.upserts import UpsertTable


class DailyRevenue(StreamJob):
    """Maintains daily goat, product and rental revenue. Late rows update their original date.

    Lines are pre-aggregated per order, then joined to `orders` for their date. The totals
    table has only three rows per day, so each batch overwrites it in full.
    """

    inputs = ("order_line", "rental")
    lookups = ("order_header",)

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame):
        super().__init__(spark, root)
        order_dates = orders.filter(is_not_cancelled()).select(
            "order_code", "order_date"
        )
        self.orders = self.sorted_copy("order_dates", order_dates)
        self.totals = self.table(
            "daily_revenue",
            "revenue_date date, source string, transactions bigint, revenue decimal(38,2)",
        )

    def prepare(self, lines: DataFrame, rentals: DataFrame) -> DataFrame:
        sales_revenue = lines.select(
            "order_code", line_type().alias("source"), line_amount().alias("revenue")
        )
        rental_revenue = rentals.filter(is_not_cancelled()).select(
            F.col("rental_date").alias("revenue_date"),
            F.lit("rental").alias("source"),
            F.col("rental_price").alias("revenue"),
        )
        return union_by_name([sales_revenue, rental_revenue]).withColumn(
            "transactions", F.lit(1)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.sum("transactions").alias("transactions"),
            money_sum("revenue").alias("revenue"),
        ]
        orders = prefilter_by_key_ranges(
            self.orders, batch_df, "order_code", batch_df.count()
        )
        batch_totals = (
            batch_df.groupBy("order_code", "revenue_date", "source")
            .agg(*agg_exprs)
            .join(orders, "order_code", "left")
            .withColumn("revenue_date", F.coalesce("revenue_date", "order_date"))
            .dropna(subset="revenue_date")
        )
        totals = (
            union_by_name([self.totals.read(), batch_totals])
            .groupBy("revenue_date", "source")
            .agg(*agg_exprs)
        )
        self.totals.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class OrderStatus(StreamJob):
    """Tracks each order's latest status by `sent_at`, even when messages arrive out of order.

    The state holds one small row per order. Use the RocksDB state store, as `build_session`
    does, once the state no longer fits in executor memory.
    """

    inputs = ("stg_order_header",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.statuses = UpsertTable(
            spark,
            f"{root}/order_status",
            "order_code string, status string, first_sent_at timestamp_ntz, "
            "last_sent_at timestamp_ntz, messages bigint, ever_cancelled boolean",
            keys=["order_code"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(
                F.col("order_code").isNotNull() & F.col("status").isin(*ORDER_STATUSES)
            )
            .groupBy("order_code")
            .agg(
                F.max_by("status", F.struct("sent_at", "row_id")).alias("status"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("messages"),
                F.bool_or(~is_not_cancelled()).alias("ever_cancelled"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.statuses.read()


class FeedHealth(StreamJob):
    """Tracks total and invalid line message counts and the valid amount per `sent_at` hour."""

    inputs = ("stg_order_line",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = UpsertTable(
            spark,
            f"{root}/feed_health",
            "hour_start timestamp_ntz, received bigint, invalid bigint, valid_amount decimal(38,2)",
            keys=["hour_start"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        valid_amount = F.when(F.col("reason").isNull(), F.col("line_total"))
        return (
            validate(stage_messages(messages, ORDER_LINE), ORDER_LINE)
            .groupBy(F.window("sent_at", "1 hour"))
            .agg(
                F.count("*").alias("received"),
                F.count("reason").alias("invalid"),
                money_sum(valid_amount).alias("valid_amount"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
