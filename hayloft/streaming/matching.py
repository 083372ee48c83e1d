"""Interval join of line messages to order messages.

Spark's built-in stream-stream outer join requires a watermark and would drop late rows
beyond it. Instead, all messages are persisted in a table, and each batch reads only the
hourly buckets it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import filter_new_keys
from hayloft.streaming.job import StreamJob


class LineOrderMatcher(StreamJob):
    """Joins line and header messages with the same order code sent at most an hour apart.

    An unmatched line is written immediately, with null header columns. If a matching header
    arrives later, the match is appended and `result` excludes the earlier unmatched record.
    """

    inputs = ("stg_order_line", "stg_order_header")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.arrivals = self.table(
            "arrivals",
            "is_line boolean, row_id bigint, order_code string, sent_at timestamp_ntz, "
            "hour int, batch_id bigint",
        )
        self.matches = self.table(
            "matches",
            "line_row_id bigint, header_row_id bigint, order_code string, "
            "line_sent_at timestamp_ntz, header_sent_at timestamp_ntz",
        )

    def prepare(self, line_messages: DataFrame, order_messages: DataFrame) -> DataFrame:
        messages = union_by_name(
            df.select(
                F.lit(is_line).alias("is_line"), "row_id", "order_code", "sent_at"
            )
            for df, is_line in ((line_messages, True), (order_messages, False))
        )
        epoch_hour = F.unix_date(F.col("sent_at").cast("date")) * 24 + F.hour("sent_at")
        return messages.withColumn("hour", epoch_hour)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by hour so a few late rows do not force a full file scan when reading old hours.
        sorted_df = batch_df.withColumn(
            "batch_id", F.lit(batch_id)
        ).sortWithinPartitions("hour")
        new_df = self.arrivals.append(sorted_df, batch_id)
        # Collects only one row per distinct hour in the batch, however far apart the hours are.
        batch_hours = [hour for (hour,) in new_df.select("hour").distinct().collect()]
        lookup_hours = {hour + offset for hour in batch_hours for offset in (-1, 0, 1)}
        candidates_df = self.arrivals.read().filter(
            f"hour IN ({', '.join(map(str, lookup_hours)) or 'NULL'})"
        )
        previous_df = candidates_df.filter(F.col("batch_id") < batch_id)
        self.matches.append(
            union_by_name(
                [
                    _join_lines_to_headers(new_df, candidates_df, "left"),
                    _join_lines_to_headers(previous_df, new_df, "inner"),
                ]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all matched pairs and the lines that are still unmatched."""
        matches = self.matches.read()
        matched_df = matches.filter(F.col("header_row_id").isNotNull())
        unmatched_df = matches.filter(F.col("header_row_id").isNull())
        matched_line_ids = matched_df.select("line_row_id").distinct()
        return union_by_name(
            [
                matched_df,
                filter_new_keys(unmatched_df, matched_line_ids, ["line_row_id"]),
            ]
        )


def _join_lines_to_headers(
    line_source_df: DataFrame, header_source_df: DataFrame, how: str
) -> DataFrame:
    """Join on order code and hourly bucket, which limits join fan-out for long-lived orders."""
    lines = line_source_df.filter("is_line").select(
        "order_code",
        "hour",
        F.col("row_id").alias("line_row_id"),
        F.col("sent_at").alias("line_sent_at"),
    )
    headers = header_source_df.filter(~F.col("is_line")).select(
        F.col("order_code").alias("header_code"),
        F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias(
            "header_hour"
        ),
        F.col("row_id").alias("header_row_id"),
        F.col("sent_at").alias("header_sent_at"),
    )
    join_conditions = [
        F.col("order_code") == F.col("header_code"),
        F.col("hour") == F.col("header_hour"),
        F.abs(F.col("line_sent_at") - F.col("header_sent_at"))
        <= F.expr("INTERVAL 1 HOUR"),
    ]
    return lines.join(headers, join_conditions, how)
