"""Overlap and occupancy of date ranges, using running endpoint counts instead of a range join.

Ranges are inclusive and must not end before they start. They are aggregated to one row per key
and day before any window function runs, so a window partition never has more rows than there
are days, however many ranges a key has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.operators.dimensional import date_series


def count_overlaps(
    ranges: DataFrame, key: str, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of other ranges with the same key that overlap the row.

    This is the number of ranges started by its end date, minus those that ended before its
    start date, minus the row itself.
    """
    running_counts = _compute_running_counts(
        ranges, key, F.col(start_col), F.col(end_col)
    )
    started_by_end = running_counts.select(
        key, F.col("_day").alias(end_col), "_started"
    )
    ended_before_start = running_counts.select(
        key,
        F.col("_day").alias(start_col),
        (F.col("_ended") - F.col("_ends")).alias("_over"),
    )
    return (
        ranges.join(started_by_end, [key, end_col])
        .join(ended_before_start, [key, start_col])
        .select(
            *ranges.columns, (F.col("_started") - F.col("_over") - 1).alias(output_col)
        )
    )


def compute_daily_occupancy(
    ranges: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the `running`, `starting` and `ending` ranges and the distinct active keys
    (`busy_keys`) for each `full_date` from `start_date` to `end_date`.

    Ranges are never exploded into days. Each key contributes only the days on which it becomes
    active or inactive, and a running sum over the calendar gives the daily counts.
    """
    ranges_in_period = ranges.filter(
        (F.col(start_col) <= end_date) & (F.col(end_col) >= start_date)
    )
    running_counts = _compute_running_counts(
        ranges_in_period, key, F.col(start_col), F.col(end_col)
    )
    open_after = F.col("_started") - F.col("_ended")
    open_before = open_after - F.col("_starts") + F.col("_ends")
    changes = running_counts.groupBy(
        F.greatest("_day", F.lit(start_date)).alias("full_date")
    ).agg(
        F.sum("_starts").alias("opened"),
        F.sum(F.when(F.col("_day") >= start_date, F.col("_starts"))).alias("starting"),
        F.sum("_ends").alias("ending"),
        F.count_if(open_before == 0).alias("turned_busy"),
        F.count_if(open_after == 0).alias("turned_free"),
    )
    running_window = Window.orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def count_active(increment_col: str, decrement_col: str) -> Column:
        """Return cumulative increments through the current day, minus decrements before it."""
        return F.sum(F.col(increment_col) - F.col(decrement_col)).over(
            running_window
        ) + F.col(decrement_col)

    daily_df = date_series(ranges.sparkSession, start_date, end_date).join(
        changes, "full_date", "left"
    )
    return daily_df.fillna(0).select(
        "full_date",
        count_active("opened", "ending").alias("running"),
        count_active("turned_busy", "turned_free").alias("busy_keys"),
        "starting",
        "ending",
    )


def _compute_running_counts(
    ranges: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Return daily and cumulative start and end counts for each key and day with an event."""

    def build_event(day: Column, is_start: bool) -> Column:
        return F.struct(day.alias("_day"), F.lit(is_start).alias("_is_start"))

    running_window = Window.partitionBy(key).orderBy("_day")
    return (
        ranges.select(
            key, F.inline(F.array(build_event(start, True), build_event(end, False)))
        )
        .groupBy(key, "_day")
        .agg(
            F.count_if("_is_start").alias("_starts"),
            F.count_if(~F.col("_is_start")).alias("_ends"),
        )
        .withColumns(
            {
                "_started": F.sum("_starts").over(running_window),
                "_ended": F.sum("_ends").over(running_window),
            }
        )
    )
