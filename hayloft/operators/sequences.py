"""Skew-safe time ordering per key, including keys with too many rows to sort in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = "_period"


def with_lag_lead(df: DataFrame, key: str, time_col: str, value: Column) -> DataFrame:
    """Add a 1-based `_position` per key, plus the lag (`_previous`) and lead (`_next`) of `value`.

    Requires one row per key and `time_col`, and a non-null `value`. Rows are sorted in hourly
    partitions, and only one summary row per key and hour is needed to link adjacent partitions.
    """
    epoch = F.lit("1970-01-01").cast(df.schema[time_col].dataType)
    df = df.withColumn(PERIOD, F.timestamp_diff("HOUR", epoch, time_col))
    period_window = Window.partitionBy(key, PERIOD).orderBy(time_col)
    window_columns = {
        "_position": F.row_number().over(period_window) + F.col("_seam.earlier_rows"),
        "_previous": F.coalesce(F.lag(value).over(period_window), "_seam.previous"),
        "_next": F.coalesce(F.lead(value).over(period_window), "_seam.next"),
    }
    joined = df.join(
        _compute_period_boundaries(df, key, time_col, value), [key, PERIOD]
    )
    return joined.withColumns(window_columns).drop(PERIOD, "_seam")


def _compute_period_boundaries(
    df: DataFrame, key: str, time_col: str, value: Column
) -> DataFrame:
    """Return, per key and period, the preceding row count and the values just before and after."""
    key_window = Window.partitionBy(key).orderBy(PERIOD)
    boundary = F.struct(
        (F.sum("rows").over(key_window) - F.col("rows")).alias("earlier_rows"),
        F.lag("last").over(key_window).alias("previous"),
        F.lead("first").over(key_window).alias("next"),
    )
    return (
        df.groupBy(key, PERIOD)
        .agg(
            F.count("*").alias("rows"),
            F.min_by(value, time_col).alias("first"),
            F.max_by(value, time_col).alias("last"),
        )
        .select(key, PERIOD, boundary.alias("_seam"))
    )
