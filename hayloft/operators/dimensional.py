"""Date dimensions and bridge table weights."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hayloft.functions.dates import date_key, is_weekend, iso_weekday
from hayloft.functions.money import rounded_ratio
from hayloft.operators.skew import with_group_size

NAME_WIDTH = len("Wednesday")
DAYS_PER_TASK = 100_000


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `full_date` row per day from `start_date` to `end_date`, inclusive."""
    num_days = (end_date - start_date).days + 1
    offsets = spark.range(num_days, numPartitions=num_days // DAYS_PER_TASK + 1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )


def date_dimension(
    spark: SparkSession, start_date: date, end_date: date, *, pad_names: bool = True
) -> DataFrame:
    """Build the date dimension. `pad_names` pads English day and month names to nine characters."""

    def format_name(pattern: str) -> Column:
        name = F.date_format("full_date", pattern)
        return F.rpad(name, NAME_WIDTH, " ") if pad_names else name

    date_parts = {
        "day_of_week": iso_weekday,
        "day_of_month": F.dayofmonth,
        "month_num": F.month,
        "quarter": F.quarter,
        "year": F.year,
    }
    return date_series(spark, start_date, end_date).withColumns(
        {
            "date_key": date_key("full_date"),
            **{
                name: extract("full_date").cast("smallint")
                for name, extract in date_parts.items()
            },
            "day_name": format_name("EEEE"),
            "month_name": format_name("MMMM"),
            "is_weekend": is_weekend("full_date"),
        }
    )


def with_equal_weights(
    df: DataFrame, group_key: str, row_key: str, weight_type: DecimalType
) -> DataFrame:
    """Add `weight_factor`, the reciprocal of the row's group size.

    Each weight is rounded independently, so three weights sum to 0.9999 at four decimal places.
    """
    weight = rounded_ratio(F.lit(1), F.col("_size"), weight_type.scale).cast(
        weight_type
    )
    sized_df = with_group_size(df, [group_key], "_size", spread_by=row_key)
    return sized_df.withColumn("weight_factor", weight).drop("_size")
