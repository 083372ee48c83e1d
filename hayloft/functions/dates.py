"""Date arithmetic and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, so fact loads need no date dimension lookup."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month. Group by this and format after aggregating."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format the date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return iso_weekday(day) >= 6


def inclusive_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days in a date range, including both endpoints."""
    return F.datediff(end_date, start_date) + 1


def whole_months(start_date: Column, end_date: Column) -> Column:
    """Count completed calendar months. Unlike `months_between`, 31 January to 28 February is 0."""
    months = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
    return months - (F.dayofmonth(end_date) < F.dayofmonth(start_date)).cast("int")


def age_label(birth_date: Column, as_of: Column) -> Column:
    """Format an age, e.g. '2 y 3 m'. A birth date after `as_of` gives a negative age: '0 y -4 m'."""
    months = F.when(birth_date <= as_of, whole_months(birth_date, as_of)).otherwise(
        -whole_months(as_of, birth_date)
    )
    years = (months / 12).cast("int")
    return F.concat(
        years.cast("string"), F.lit(" y "), (months % 12).cast("string"), F.lit(" m")
    )
