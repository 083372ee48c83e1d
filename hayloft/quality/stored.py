"""Data quality checks on the stored operational tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.functions.money import money_or_zero
from hayloft.model.operational import TABLES
from hayloft.model.periods import Calendar
from hayloft.model.sales import is_not_cancelled, order_amounts
from hayloft.operators.frames import row_counts, union_by_name
from hayloft.operators.integrity import check_tables
from hayloft.operators.intervals import count_overlaps


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and violated constraints; a valid table yields one row."""
    table_counts = row_counts({spec.name: tables[spec.name] for spec in TABLES}).toDF(
        "tbl", "table_rows"
    )
    return table_counts.join(check_tables(tables, TABLES), "tbl", "left").fillna(
        0, "rows"
    )


def find_dates_outside_calendar(
    headers: DataFrame, rentals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return order and rental dates outside the calendar, with a row count and an example code.

    Rows with these dates would be excluded from the fact tables.
    """
    date_sources = (
        (headers, "order_date", "order_code"),
        (rentals, "rental_date", "rental_code"),
        (rentals, "return_date", "rental_code"),
    )
    missing_dates = union_by_name(
        df.filter(~calendar.covers(date_column))
        .select(F.lit(date_column), date_column, key_column)
        .toDF("column_name", "missing_date", "code")
        for df, date_column, key_column in date_sources
    )
    return missing_dates.groupBy("column_name", "missing_date").agg(
        F.count("*").alias("row_count"), F.min("code").alias("first_code")
    )


def find_unreconciled_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with mismatched header and line totals, no header, or no lines."""
    difference = F.col("total_amount") - money_or_zero("amount")
    finding = (
        F.when(F.col("total_amount").isNull(), "no_header")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(difference > 0, "header_higher")
        .when(difference < 0, "header_lower")
    )
    return (
        headers.join(order_amounts(lines), "order_code", "full")
        .select(
            "order_code",
            "total_amount",
            F.zeroifnull("line_count").alias("line_count"),
            money_or_zero("amount").alias("lines_total"),
            difference.alias("difference"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def find_double_bookings(rentals: DataFrame) -> DataFrame:
    """Return rentals whose dates overlap other rentals of the same goat, with overlap counts."""
    bookings = rentals.filter(
        is_not_cancelled() & (F.col("return_date") >= F.col("rental_date"))
    ).select("rental_code", "goat_code", "rental_date", "return_date")
    overlap_counts = count_overlaps(
        bookings, "goat_code", "rental_date", "return_date", "clashes"
    )
    return overlap_counts.filter(F.col("clashes") > 0)


def find_sold_goat_conflicts(
    goats: DataFrame, headers: DataFrame, lines: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Return sold goats that were sold again, rented afterwards or are still flagged available."""
    sales = (
        lines.filter(F.col("goat_code").isNotNull())
        .select("goat_code", "order_code")
        .distinct()
        .join(headers.filter(is_not_cancelled()), "order_code")
        .groupBy("goat_code")
        .agg(F.min("order_date").alias("first_sold"), F.count("*").alias("times_sold"))
    )
    # Pre-aggregate to one row per goat and day to limit join skew.
    daily_rentals = (
        rentals.filter(is_not_cancelled()).groupBy("goat_code", "rental_date").count()
    )
    rentals_after_sale = F.when(
        F.col("rental_date") > F.col("first_sold"), F.col("count")
    ).otherwise(0)
    return (
        sales.join(daily_rentals, "goat_code", "left")
        .groupBy("goat_code", "first_sold", "times_sold")
        .agg(F.sum(rentals_after_sale).alias("rentals_after_sale"))
        .join(goats.select("goat_code", "available"), "goat_code")
        .filter(
            (F.col("times_sold") > 1)
            | (F.col("rentals_after_sale") > 0)
            | F.col("available")
        )
    )
