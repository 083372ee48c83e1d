"""Revenue trends and the impact of late-arriving or updated data on reported figures.

All window functions here run over daily or monthly aggregates, never over transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.functions.dates import month_label, month_start
from hayloft.functions.money import money_or_zero, money_sum
from hayloft.model.operational import ORDER_HEADER
from hayloft.model.periods import Calendar
from hayloft.model.sales import (
    is_not_cancelled,
    line_amount,
    uncancelled_orders,
    order_amounts,
)
from hayloft.operators.constraints import validate
from hayloft.operators.dimensional import date_series
from hayloft.operators.frames import union_by_name
from hayloft.plans.order_updates import get_latest_messages
from hayloft.sources.staging import stage_messages

TRAILING_DAYS = 28
DAYS_IN_52_WEEKS = 364


def revenue_trend(
    headers: DataFrame, lines: DataFrame, rentals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute revenue for each calendar day, with a trailing sum, a year-to-date total and the
    revenue on the same weekday a year earlier. Dates outside the calendar are excluded throughout.
    """
    amounts = [
        uncancelled_orders(headers, lines).select("order_date", "amount"),
        rentals.filter(is_not_cancelled()).select("rental_date", "rental_price"),
    ]
    daily_revenue = (
        union_by_name(df.toDF("full_date", "amount") for df in amounts)
        .filter(calendar.covers("full_date"))
        .groupBy("full_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    date_window = Window.orderBy("full_date")
    trailing_window = date_window.rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    return (
        date_series(headers.sparkSession, calendar.first, calendar.last)
        .join(daily_revenue, "full_date", "left")
        .withColumn("revenue", money_or_zero("revenue"))
        .withColumns(
            {
                "revenue_28d": F.sum("revenue").over(trailing_window),
                "revenue_ytd": F.sum("revenue").over(
                    date_window.partitionBy(F.year("full_date"))
                ),
                "revenue_year_ago": F.lag("revenue", DAYS_IN_52_WEEKS).over(
                    date_window
                ),
            }
        )
    )


def revenue_restatement(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Break down monthly sales by the month in which both a line and its order had been loaded."""
    line_totals = lines.groupBy(
        "order_code", F.col("loaded_on").alias("line_loaded_on")
    ).agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    month_window = Window.partitionBy("month")
    return (
        line_totals.join(headers.filter(is_not_cancelled()), "order_code")
        .groupBy(
            month_start("order_date").alias("month"),
            month_start(F.greatest("loaded_on", "line_loaded_on")).alias("known_month"),
        )
        .agg(F.sum("lines").alias("lines"), money_sum("amount").alias("added_revenue"))
        .withColumns(
            {
                "revenue_so_far": F.sum("added_revenue").over(
                    month_window.orderBy("known_month")
                ),
                "final_revenue": F.sum("added_revenue").over(month_window),
            }
        )
        .withColumns({name: month_label(name) for name in ("month", "known_month")})
    )


def status_drift(
    headers: DataFrame, lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compare monthly revenue using each order's status at load time and its latest status.

    Facts are insert-only, so the difference is the error in every warehouse sales report.
    """
    validated = validate(stage_messages(messages, ORDER_HEADER), ORDER_HEADER)
    latest = get_latest_messages(validated).select(
        "order_code", F.col("status").alias("latest_status")
    )
    was_active = is_not_cancelled()
    is_active = is_not_cancelled(F.coalesce("latest_status", "status"))
    loaded_revenue = money_sum(F.when(was_active, F.col("amount")))
    latest_revenue = money_sum(F.when(is_active, F.col("amount")))
    return (
        headers.join(order_amounts(lines), "order_code")
        .join(latest, "order_code", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            loaded_revenue.alias("loaded_revenue"),
            latest_revenue.alias("latest_revenue"),
            (loaded_revenue - latest_revenue).alias("overstatement"),
            F.count_if(was_active & ~is_active).alias("orders_cancelled"),
            F.count_if(is_active & ~was_active).alias("orders_revived"),
        )
        .withColumn("month", month_label("month"))
    )
