"""Sales and revenue definitions shared by all reports.

Revenue is always computed from order lines. The order header's `total_amount` often does not
match them and is never summed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANCELLED = "cancelled"


def is_not_cancelled(status: Column | str = "status") -> Column:
    """Return true unless cancelled, so booked rentals and unshipped orders count as revenue."""
    return (F.col(status) if isinstance(status, str) else status) != CANCELLED


def line_amount() -> Column:
    """Compute the exact line amount, even if it would overflow the stored `line_total`."""
    return F.col("quantity") * F.col("unit_price")


def line_type() -> Column:
    """Return 'goat' if the line has a `goat_code`, otherwise 'product'."""
    return F.when(F.col("goat_code").isNotNull(), "goat").otherwise("product")


def order_amounts(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order: `order_code`, `line_count` and `amount`."""
    return lines.groupBy("order_code").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("amount")
    )


def uncancelled_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return uncancelled orders that have lines, with their `line_count` and `amount`.

    Lines are pre-aggregated, so the join to headers is one-to-one regardless of order size.
    """
    return headers.filter(is_not_cancelled()).join(order_amounts(lines), "order_code")


def uncancelled_product_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return product lines of uncancelled orders, enriched with `customer_code` and `order_date`."""
    orders = headers.filter(is_not_cancelled()).select(
        "order_code", "customer_code", "order_date"
    )
    return lines.filter(F.col("product_code").isNotNull()).join(orders, "order_code")


def product_sales(headers: DataFrame, lines: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate uncancelled `units_sold` and `revenue` by product and optional order date periods.

    Join product attributes after this aggregation, when best sellers are no longer hot keys.
    """
    return (
        uncancelled_product_lines(headers, lines)
        .groupBy("product_code", *periods)
        .agg(
            F.sum("quantity").alias("units_sold"), F.sum(line_amount()).alias("revenue")
        )
    )
