"""Reports on the operational tables, which always reflect the latest order statuses.

Transactions are aggregated by key before joining to customers, goats or products to avoid join
skew. Sorts end with a unique tiebreaker, which spreads large groups of ties across tasks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.functions.dates import age_label, inclusive_days, month_label, month_start
from hayloft.functions.money import MONEY, money_or_zero, money_sum, rounded_ratio
from hayloft.functions.text import full_name
from hayloft.model.sales import (
    is_not_cancelled,
    line_amount,
    uncancelled_orders,
    product_sales,
)
from hayloft.operators.frames import union_by_name
from hayloft.operators.hierarchy import with_parent_label

REVENUE_STREAMS = ("goat_sales", "product_sales", "rental_revenue")


def available_inventory(
    goats: DataFrame, breeds: DataFrame, run_date: date
) -> DataFrame:
    """Return goats flagged available, with breed and age, even if sold or quarantined."""
    return (
        goats.filter("available")
        .join(breeds, "breed_code")
        .select(
            "goat_code",
            "name",
            "breed_name",
            "size_category",
            "gender",
            "color",
            "health_status",
            age_label(F.col("birth_date"), F.lit(run_date)).alias("age"),
        )
        .orderBy("breed_name", "name", "goat_code")
    )


def customer_spend(
    customers: DataFrame, headers: DataFrame, lines: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Return each customer's spend on orders and rentals, excluding orders without lines."""
    sales_by_customer = (
        uncancelled_orders(headers, lines)
        .groupBy("customer_code")
        .agg(F.sum("amount").alias("sales_total"), F.count("*").alias("orders"))
    )
    rentals_by_customer = (
        rentals.filter(is_not_cancelled())
        .groupBy("customer_code")
        .agg(
            F.sum("rental_price").alias("rentals_total"), F.count("*").alias("rentals")
        )
    )
    sales_total = money_or_zero("sales_total")
    rentals_total = money_or_zero("rentals_total")
    return (
        customers.join(sales_by_customer, "customer_code", "left")
        .join(rentals_by_customer, "customer_code", "left")
        .select(
            "customer_code",
            full_name("first_name", "last_name").alias("customer_name"),
            "email",
            sales_total.alias("sales_total"),
            rentals_total.alias("rentals_total"),
            (sales_total + rentals_total).alias("grand_total"),
            F.zeroifnull("orders").alias("orders"),
            F.zeroifnull("rentals").alias("rentals"),
        )
        .orderBy(F.desc("grand_total"), "customer_code")
    )


def monthly_revenue(
    headers: DataFrame, lines: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Return monthly goat, product and rental revenue, attributing rentals to their start month."""
    sales_by_order = lines.groupBy("order_code").agg(
        F.sum(F.when(F.col("goat_code").isNotNull(), line_amount())).alias(
            "goat_sales"
        ),
        F.sum(F.when(F.col("product_code").isNotNull(), line_amount())).alias(
            "product_sales"
        ),
    )
    sales = headers.filter(is_not_cancelled()).join(sales_by_order, "order_code")
    return revenue_by_month(
        sales.select(F.col("order_date").alias("day"), "goat_sales", "product_sales"),
        rentals.filter(is_not_cancelled()).select(
            F.col("rental_date").alias("day"),
            F.col("rental_price").alias("rental_revenue"),
        ),
    )


def revenue_by_month(*revenue_dfs: DataFrame) -> DataFrame:
    """Sum revenue by month across DataFrames with `day` and a subset of `REVENUE_STREAMS`."""
    goat_revenue, product_revenue, rental_revenue = map(F.col, REVENUE_STREAMS)
    return (
        union_by_name(revenue_dfs)
        .groupBy(month_start("day").alias("month"))
        .agg(*[money_sum(name).alias(name) for name in REVENUE_STREAMS])
        .withColumns(
            {
                "month": month_label("month"),
                "total_revenue": goat_revenue + product_revenue + rental_revenue,
            }
        )
        .orderBy("month")
    )


def rental_utilisation(
    goats: DataFrame, breeds: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Return each goat's rental count, days and revenue; totals are null if it has no rentals."""
    rentals_by_goat = (
        rentals.filter(is_not_cancelled())
        .groupBy("goat_code")
        .agg(
            F.count("*").alias("times_rented"),
            F.sum(inclusive_days("rental_date", "return_date")).alias(
                "total_days_rented"
            ),
            F.sum("rental_price").cast(MONEY).alias("total_rental_revenue"),
        )
    )
    mean_price = rounded_ratio(F.col("total_rental_revenue"), F.col("times_rented"))
    return (
        goats.join(breeds, "breed_code")
        .join(rentals_by_goat, "goat_code", "left")
        .select(
            "goat_code",
            "name",
            "breed_name",
            F.zeroifnull("times_rented").alias("times_rented"),
            "total_days_rented",
            "total_rental_revenue",
            mean_price.alias("avg_rental_price"),
        )
        .orderBy(
            F.desc("times_rented"),
            F.desc_nulls_first("total_rental_revenue"),
            "goat_code",
        )
    )


def category_sales(
    headers: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate product sales by category name and direct parent name.

    A root category uses its own name as `top_category`.
    """
    category_names = with_parent_label(
        categories, "category_code", "parent_category_code", "category_name"
    )
    return (
        product_sales(headers, lines)
        .join(products, "product_code")
        .groupBy("category_code")
        .agg(
            F.count("*").alias("products"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
        )
        .join(category_names, "category_code")
        .groupBy(
            F.coalesce("parent_category_name", "category_name").alias("top_category"),
            F.col("category_name").alias("sub_category"),
        )
        .agg(
            F.sum("products").alias("distinct_products"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "top_category", "sub_category")
    )
