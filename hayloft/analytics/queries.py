"""Analytics query entry points, each taking a SparkSession and a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hayloft.analytics import customers, herd, products, revenue, sketches
from hayloft.model.periods import CALENDAR, CLOSE_OF_2024
from hayloft.sources.dataset import DatasetAsOf, read_table, read_tables

ORDERS = ("order_header", "order_line")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its 28-day rolling sum, year-to-date total and 52-week lag."""
    return revenue.revenue_trend(
        *read_tables(spark, data_dir, *ORDERS, "rental"), CALENDAR
    )


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each month's sales grew as late-arriving orders and lines were loaded."""
    return revenue.revenue_restatement(*read_tables(spark, data_dir, *ORDERS))


def stale_fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue error in insert-only facts after orders are cancelled or reinstated."""
    return revenue.status_drift(
        *read_tables(spark, data_dir, *ORDERS, "stg_order_header")
    )


def daily_rental_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active rentals and goats rented out for each calendar day."""
    return herd.rental_occupancy(read_table(spark, data_dir, "rental"), CALENDAR)


def rental_goat_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rental to the goat version as of its start date, to find rentals of unfit goats."""
    return herd.goat_state_at_rental(
        *read_tables(spark, data_dir, "rental", "goat_snapshot")
    )


def revenue_on_closed_versions(
    spark: SparkSession, data_dir: str, cutoff_date: date = CLOSE_OF_2024
) -> DataFrame:
    """Return revenue loaded by `cutoff_date` that today's refresh drops from the breed report."""
    snapshot = DatasetAsOf(spark, data_dir, cutoff_date)
    transactions = [snapshot[name] for name in (*ORDERS, "rental")]
    current_goats = read_table(spark, data_dir, "goat")
    return herd.revenue_on_closed_versions(
        snapshot["goat"], current_goats, *transactions
    )


def bridge_weighted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate revenue from supplies ordered with goats to those goats' breeds."""
    return herd.allocate_supplies_by_breed(
        *read_tables(spark, data_dir, *ORDERS, "goat", "breed")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and year."""
    return products.top_products(*read_tables(spark, data_dir, *ORDERS, "product"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in three or more orders, with their lift."""
    return products.frequent_product_pairs(*read_tables(spark, data_dir, *ORDERS))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, or flag it as orphaned or leading to a cycle."""
    return products.category_paths(read_table(spark, data_dir, "product_category"))


def category_subtree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product revenue through the full category hierarchy."""
    tables = read_tables(spark, data_dir, *ORDERS, "product", "product_category")
    return products.subtree_revenue(*tables)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly active customers and revenue for each registration-year cohort."""
    tables = read_tables(spark, data_dir, "shop_customer", *ORDERS, "rental")
    return customers.cohort_retention(*tables)


def city_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, customers and revenue by city, payment method and weekend flag."""
    tables = read_tables(spark, data_dir, "shop_customer", *ORDERS)
    return customers.city_sales_cube(*tables, CALENDAR)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts linked by email or phone number."""
    return customers.resolve_customer_identities(
        read_table(spark, data_dir, "shop_customer")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month, per year and overall."""
    return sketches.active_customers(
        *read_tables(spark, data_dir, "order_header", "rental")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per year and payment method."""
    return sketches.order_value_quantiles(*read_tables(spark, data_dir, *ORDERS))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.5% of all product order lines."""
    return sketches.frequent_products(read_table(spark, data_dir, "order_line"))
