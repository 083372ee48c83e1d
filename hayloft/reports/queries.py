"""Entry points that run the standard reports from a Spark session and a dataset directory.

Datasets contain no warehouse tables, so each warehouse report first builds the ones it reads.
To report on an existing warehouse, call `hayloft.reports.dimensional` on its tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hayloft.model.periods import REPORTING_DATE
from hayloft.plans.store import build_scratch_tables
from hayloft.reports import dimensional, operational
from hayloft.sources.dataset import read_tables

BREED_STAR = ("dim_breed", "dim_goat", "fact_sales", "fact_rental")
CUSTOMER_STAR = ("dim_customer", "fact_sales", "fact_rental")


def available_inventory(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Return goats flagged available, with their breed and age as of `run_date`."""
    goats, breeds = read_tables(spark, data_dir, "goat", "breed")
    return operational.available_inventory(goats, breeds, run_date)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend on orders and rentals, highest first."""
    tables = read_tables(
        spark, data_dir, "shop_customer", "order_header", "order_line", "rental"
    )
    return operational.customer_spend(*tables)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from goat sales, product sales and rentals."""
    tables = read_tables(spark, data_dir, "order_header", "order_line", "rental")
    return operational.monthly_revenue(*tables)


def rental_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goat's rental count, days and revenue, most rented first."""
    return operational.rental_utilisation(
        *read_tables(spark, data_dir, "goat", "breed", "rental")
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, units sold and revenue by category and parent category."""
    table_names = ("order_header", "order_line", "product", "product_category")
    return operational.category_sales(*read_tables(spark, data_dir, *table_names))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up warehouse sales by year, quarter and line type, with subtotals."""
    unused_dims = ("dim_product", "dim_goat")
    tables = build_scratch_tables(
        spark, data_dir, "fact_sales", "dim_date", without=unused_dims
    )
    return dimensional.sales_rollup(*tables)


def rental_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse rentals by start month and event type."""
    tables = build_scratch_tables(spark, data_dir, "fact_rental", "dim_date")
    return dimensional.rental_seasonality(*tables)


def breed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per breed as historically published, inflated by join fan-out."""
    return dimensional.breed_performance(
        *_build_star_schema(spark, data_dir, BREED_STAR)
    )


def breed_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per breed, counting each amount once and excluding cancelled sales."""
    tables = _build_star_schema(spark, data_dir, BREED_STAR)
    return dimensional.breed_performance(*tables, corrected=True)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetime value as historically published, inflated by join fan-out."""
    return dimensional.customer_lifetime_value(
        *_build_star_schema(spark, data_dir, CUSTOMER_STAR)
    )


def customer_lifetime_value_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetime value, counting each amount once."""
    tables = _build_star_schema(spark, data_dir, CUSTOMER_STAR)
    return dimensional.customer_lifetime_value(*tables, corrected=True)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's quarterly product revenue and its share of the quarter's total."""
    table_names = ("fact_sales", "dim_date", "dim_product", "dim_product_category")
    tables = build_scratch_tables(spark, data_dir, *table_names, without=["dim_goat"])
    return dimensional.category_revenue_share(*tables)


def _build_star_schema(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...]
) -> list[DataFrame]:
    return build_scratch_tables(spark, data_dir, *table_names, without=["dim_product"])
