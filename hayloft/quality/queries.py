"""Entry points for the data quality checks, each taking a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hayloft.model.periods import CALENDAR, Calendar
from hayloft.operators import constraints
from hayloft.plans.store import build_tables
from hayloft.quality import feeds, stored, warehouse
from hayloft.reports.dimensional import monthly_fact_revenue
from hayloft.reports.operational import monthly_revenue
from hayloft.sources.dataset import Dataset, read_table, read_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or missing primary keys in the incoming feeds."""
    return feeds.find_key_violations(read_table(spark, data_dir, "csv_record"))


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and breed names that multiple keys would share if the feeds loaded unchecked."""
    dataset = Dataset(spark, data_dir)
    violations_df = feeds.find_unique_violations(dataset["csv_record"], dataset)
    return violations_df.select("feed", "code", "value", "record_id", "holders")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming foreign keys with no stored or incoming parent row."""
    dataset = Dataset(spark, data_dir)
    violations_df = feeds.find_dangling_references(dataset["csv_record"], dataset)
    return violations_df.select("record_id", "feed", "column_name", "value")


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required fields of incoming records."""
    return _run_field_check(
        spark, data_dir, constraints.check_not_null, "column_name", "code"
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values outside their column's allowed set."""
    return _run_field_check(
        spark, data_dir, constraints.check_domain, "column_name", "value"
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming prices, quantities and totals below the allowed range after rounding to cents."""
    return _run_field_check(
        spark, data_dir, constraints.check_range, "column_name", "value"
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming order lines without exactly one item, and rentals that end before they start."""
    return _run_field_check(spark, data_dir, constraints.check_row, "code", "problem")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming fields that are unparseable or too long, and line totals that overflow."""
    return _run_field_check(
        spark, data_dir, constraints.check_types, "column_name", "problem", "value"
    )


def _run_field_check(
    spark: SparkSession, data_dir: str, check: constraints.Check, *detail_columns: str
) -> DataFrame:
    records = read_table(spark, data_dir, "csv_record")
    return feeds.find_field_violations(records, check).select(
        "record_id", "feed", *detail_columns
    )


def ignored_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates to stored rows that the insert-only load ignores, with the changed columns."""
    dataset = Dataset(spark, data_dir)
    return feeds.find_ignored_changes(dataset["csv_record"], dataset)


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key, referential integrity and rule violations in typed tables before import."""
    return stored.find_constraint_violations(Dataset(spark, data_dir))


def check_calendar_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find order and rental dates outside the warehouse calendar."""
    headers_df, rentals_df = read_tables(spark, data_dir, "order_header", "rental")
    return stored.find_dates_outside_calendar(headers_df, rentals_df, calendar)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header total does not match their order lines."""
    return stored.find_unreconciled_orders(
        *read_tables(spark, data_dir, "order_header", "order_line")
    )


def rental_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals of the same goat with overlapping dates."""
    return stored.find_double_bookings(read_table(spark, data_dir, "rental"))


def sold_goat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goats that are still traded or offered after being sold."""
    tables = read_tables(
        spark, data_dir, "goat", "order_header", "order_line", "rental"
    )
    return stored.find_sold_goat_conflicts(*tables)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue in the operational and fact tables, reporting any fact shortfall."""
    transaction_dfs = read_tables(
        spark, data_dir, "order_header", "order_line", "rental"
    )
    warehouse_dfs = build_tables(
        spark, data_dir, "fact_sales", "fact_rental", "dim_date"
    )
    return warehouse.reconcile_revenue(
        monthly_revenue(*transaction_dfs), monthly_fact_revenue(*warehouse_dfs)
    )
