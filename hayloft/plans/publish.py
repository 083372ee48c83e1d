"""Publishing of the ten standard reports, with control totals for reconciliation."""

import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.functions.money import money_sum
from hayloft.operators.frames import union_by_name
from hayloft.plans.release import release, read_released_tables
from hayloft.reports import dimensional, operational
from hayloft.sources.filesystem import exists, literal_path, move
from hayloft.sources.tables import Layer


class Report(NamedTuple):
    """A report's rows and the column summed for its control total, if any."""

    rows: DataFrame
    control_column: str | None


def build_standard_reports(
    source: Mapping[str, DataFrame], warehouse: Mapping[str, DataFrame], run_date: date
) -> dict[str, Report]:
    """Build five reports from the operational tables in `source` and five from the warehouse."""
    goat = source["goat"]
    breed = source["breed"]
    customer = source["shop_customer"]
    product = source["product"]
    category = source["product_category"]
    headers = source["order_header"]
    lines = source["order_line"]
    rental = source["rental"]
    fact_sales, fact_rental, dim_date = map(
        warehouse.get, ("fact_sales", "fact_rental", "dim_date")
    )
    dim_breed, dim_goat, dim_customer = map(
        warehouse.get, ("dim_breed", "dim_goat", "dim_customer")
    )
    dim_product, dim_category = map(
        warehouse.get, ("dim_product", "dim_product_category")
    )
    return {
        "available_inventory": Report(
            operational.available_inventory(goat, breed, run_date), None
        ),
        "customer_spend": Report(
            operational.customer_spend(customer, headers, lines, rental), "grand_total"
        ),
        "monthly_revenue": Report(
            operational.monthly_revenue(headers, lines, rental), "total_revenue"
        ),
        "rental_utilisation": Report(
            operational.rental_utilisation(goat, breed, rental), "total_rental_revenue"
        ),
        "category_sales": Report(
            operational.category_sales(headers, lines, product, category), "revenue"
        ),
        "sales_rollup": Report(
            dimensional.sales_rollup(fact_sales, dim_date), "revenue"
        ),
        "rental_seasonality": Report(
            dimensional.rental_seasonality(fact_rental, dim_date), "revenue"
        ),
        "breed_performance": Report(
            dimensional.breed_performance(dim_breed, dim_goat, fact_sales, fact_rental),
            "total_revenue",
        ),
        "customer_lifetime_value": Report(
            dimensional.customer_lifetime_value(dim_customer, fact_sales, fact_rental),
            "lifetime_value",
        ),
        "category_revenue_share": Report(
            dimensional.category_revenue_share(
                fact_sales, dim_date, dim_product, dim_category
            ),
            "revenue",
        ),
    }


def publish(
    source: Mapping[str, DataFrame], warehouse: Layer, reports_dir: str, run_date: date
) -> DataFrame:
    """Overwrite each report in its own directory and return control totals read from the output.

    The warehouse must pass its release checks first. Control totals are written last, so their
    presence indicates that all ten reports are complete.
    """

    def publish_report(name: str, report: Report) -> DataFrame:
        return write_report(report.rows, reports_dir, name).select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            money_sum(report.control_column or F.lit(0)).alias("control_total"),
        )

    release(warehouse)
    reports = build_standard_reports(source, read_released_tables(warehouse), run_date)
    totals = run_concurrently(
        warehouse.spark, [partial(publish_report, *item) for item in reports.items()]
    )
    return write_report(union_by_name(totals), reports_dir, "control_totals")


def write_report(df: DataFrame, reports_dir: str, name: str) -> DataFrame:
    """Overwrite a report and read it back. Its directory holds one version as plain Parquet.

    The new version is written to a staging directory and then moved into place, so a failed write
    leaves the old version readable. The old version is archived under `<reports_dir>_editions`.
    """
    spark = df.sparkSession
    report_path = f"{reports_dir}/{name}"
    version_prefix = f"{reports_dir}_editions/{name}/{uuid.uuid4().hex}"
    df.write.parquet(f"{version_prefix}-draft")
    if exists(spark, report_path):
        move(spark, report_path, f"{version_prefix}-earlier")
    move(spark, f"{version_prefix}-draft", report_path)
    return spark.read.schema(df.schema).parquet(literal_path(report_path))


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read the latest complete version of a report."""
    if not exists(spark, f"{reports_dir}/{name}"):
        raise FileNotFoundError(
            f"No report named {name} has been published in {reports_dir}."
        )
    return spark.read.parquet(literal_path(f"{reports_dir}/{name}"))
