"""Entry points that run each model given a Spark session and a dataset directory.

The default dates hold out the most recent data so that predictions can be evaluated against it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hayloft.learning.cancellations import score_cancellations
from hayloft.learning.demand import forecast_demand
from hayloft.learning.recommendations import recommend_products
from hayloft.learning.segments import segment_customers
from hayloft.model.periods import FORECAST_START, HOLDOUT_START, REPORTING_DATE
from hayloft.sources.dataset import read_table, read_tables

ORDERS = ("order_header", "order_line")


def rental_cancellation_model(
    spark: SparkSession, data_dir: str, split_date: date = HOLDOUT_START
) -> DataFrame:
    """Predict the cancellation probability of each rental starting on or after `split_date`."""
    return score_cancellations(read_table(spark, data_dir, "rental"), split_date)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return six months of forecast and actual units per category."""
    return forecast_demand(*read_tables(spark, data_dir, *ORDERS, "product"), start)


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = HOLDOUT_START
) -> DataFrame:
    """Rank the top ten products that each customer has not yet purchased."""
    return recommend_products(*read_tables(spark, data_dir, *ORDERS), before)


def customer_segments(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Compute RFM metrics and assign one of five segments to each customer with purchases."""
    return segment_customers(*read_tables(spark, data_dir, *ORDERS), run_date)
