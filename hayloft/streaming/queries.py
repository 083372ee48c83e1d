"""Entry points that replay each streaming job, given a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hayloft.scratch import create_scratch_folder
from hayloft.sources.dataset import read_tables
from hayloft.streaming.goats import GoatDimension
from hayloft.streaming.job import StreamJob
from hayloft.streaming.loads import DeliveryRouter, OrderLineLoader, SalesFactLoader
from hayloft.streaming.matching import LineOrderMatcher
from hayloft.streaming.monitors import DailyRevenue, FeedHealth, OrderStatus
from hayloft.streaming.replay import replay


def stream_stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route delivered records to typed tables, and count valid and rejected records per file."""
    return _replay_job(DeliveryRouter, spark, data_dir, order="record_id")


def stream_load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and append new order lines, keeping the first valid message for each."""
    return _replay_job(OrderLineLoader, spark, data_dir, order="row_id")


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales facts from line and order messages, buffering lines until their order arrives."""
    return _replay_job(SalesFactLoader, spark, data_dir, order="row_id")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per source from lines and rentals replayed in load order."""
    return _replay_job(DailyRevenue, spark, data_dir, order="loaded_on")


def stream_dim_goat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version the goat dimension from successive snapshots, and return the current versions."""
    return _replay_job(GoatDimension, spark, data_dir, order="taken_at")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's latest status, handling duplicate and out-of-order messages."""
    return _replay_job(OrderStatus, spark, data_dir, order="row_id")


def stream_match_lines_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join line messages to order messages sent within an hour, keeping unmatched lines."""
    return _replay_job(LineOrderMatcher, spark, data_dir, order="row_id")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the line feed's message count, invalid count and valid amount per `sent_at` hour."""
    return _replay_job(FeedHealth, spark, data_dir, order="row_id")


def _replay_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, order: str
) -> DataFrame:
    job = job_class.on_dataset(spark, create_scratch_folder(spark, "stream"), data_dir)
    return replay(job, read_tables(spark, data_dir, *job_class.inputs), order)
