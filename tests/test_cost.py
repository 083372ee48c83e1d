"""Tests that incremental job cost scales with new data and queries read only required tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hayloft.cli import discover_queries
from hayloft.operators.incremental import filter_new_keys_by_day
from hayloft.plans.audit import validate_layer
from hayloft.plans.store import Store
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.scratch import materialize
from hayloft.sources.dataset import SCHEMAS, Dataset
from hayloft.streaming.goats import GoatDimension
from hayloft.streaming.loads import OrderLineLoader, SalesFactLoader
from hayloft.streaming.matching import LineOrderMatcher
from hayloft.streaming.monitors import DailyRevenue
from tests.events import recorded
from tests.rows import DAY, make_df, collect_sorted, make_shop_tables
from tests.test_streaming import LINES, ORDERS, make_line_message, make_order_message

SALES_TABLES = "order_line order_header shop_customer"
REQUIRED_TABLES = {
    "sales_rollup": SALES_TABLES,
    "breed_performance": f"{SALES_TABLES} breed goat rental",
    "breed_performance_corrected": f"{SALES_TABLES} breed goat rental",
    "customer_lifetime_value": f"{SALES_TABLES} breed goat rental",
    "customer_lifetime_value_corrected": f"{SALES_TABLES} breed goat rental",
    "category_revenue_share": f"{SALES_TABLES} product product_category",
    "fact_sales_incremental": f"{SALES_TABLES} goat goat_snapshot",
    "bridge_order_goat_incremental": "order_line goat goat_snapshot",
    "dim_goat_backfill": "goat_snapshot",
}


@pytest.mark.parametrize("name", REQUIRED_TABLES)
def test_query_runs_with_only_required_tables(spark, tmp_path, sample_dir, name):
    for table in REQUIRED_TABLES[name].split():
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    assert not discover_queries()[name](spark, str(tmp_path)).isEmpty()


def test_refresh_without_new_data_does_not_scan_fact_tables(
    spark, configure, data_root
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = Store(spark).warehouse
    refresh = WarehouseRefresh(
        warehouse, Dataset(spark, str(data_root / "sf0.01")), DAY
    )
    with recorded(spark) as initial_metrics:
        refresh.run()
    with recorded(spark) as rerun_metrics:
        refresh.run()
    with recorded(spark) as validation_metrics:
        validate_layer(warehouse)

    assert "warehouse/fact_" in str(validation_metrics.plans)
    assert "warehouse/fact_" not in str(rerun_metrics.plans)
    assert rerun_metrics.rows_read < initial_metrics.rows_read / 3
    # Validation scans each table three times, and the dimensions once more for foreign key checks.
    assert validation_metrics.rows_read < 3.3 * sum(
        count for _, count in collect_sorted(warehouse.row_counts())
    )


def test_refresh_loads_late_arriving_lines_and_lines_with_late_orders(spark):
    warehouse = Store(spark).warehouse
    early_line = {"order_code": "O2", "loaded_on": date(2021, 1, 1)}

    def refresh_and_get_codes(**overrides) -> list[str]:
        WarehouseRefresh(
            warehouse,
            make_shop_tables(spark, **overrides),
            DAY,
            without=["dim_goat", "dim_product"],
        ).run(["fact_sales"])
        return [
            code
            for (code,) in collect_sorted(
                warehouse["fact_sales"].read(), "order_line_code"
            )
        ]

    assert refresh_and_get_codes(order_line=[{}, early_line]) == ["L1"]
    assert refresh_and_get_codes(
        order_line=[{}, early_line, {}], order_header=[{}, {}]
    ) == ["L1", "L2", "L3"]
    warehouse["fact_sales"].clear()
    assert refresh_and_get_codes(
        order_line=[{}, early_line, {}], order_header=[{}, {}]
    ) == ["L1", "L2", "L3"]


def test_new_key_filter_does_not_shuffle_rows_from_new_days(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    day = F.date_add(F.lit(DAY), (F.col("id") / 10).cast("int"))
    df = materialize(spark.range(1000).withColumn("day", day))
    with recorded(spark) as metrics:
        new_keys = collect_sorted(
            filter_new_keys_by_day(df, df.filter("id < 15"), "id", "day"), "id"
        )

    assert new_keys == [(key,) for key in range(15, 1000)]
    assert metrics.rows_shuffled < 200


def make_code_column(prefix: str):
    return F.format_string(f"{prefix}%07d", "id")


def make_history(spark, table: str, size: int, **columns):
    df = spark.range(size).join(make_shop_tables(spark)[table]).withColumns(columns)
    return materialize(df.orderBy(F.hash("id")).drop("id"))


def make_messages(spark):
    lines = [
        make_line_message(1, "L0000001", "O0000001"),
        make_line_message(2, "M1", "O0000002", hours=-9000),
    ]
    return make_df(spark, SCHEMAS[LINES], lines), make_df(
        spark, SCHEMAS[ORDERS], [make_order_message(1, "P1")]
    )


def line_loader(spark, root, size):
    lines_df = make_history(
        spark, "order_line", size, order_line_code=make_code_column("L")
    )
    return OrderLineLoader(spark, root, lines_df), make_messages(spark)[:1]


def fact_loader(spark, root, size):
    lines_df = make_history(
        spark, "order_line", size, order_line_code=make_code_column("L")
    )
    orders_df = make_history(
        spark, "order_header", size, order_code=make_code_column("O")
    )
    customers_df = make_shop_tables(spark)["shop_customer"]
    return SalesFactLoader(
        spark, root, lines_df, orders_df, customers_df
    ), make_messages(spark)


def daily_revenue(spark, root, size):
    orders_df = make_history(
        spark, "order_header", size, order_code=make_code_column("O")
    )
    tables = make_shop_tables(spark, order_line=[{"order_code": "O0000001"}])
    return DailyRevenue(spark, root, orders_df), (
        tables["order_line"],
        tables["rental"],
    )


def goat_dimension(spark, root, size):
    job = GoatDimension(spark, root)
    goats_df = make_history(spark, "goat", size, goat_code=make_code_column("G"))
    job.versions.compact_every = job.sightings.compact_every = 2
    snapshot_times = [
        F.lit(datetime(2025, month, 1)).cast("timestamp_ntz") for month in (1, 2)
    ]
    job.process(goats_df.withColumn("taken_at", snapshot_times[0]), 1)
    changed_df = make_shop_tables(
        spark, goat=[{"goat_code": "G0000001", "available": False}]
    )["goat"]
    return job, [changed_df.withColumn("taken_at", snapshot_times[1])]


def matcher(spark, root, size):
    job, (lines_df, orders_df) = LineOrderMatcher(spark, root), make_messages(spark)
    earlier_sent_at = F.col("sent_at") - F.make_dt_interval(
        hours=(F.col("id") % 100 + 10).cast("int")
    )
    older_orders_df = (
        spark.range(size).join(orders_df).withColumn("sent_at", earlier_sent_at)
    )
    job.process(job.prepare(lines_df, older_orders_df), 1)
    return job, (lines_df, orders_df)


@pytest.mark.parametrize(
    "start", [line_loader, fact_loader, daily_revenue, goat_dimension, matcher]
)
def test_batch_cost_stays_bounded_with_10x_history(spark, configure, tmp_path, start):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxRecordsPerFile": "500",
        }
    )
    batch_metrics = []
    for size in (1500, 15_000):
        job, input_dfs = start(spark, f"{tmp_path}/{size}", size)
        with recorded(spark) as metrics:
            job.process(job.prepare(*input_dfs), 2)
        batch_metrics.append(metrics)
    small_history_metrics, large_history_metrics = batch_metrics

    assert (
        large_history_metrics.rows_shuffled <= small_history_metrics.rows_shuffled + 20
    )
    assert large_history_metrics.rows_read <= 1.5 * small_history_metrics.rows_read
