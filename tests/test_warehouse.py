"""Tests for incremental warehouse refreshes."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hayloft.model.periods import Calendar
from hayloft.operators.dimensional import date_dimension
from hayloft.plans.audit import validate_layer
from hayloft.plans.compaction import compact
from hayloft.plans.publish import publish
from hayloft.plans.store import Store
from hayloft.plans.warehouse import (
    WarehouseRefresh,
    backfill_goats,
    get_outside_calendar_table,
)
from hayloft.sources.dataset import Dataset, DatasetAsOf
from tests.comparison import to_tuples
from tests.outages import outage
from tests.rows import DAY, make_goat_line, collect_sorted, make_shop_tables

LATER = date(2024, 3, 10)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Store(spark, str(tmp_path)).warehouse


def collect_tables(warehouse) -> dict[str, list]:
    return {name: collect_sorted(df) for name, df in warehouse.read_all().items()}


def test_date_dimension_derives_calendar_attributes(spark):
    sunday = date(2021, 1, 3)
    assert date_dimension(spark, sunday, sunday).first().asDict() == {
        "date_key": 20210103,
        "full_date": sunday,
        "day_of_week": 7,
        "day_name": "Sunday   ",
        "day_of_month": 3,
        "month_num": 1,
        "month_name": "January  ",
        "quarter": 1,
        "year": 2021,
        "is_weekend": True,
    }
    assert (
        date_dimension(spark, sunday, sunday, pad_names=False).first().day_name
        == "Sunday"
    )
    with pytest.raises(ValueError):
        Calendar(LATER, DAY)


def test_resumed_refresh_matches_uninterrupted_refresh(spark, warehouse, sample_dir):
    cutoff_date = date(2024, 12, 31)
    today = date(2026, 6, 30)
    baseline_warehouse = Store(spark).warehouse
    for target in (warehouse, baseline_warehouse):
        WarehouseRefresh(
            target, DatasetAsOf(spark, sample_dir, cutoff_date), cutoff_date
        ).run()
    WarehouseRefresh(baseline_warehouse, Dataset(spark, sample_dir), today).run()

    with outage("warehouse/fact_rental"):
        WarehouseRefresh(warehouse, Dataset(spark, sample_dir), today).run()
    tables_after_failure = collect_tables(warehouse)
    WarehouseRefresh(warehouse, Dataset(spark, sample_dir), today).run()
    tables_after_retry = collect_tables(warehouse)

    assert set(tables_after_failure.pop("fact_rental")) < set(
        tables_after_retry.pop("fact_rental")
    )
    assert tables_after_retry == tables_after_failure
    assert collect_sorted(warehouse.row_counts()) == collect_sorted(
        baseline_warehouse.row_counts()
    )
    assert validate_layer(warehouse).isEmpty()


def test_refresh_does_not_update_existing_dimension_or_fact_rows(spark, warehouse):
    WarehouseRefresh(warehouse, make_shop_tables(spark), DAY).run()
    tables_before = collect_tables(warehouse)
    updated_source = make_shop_tables(
        spark,
        product=[{"unit_price": Decimal(99)}],
        shop_customer=[{"address": "Lane 9, Elmby"}],
        goat=[{"name": "Renamed"}],
        order_header=[{"status": "cancelled"}],
        rental=[{"status": "cancelled"}],
    )
    WarehouseRefresh(warehouse, updated_source, LATER).run()

    assert collect_tables(warehouse) == tables_before
    assert not warehouse["dim_goat"].superseded_folders()


def test_compaction_sorts_facts_and_preserves_rows(spark, warehouse, sample_dir):
    cutoff_date = date(2024, 12, 31)
    for source in (
        DatasetAsOf(spark, sample_dir, cutoff_date),
        Dataset(spark, sample_dir),
    ):
        WarehouseRefresh(warehouse, source, cutoff_date).run(["fact_rental"])
    tables_before = collect_tables(warehouse)
    compact(warehouse)

    assert collect_tables(warehouse) == tables_before
    assert len(warehouse["fact_rental"].live_paths()) == 1
    for file in warehouse["fact_rental"].read().inputFiles():
        date_keys = to_tuples(pq.read_table(file, columns=["start_date_key"]))
        assert date_keys == sorted(date_keys)


def test_bridge_weight_for_late_goat_line_uses_only_new_rows(spark, warehouse):
    for line_count, run_date in ((3, DAY), (4, LATER)):
        goat_lines = [make_goat_line(f"G{n + 1}") for n in range(line_count)]
        source = make_shop_tables(spark, goat=[{}] * 4, order_line=goat_lines)
        WarehouseRefresh(warehouse, source, run_date).run(["bridge_order_goat"])

    weights = collect_sorted(warehouse["bridge_order_goat"].read(), "weight_factor")
    assert weights == [(Decimal("0.3333"),)] * 3 + [(Decimal("1.0000"),)]
    assert not warehouse["dim_customer"].exists()


def test_out_of_range_rows_are_reported_and_load_after_calendar_is_extended(
    spark, warehouse
):
    early_date = date(2020, 12, 31)
    late_date = date(2027, 1, 1)
    source = make_shop_tables(
        spark,
        order_header=[{"order_date": early_date}],
        rental=[{"return_date": late_date}],
    )
    fact_tables = ["fact_sales", "fact_rental"]

    def collect_outside_calendar_rows() -> list:
        return [
            row
            for name in fact_tables
            for row in collect_sorted(
                get_outside_calendar_table(warehouse, name).read()
            )
        ]

    WarehouseRefresh(warehouse, source, DAY).run(fact_tables)
    assert collect_outside_calendar_rows() == [
        ("L1", early_date, early_date),
        ("R1", DAY, late_date),
    ]
    assert [df.count() for df in warehouse.read(*fact_tables)] == [0, 0]

    WarehouseRefresh(warehouse, source, DAY, Calendar(early_date, late_date)).run(
        fact_tables
    )
    WarehouseRefresh(warehouse, source, DAY).run(fact_tables)
    assert collect_outside_calendar_rows() == []
    assert [df.count() for df in warehouse.read(*fact_tables, "dim_date")] == [
        1,
        1,
        2193,
    ]


def test_refresh_extends_backfilled_history(spark, warehouse):
    source = make_shop_tables(spark)
    snapshots_df = (
        make_shop_tables(spark, goat=[{}, {"goat_code": "G1", "available": False}])[
            "goat"
        ]
        .withColumn("taken_at", F.when(F.col("available"), datetime(2023, 1, 1, 12)))
        .withColumn("taken_at", F.coalesce("taken_at", F.lit(datetime(2023, 7, 1, 12))))
    )
    WarehouseRefresh(warehouse, source, DAY).run(["dim_breed"])
    backfilled_keys = collect_sorted(
        backfill_goats(warehouse, snapshots_df), "version", "goat_key"
    )
    WarehouseRefresh(warehouse, source, DAY).run(["dim_goat"])
    versions_df = backfill_goats(warehouse, snapshots_df)

    assert collect_sorted(versions_df, "version", "goat_key")[:2] == backfilled_keys
    assert collect_sorted(versions_df, "version", "valid_from", "valid_to") == [
        (1, date(2023, 1, 1), date(2023, 6, 30)),
        (2, date(2023, 7, 1), date(2024, 2, 29)),
        (3, DAY, None),
    ]


def test_validate_layer_detects_duplicate_keys_and_orphaned_rows(spark, warehouse):
    WarehouseRefresh(warehouse, make_shop_tables(spark), DAY).run()
    warehouse["fact_rental"].append(warehouse["fact_rental"].read())
    warehouse["dim_product"].clear()

    assert collect_sorted(
        validate_layer(warehouse), "tbl", "column_name", "problem", "rows"
    ) == [
        ("fact_rental", "rental_code", "repeated", 2),
        ("fact_rental", "rental_key", "repeated", 2),
        ("fact_sales", "product_key", "unknown_parent", 1),
    ]


def test_republishing_overwrites_reports(spark, warehouse, tmp_path):
    def refresh_and_publish(source) -> dict:
        WarehouseRefresh(warehouse, source, DAY).run()
        control_totals_df = publish(source, warehouse, str(tmp_path / "reports"), DAY)
        return {report: totals for report, *totals in collect_sorted(control_totals_df)}

    assert refresh_and_publish(make_shop_tables(spark))["monthly_revenue"] == [1, 15]
    updated_totals = refresh_and_publish(make_shop_tables(spark, order_line=[{}, {}]))
    assert (
        updated_totals["monthly_revenue"] == updated_totals["customer_spend"] == [1, 25]
    )
    assert {path.name for path in (tmp_path / "reports").iterdir()} == {
        *updated_totals,
        "control_totals",
    }
    for name, (row_count, _) in updated_totals.items():
        assert spark.read.parquet(f"{tmp_path}/reports/{name}").count() == row_count
        assert pq.read_table(tmp_path / "reports" / name).num_rows == row_count
    assert collect_sorted(
        Store(spark, str(tmp_path)).report("monthly_revenue"), "total_revenue"
    ) == [(25,)]
