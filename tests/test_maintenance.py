"""Tests for release, compaction, restatement, diffing and erasure. All data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hayloft.model.operational import CUSTOMER, ORDER_HEADER
from hayloft.plans.erasure import erase_dormant
from hayloft.plans.load import import_tables
from hayloft.plans.order_updates import merge_orders, restate_sales
from hayloft.plans.release import (
    BrokenWarehouse,
    count_violating_rows,
    release,
    read_released_tables,
)
from hayloft.plans.store import Store
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.quality.differences import summarize_diffs_by_row, diff_values
from hayloft.sources.dataset import SCHEMAS
from tests.outages import outage
from tests.rows import (
    DAY,
    make_delivery,
    make_df,
    make_goat_line,
    collect_sorted,
    make_shop_tables,
)

TWO_ORDERS = {
    "order_header": [{}, {}],
    "order_line": [make_goat_line(), {"order_code": "O2"}],
}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def make_cancellation(spark, order_code: str):
    message = (
        1,
        datetime(2024, 4, 1),
        order_code,
        "C1",
        "2024-04-01",
        "cancelled",
        "cash",
        "1",
    )
    return make_df(spark, SCHEMAS["stg_order_header"], [message])


def test_warehouse_compaction_diff_and_release_integrity_check(spark, store):
    warehouse = store.warehouse
    WarehouseRefresh(warehouse, make_shop_tables(spark, **TWO_ORDERS), DAY).run_once(
        warehouse.specs
    )
    sales = warehouse["fact_sales"]
    sales_df = sales.read().coalesce(1)
    sales.replace(sales_df.filter("order_code = 'O1'"))
    sales.append(sales_df.filter("order_code = 'O2'"))

    audit = store.compact(warehouse).filter("tbl = 'fact_sales'")
    assert collect_sorted(audit) == [("fact_sales", 2, 2, 0, 2, 1)]
    assert len(list(Path(sales.path).iterdir())) == 1
    assert (
        collect_sorted(store.compact(warehouse), "files_before", "files_after")
        == [(1, 1)] * 9
    )

    baseline = warehouse.read_all()
    modified = baseline | {
        name: df.withColumn("goat_key", F.col("goat_key") + 7)
        for name, df in baseline.items()
        if "goat_key" in df.columns
    }
    modified["dim_goat"] = modified["dim_goat"].withColumn("color", F.lit("grey"))
    modified["bridge_order_goat"] = modified["bridge_order_goat"].limit(0)
    assert collect_sorted(summarize_diffs_by_row(diff_values(baseline, modified))) == [
        ("bridge_order_goat", "O1", "only_old", ()),
        ("dim_goat", "G1", "changed", ("color",)),
    ]

    sales.append(
        sales.read().filter("order_code = 'O1'").withColumn("sales_key", F.lit(None))
    )
    warehouse["dim_goat"].clear()
    with pytest.raises(BrokenWarehouse) as exc_info:
        release(warehouse)
    assert collect_sorted(count_violating_rows(exc_info.value.offenders)) == [
        ("bridge_order_goat", 0, 1),
        ("fact_rental", 0, 1),
        ("fact_sales", 2, 2),
    ]
    released = read_released_tables(warehouse)
    assert (released["dim_goat"].count(), released["fact_sales"].count()) == (1, 2)


def test_status_merge_rewrites_only_affected_files(spark, store):
    table = store.operational["order_header"]
    orders = make_shop_tables(spark, **TWO_ORDERS)["order_header"]
    unaffected, affected = (
        table.append(orders.filter(f"order_code = 'O{n}'")) for n in (1, 2)
    )
    merge_orders(
        store.operational,
        make_cancellation(spark, "O2"),
        make_shop_tables(spark)[CUSTOMER.name],
        DAY,
    )

    assert set(unaffected.inputFiles()) < set(table.read().inputFiles())
    assert not set(affected.inputFiles()) <= set(table.read().inputFiles())
    statuses = collect_sorted(table.read(), ORDER_HEADER.key, "status")
    assert statuses == [("O1", "delivered"), ("O2", "cancelled")]


def test_closed_goat_versions_are_not_rewritten(spark, store):
    table = store.warehouse["dim_goat"]
    closed_files = []
    for available in (True, False, True):
        source = make_shop_tables(spark, goat=[{"available": available}, {}])
        WarehouseRefresh(store.warehouse, source, DAY, without=["dim_breed"]).run(
            ["dim_goat"]
        )
        closed = table.read().filter("not is_current")
        closed_files.append(set(collect_sorted(closed, "_metadata.file_path")))
    current = table.read().filter("is_current")

    assert closed_files[0] < closed_files[1] < closed_files[2]
    assert collect_sorted(current, "goat_code", "version") == [("G1", 3), ("G2", 1)]
    assert len(set(collect_sorted(table.read(), "goat_key"))) == 4


def test_interrupted_restatement_completes_on_retry_and_is_logged_once(spark, store):
    source = make_shop_tables(spark, **TWO_ORDERS)
    excluded_dims = ["dim_goat", "dim_product"]
    WarehouseRefresh(store.warehouse, source, DAY, without=excluded_dims).run_once(
        ["fact_sales"]
    )
    facts = store.warehouse["fact_sales"]
    args = (store.warehouse, make_cancellation(spark, "O2"), DAY)
    before = collect_sorted(facts.read().drop("order_status"))
    with outage("warehouse/fact_sales"):
        restate_sales(*args)
    restate_sales(*args)
    change_log = restate_sales(*args)

    assert collect_sorted(change_log, "order_line_code", "old_status") == [
        ("L2", "delivered")
    ]
    assert collect_sorted(facts.read(), "order_status") == [
        ("cancelled",),
        ("delivered",),
    ]
    assert collect_sorted(facts.read().drop("order_status")) == before


def test_interrupted_erasure_completes_on_retry_and_leaves_no_pii(spark, store):
    active = {"registration_date": date(2020, 1, 1)}
    dormant = {**active, "first_name": "Secretive", "email": "s@x.example"}
    source = make_shop_tables(spark, shop_customer=[active, dormant])
    import_tables(store.operational, source, [CUSTOMER])
    records = ['"C2",Secretive', 'C2,Secretive,"broken', "C22,other", "C1,active"]
    store.archive.append(
        make_delivery(spark, shop_customer=records, goat=["C2,a goat"])
    )
    refresh = WarehouseRefresh(store.warehouse, source, DAY)
    refresh.run(["dim_customer"])
    keys = collect_sorted(
        store.warehouse["dim_customer"].read(), "customer_code", "customer_key"
    )

    with outage("/dim_customer"):
        erase_dormant(store, date(2023, 1, 1), source)
    customers, remaining_copies = erase_dormant(store, date(2023, 1, 1), source)
    refresh.run(["dim_customer"])

    assert collect_sorted(customers) == [
        ("C1", DAY, False, 0),
        ("C2", date(2020, 1, 1), True, 2),
    ]
    assert (
        collect_sorted(
            store.warehouse["dim_customer"].read(), "customer_code", "customer_key"
        )
        == keys
    )
    assert store.archive.read().filter("line_no > 1").count() == 3
    assert remaining_copies == []
    for file in Path(store.root).rglob("*.parquet"):
        assert "Secretive" not in str(pq.read_table(file).to_pylist())
