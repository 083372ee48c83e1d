"""End-to-end CLI tests, from CSV files to published reports. The shop data is synthetic."""

import shutil
from datetime import date

import pytest

from hayloft.cli import main
from hayloft.plans.load import import_tables
from hayloft.plans.store import Store
from hayloft.streaming.monitors import FeedHealth
from tests.rows import collect_sorted, make_shop_tables

FILES = {
    "breed": "B1,Fell,mini,,",
    "goat": "G1,B1,Nettle,2022-03-15,female,,healthy,true",
    "product_category": "K2,Hay,K1\nK1,Fodder,",
    "product": 'P1,K2,Clover,"Sweet,\n""second"" cut",4.50,kg',
    "shop_customer": 'C1,c1@x.example,Ina,Šilas,+9995550100,"Lane 1, Oakby",2023-01-10',
    "order_header": "O1,C1,2024-03-05,delivered,card,1.00",
    "order_line": "L1,O1,G1,,1,300\nL2,O1,,P1,2,4.50\nL3,O1,,P9,1,1",
    "rental": "R1,C1,G1,2024-02-28,2024-03-01,birthday,80,completed",
}


def test_run_publishes_reports_and_reset_clears_one_layer(spark, tmp_path, capsys):
    delivery_dir = tmp_path / "inbox" / "2024-06-30"
    delivery_dir.mkdir(parents=True)
    for feed, records in FILES.items():
        (delivery_dir / f"{feed}.csv").write_text(
            f"header\n{records}\n", encoding="utf-8"
        )
    root = tmp_path / "store"
    store_args = ["--store", str(root)]

    assert (
        main(
            [
                "run",
                *store_args,
                "--inbox",
                str(delivery_dir.parent),
                "--run-date",
                "2024-06-30",
            ]
        )
        == 0
    )
    assert "customer_lifetime_value" in capsys.readouterr().out
    revenue_df = spark.read.parquet(f"{root}/reports/monthly_revenue")
    assert collect_sorted(revenue_df) == [
        ("2024-02", 0, 0, 80, 80),
        ("2024-03", 300, 9, 0, 309),
    ]
    assert main(["verify", "operational", *store_args]) == 0

    query = """
        SELECT first_name, full_date, sum(line_total), (SELECT max(reason) FROM quarantine)
        FROM fact_sales JOIN dim_date USING (date_key) JOIN order_header USING (order_code)
        JOIN customer USING (customer_code) GROUP BY 1, 2"""
    assert main(["sql", query, *store_args, "--output", f"{tmp_path}/answer"]) == 0
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert collect_sorted(result_df) == [
        ("Ina", date(2024, 3, 5), 309, "product_code: unknown_parent")
    ]

    store = Store(spark, str(root))
    store.warehouse["fact_rental"].append(store.warehouse["fact_rental"].read())
    assert (
        main(
            [
                "run",
                *store_args,
                "--inbox",
                str(delivery_dir.parent),
                "--run-date",
                "2024-06-30",
            ]
        )
        == 1
    )
    assert collect_sorted(store.report("rental_seasonality"), "bookings") == [(1,)]

    assert main(["reset", "warehouse", *store_args]) == 0
    assert collect_sorted(store.warehouse.row_counts(), "rows") == [(0,)] * 9
    products_df = store.operational["product"].read()
    assert collect_sorted(products_df, "description") == [('Sweet,\n"second" cut',)]


def test_aborted_strict_load_exits_with_error(spark, tmp_path):
    (tmp_path / "any name.csv").write_text("header\nB1,Fell,huge,,\n")
    args = [
        "--store",
        str(tmp_path / "store"),
        "--file",
        f"breed={tmp_path}/any name.csv",
    ]
    assert main(["load", "--strict", *args]) == 1


def test_dataset_can_be_imported_and_queried(spark, tmp_path, sample_dir):
    assert main(["import", "--store", str(tmp_path), "--dataset", sample_dir]) == 0
    output_path = str(tmp_path / "spend")
    assert (
        main(
            [
                "query",
                "customer_spend",
                "--dataset",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )

    customers_df = Store(spark, str(tmp_path)).operational["shop_customer"].read()
    assert spark.read.parquet(output_path).count() == customers_df.count() > 0


def test_update_compact_diff_and_erase_commands_succeed(spark, tmp_path, sample_dir):
    operational = Store(spark, str(tmp_path)).operational
    store_args = ["--store", str(tmp_path)]
    import_tables(
        operational, make_shop_tables(spark), [operational.specs["shop_customer"]]
    )

    assert main(["update-orders", *store_args, "--dataset", sample_dir]) == 0
    assert main(["compact", "operational", *store_args]) == 0
    assert (
        main(
            [
                "diff",
                *store_args,
                "--other",
                str(tmp_path),
                "--output",
                f"{tmp_path}/diff",
            ]
        )
        == 0
    )
    assert main(["erase", *store_args, "--inactive-since", "2030-01-01"]) == 0
    assert collect_sorted(operational["shop_customer"].read(), "email") == [
        ("C1@erased.invalid",)
    ]


def test_stream_processes_each_input_file_once(spark, tmp_path, sample_dir):
    landing_dir = tmp_path / "inbox" / "stg_order_line.parquet"
    landing_dir.mkdir(parents=True)
    args = [
        "--store",
        str(tmp_path),
        "--dataset",
        sample_dir,
        "--inbox",
        str(landing_dir.parent),
    ]
    for name in ("monday.parquet", "tuesday.parquet"):
        shutil.copyfile(f"{sample_dir}/stg_order_line.parquet", landing_dir / name)
        assert main(["stream", "feed-health", *args]) == 0

    hourly_df = FeedHealth(spark, f"{tmp_path}/streams/feed-health").result()
    assert collect_sorted(hourly_df.groupBy().sum("received")) == [
        (spark.read.parquet(str(landing_dir)).count(),)
    ]


def test_unknown_feed_is_rejected(tmp_path):
    with pytest.raises(SystemExit):
        main(["load", "--store", str(tmp_path), "--file", "sheep=sheep.csv"])
