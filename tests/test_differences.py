"""Tests that warehouse diffs find all changes without shuffling equal facts. Data is synthetic."""

import pytest
from pyspark.sql import functions as F

from hayloft.model.periods import Calendar
from hayloft.plans.store import Store
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.quality.differences import summarize_diffs_by_row, diff_values
from hayloft.scratch import materialize
from tests.events import recorded
from tests.rows import DAY, collect_sorted, make_shop_tables

NUM_SALES = 5000


@pytest.fixture(scope="module")
def tables(spark):
    warehouse = Store(spark).warehouse
    source = make_shop_tables(
        spark, order_line=[{}] * NUM_SALES, product=[{}, {}], shop_customer=[{}, {}]
    )
    WarehouseRefresh(warehouse, source, DAY, Calendar(DAY, DAY)).run_once(
        warehouse.specs
    )
    return warehouse.read_all()


def with_updated_sales(tables, updates: dict[str, dict]):
    """Return the tables with `updates`, keyed by order line code, applied to `fact_sales`."""
    sales_df = tables["fact_sales"]
    for code, values in updates.items():
        for name, value in values.items():
            updated_col = F.when(
                F.col("order_line_code") == code, F.lit(value)
            ).otherwise(F.col(name))
            sales_df = sales_df.withColumn(name, updated_col)
    return tables | {"fact_sales": materialize(sales_df)}


def get_surrogate_key(tables, dimension: str, code: str) -> int:
    return (
        tables[f"dim_{dimension}"]
        .filter(f"{dimension}_code = '{code}'")
        .first()[f"{dimension}_key"]
    )


def test_equal_facts_are_not_shuffled_when_surrogate_keys_differ(
    spark, configure, tables
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    updated_tables = with_updated_sales(
        tables, {"L7": {"goat_key": get_surrogate_key(tables, "goat", "G1")}}
    )
    key_columns = {"sales_key", "customer_key", "product_key", "goat_key"}
    rekeyed_tables = {
        name: df.withColumns(
            {key: F.col(key) + 9 for key in key_columns & set(df.columns)}
        )
        for name, df in updated_tables.items()
    }
    with recorded(spark) as metrics:
        diffs = collect_sorted(diff_values(tables, rekeyed_tables))

    assert diffs == [("fact_sales", "L7", "changed", "goat_code", None, "G1")]
    # Only one side's business keys are shuffled, to detect duplicates.
    assert metrics.rows_shuffled < 1.2 * NUM_SALES


def test_diff_detects_every_type_of_fact_change(tables):
    sales_df = tables["fact_sales"]
    code = F.col("order_line_code")
    line_number = code.substr(2, 9).cast("long")
    sample_df = sales_df.filter(line_number < 12).withColumns(
        {"customer_key": line_number, "product_key": line_number}
    )
    dimensions = {
        f"dim_{dim}": sample_df.select(
            f"{dim}_key", code.alias(f"{dim}_code")
        ).crossJoin(tables[f"dim_{dim}"].drop(f"{dim}_key", f"{dim}_code").distinct())
        for dim in ("customer", "product")
    }
    base_tables = tables | {name: materialize(df) for name, df in dimensions.items()}
    base_tables["fact_sales"] = sample_df
    null_customer = {"customer_key": None}
    old = with_updated_sales(
        base_tables,
        {"L1": {"payment_method": None, "order_status": "x"}, "L2": null_customer},
    )
    new = with_updated_sales(
        base_tables,
        {
            "L1": {"payment_method": "x", "order_status": None},
            "L2": {**null_customer, "quantity": 2},
            "L3": {"product_key": 4},
            "L4": {"product_key": 3},
            "L5": {"customer_key": 99},
            "L6": {"product_key": None},
            "L7": {"goat_key": -1},
        },
    )
    duplicate_df = sample_df.filter(code == "L8")
    conflicting_df = sample_df.filter(code == "L10").replace("card", "cash")
    old["fact_sales"] = (
        old["fact_sales"].filter(code != "L9").union(duplicate_df).union(conflicting_df)
    )
    new["fact_sales"] = new["fact_sales"].filter(code != "L8").union(conflicting_df)

    assert collect_sorted(
        summarize_diffs_by_row(diff_values(old, new)).drop("tbl")
    ) == [
        ("L1", "changed", ("order_status", "payment_method")),
        ("L10", "changed", ("payment_method",)),
        ("L2", "changed", ("quantity",)),
        ("L3", "changed", ("product_code",)),
        ("L4", "changed", ("product_code",)),
        ("L5", "changed", ("customer_code",)),
        ("L6", "changed", ("product_code",)),
        ("L8", "only_old", ()),
        ("L9", "only_new", ()),
    ]
