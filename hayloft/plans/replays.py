"""Simulate multi-run operations on a temporary warehouse.

Each simulation runs first on the dataset as of an earlier period close and then on current
data. Use them to preview an incremental run, a restart or a reset before applying it to the
production warehouse.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.model import dimensional
from hayloft.model.operational import GOAT
from hayloft.model.periods import CLOSE_OF_2024, CLOSE_OF_2025, REPORTING_DATE
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import assign_keys, filter_new_keys
from hayloft.operators.skew import sparse_lookup
from hayloft.plans.audit import record_row_counts
from hayloft.plans.load import import_tables
from hayloft.plans.publish import write_report
from hayloft.plans.store import Store
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.quality.differences import summarize_diffs_by_row, diff_values
from hayloft.quality.warehouse import find_misweighted_orders
from hayloft.sources.dataset import Dataset, DatasetAsOf
from hayloft.sources.tables import Layer


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after each of three runs: the 2024 close, current data and a rerun."""
    initial, incremental = _prepare_two_runs(spark, data_dir, CLOSE_OF_2024)
    audits = []
    for run_number, refresh in enumerate((initial, incremental, incremental), start=1):
        refresh.run()
        counts = record_row_counts(refresh.warehouse, refresh.run_date)
        audits.append(counts.select(F.lit(run_number).alias("run"), "*"))
    return union_by_name(audits)


def refresh_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per goat version after restarting a run that stopped before `fact_rental`."""
    initial, incremental = _prepare_two_runs(spark, data_dir, CLOSE_OF_2024)
    initial.run()
    incremental.run(incremental.warehouse.specs.keys() - {"fact_rental"})
    reopened = Layer(spark, incremental.warehouse.root, dimensional.TABLES)
    WarehouseRefresh(reopened, Dataset(spark, data_dir), REPORTING_DATE).run()

    versions, sales, rentals = reopened.read("dim_goat", "fact_sales", "fact_rental")
    for count_column, facts in (("sales_lines", sales), ("rentals", rentals)):
        counts = facts.groupBy("goat_key").agg(F.count("*").alias(count_column))
        versions = versions.join(counts, "goat_key", "left").fillna(0, count_column)
    return versions.select(
        "goat_code", "valid_from", "valid_to", "sales_lines", "rentals"
    )


def diff_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a warehouse refreshed incrementally since the 2024 close against a full rebuild."""
    initial, incremental = _prepare_two_runs(spark, data_dir, CLOSE_OF_2024)
    rebuild_store = Store(spark)
    rebuild = WarehouseRefresh(
        rebuild_store.warehouse, incremental.source, REPORTING_DATE
    )
    run_concurrently(
        spark, [initial.run, partial(rebuild.run_once, rebuild_store.warehouse.specs)]
    )
    incremental.run()
    diffs = diff_values(
        incremental.warehouse.read_all(), rebuild_store.warehouse.read_all()
    )
    return summarize_diffs_by_row(
        write_report(diffs, rebuild_store.reports_dir, "differences")
    )


def dim_goat_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current goats into the dimension as of the 2025 close and return all versions."""
    initial, incremental = _prepare_two_runs(spark, data_dir, CLOSE_OF_2025)
    initial.run(["dim_goat"])
    incremental.run(["dim_goat"])
    versions, breeds = incremental.warehouse.read("dim_goat", "dim_breed")
    versions = versions.drop("breed_code").join(breeds, "breed_key")
    return versions.select(
        "goat_key", *GOAT.feed_columns, "valid_from", "valid_to", "is_current"
    )


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales fact with the run that loaded it and the goat version it references."""
    sales, versions, run_number = _load_twice(spark, data_dir, "fact_sales")
    goat_lines = Dataset(spark, data_dir)["order_line"].filter(
        F.col("goat_code").isNotNull()
    )
    # Take goat_code from the order line: facts without a goat version have no goat_key to join on.
    goat_sales = sparse_lookup(
        sales.filter(F.col("line_type") == "goat"),
        versions.drop("goat_code"),
        "goat_key",
    ).join(goat_lines.select("order_line_code", "goat_code"), "order_line_code")
    return union_by_name(
        [goat_sales, sales.filter(F.col("line_type") != "goat")]
    ).select(
        "order_line_code",
        run_number.alias("loaded_in_run"),
        "date_key",
        "line_total",
        "goat_code",
        "goat_valid_from",
    )


def bridge_order_goat_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bridge row with the run that inserted it. Weights are computed per run."""
    bridge, versions, run_number = _load_twice(spark, data_dir, "bridge_order_goat")
    return bridge.join(versions, "goat_key").select(
        "order_code",
        "goat_code",
        "goat_valid_from",
        run_number.alias("added_in_run"),
        "weight_factor",
    )


def bridge_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the bridge table over-allocates after an incremental run."""
    bridge, _, _ = _load_twice(spark, data_dir, "bridge_order_goat")
    return find_misweighted_orders(bridge)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line surrogate keys after the 2024 close and an overlapping current batch."""
    table = Store(spark).warehouse.side_table(
        "line_keys", "order_line_code string, first_batch int, sales_key bigint"
    )

    def load_batch(batch_number: int, source: Dataset) -> DataFrame:
        new_lines = filter_new_keys(
            source["order_line"], table.read(), ["order_line_code"]
        )
        tagged_lines = new_lines.withColumn("first_batch", F.lit(batch_number))
        table.append(assign_keys(tagged_lines, "sales_key", table.highest("sales_key")))
        return table.read()

    after_first = load_batch(1, DatasetAsOf(spark, data_dir, CLOSE_OF_2024))
    after_second = load_batch(2, Dataset(spark, data_dir))
    initial_keys = after_first.select(
        "order_line_code", F.col("sales_key").alias("key_after_first")
    )
    return after_second.join(initial_keys, "order_line_code", "left").select(
        "order_line_code", "first_batch", "key_after_first", "sales_key"
    )


def reset_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in all 17 tables after resetting the warehouse, then the operational layer."""
    store = Store(spark)
    import_tables(store.operational, Dataset(spark, data_dir))
    WarehouseRefresh(
        store.warehouse, store.operational.read_all(), REPORTING_DATE
    ).run()
    layers = {"warehouse": store.warehouse, "operational": store.operational}
    audits = []
    for step, target in enumerate(layers.values(), start=1):
        target.reset()
        audits += [
            layer.row_counts().withColumns({"step": F.lit(step), "layer": F.lit(name)})
            for name, layer in layers.items()
        ]
    return union_by_name(audits).select("step", "tbl", "layer", "rows")


def _prepare_two_runs(
    spark: SparkSession, data_dir: str, as_of: date, without: tuple[str, ...] = ()
) -> tuple[WarehouseRefresh, WarehouseRefresh]:
    warehouse = Store(spark).warehouse
    sources = {
        as_of: DatasetAsOf(spark, data_dir, as_of),
        REPORTING_DATE: Dataset(spark, data_dir),
    }
    initial, incremental = (
        WarehouseRefresh(warehouse, source, run_date, without=without)
        for run_date, source in sources.items()
    )
    return initial, incremental


def _load_twice(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the table after both runs, the goat versions and a Column of each row's run number."""
    initial, incremental = _prepare_two_runs(
        spark, data_dir, CLOSE_OF_2024, without=("dim_breed", "dim_product")
    )
    warehouse = initial.warehouse
    key = initial.warehouse.specs[table].key
    initial.run([table])
    run_number = F.when(F.col(key) <= warehouse[table].highest(key), 1).otherwise(2)
    incremental.run([table])
    df, goats = warehouse.read(table, "dim_goat")
    versions = goats.select(
        "goat_key", "goat_code", F.col("valid_from").alias("goat_valid_from")
    )
    return df, versions, run_number
