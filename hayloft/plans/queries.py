"""Batch job entry points, each taking a SparkSession and a dataset directory.

The input dataset is read-only. Jobs write under `output_dir`, and a rerun resumes from the
data stored there. If `output_dir` is omitted, a new temporary directory is used. Each job
returns rows read back from the tables it wrote.
"""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.model import operational as model
from hayloft.model.periods import DORMANCY_CUTOFF, LOAD_DATE, REPORTING_DATE
from hayloft.model.sales import is_not_cancelled
from hayloft.operators.frames import union_by_name
from hayloft.operators.skew import balanced_lookup, sparse_lookup
from hayloft.plans.audit import record_row_counts
from hayloft.plans.erasure import erase_dormant
from hayloft.plans.load import Batch, import_tables, load_feeds
from hayloft.plans.order_updates import merge_orders, restate_sales
from hayloft.plans.publish import publish, write_report
from hayloft.plans.release import release
from hayloft.plans.staging_tables import write_staging_tables
from hayloft.plans.store import Store, build_tables
from hayloft.plans.strict_load import load_deliveries_strictly
from hayloft.plans.warehouse import WarehouseRefresh, backfill_goats, extend_calendar
from hayloft.reports.dimensional import monthly_fact_revenue
from hayloft.sources.dataset import Dataset
from hayloft.sources.staging import stage_messages, stage_records
from hayloft.sources.tables import Layer
from hayloft.specs import TableSpec


def load_operational(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Incrementally load all CSV feeds, quarantine invalid records and return a per-feed audit."""
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    return load_feeds(layer, dataset["csv_record"], run_date, initial=dataset).drop(
        "run_date"
    )


def load_operational_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Load each feed delivery on an all-or-nothing basis and return the results."""
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    audit = load_deliveries_strictly(
        layer, dataset["csv_record"], run_date, initial=dataset
    )
    return audit.drop("cause", "run_date")


def stage_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into one staging table per feed and return each record's fields."""
    layer = Store(spark, output_dir).operational
    feeds, malformed = write_staging_tables(
        layer, Dataset(spark, data_dir)["csv_record"]
    )
    parsed_dfs = [
        feeds[spec.name].select(
            "record_id",
            F.lit(spec.name).alias("feed"),
            F.lit(True).alias("well_formed"),
            F.array(*spec.feed_columns).alias("fields"),
        )
        for spec in model.TABLES
    ]
    flagged_malformed = malformed.select(
        "record_id", "feed", F.lit(False).alias("well_formed")
    )
    return union_by_name([*parsed_dfs, flagged_malformed])


def load_breed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the breed feed, rejecting duplicate names, and return the inserted rows."""
    return _load_one_feed(spark, data_dir, output_dir, model.BREED)


def load_goat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load goats that reference an existing breed and return the inserted rows."""
    return _load_one_feed(spark, data_dir, output_dir, model.GOAT)


def load_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the category feed and return the inserted rows. A child may precede its parent."""
    return _load_one_feed(spark, data_dir, output_dir, model.PRODUCT_CATEGORY)


def load_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load products that reference an existing category and return the inserted rows."""
    return _load_one_feed(spark, data_dir, output_dir, model.PRODUCT)


def load_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer feed, rejecting duplicate emails, and return the inserted rows."""
    return _load_one_feed(spark, data_dir, output_dir, model.CUSTOMER)


def load_rental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rentals that reference an existing customer and goat and return the inserted rows."""
    return _load_one_feed(spark, data_dir, output_dir, model.RENTAL)


def _load_one_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    import_tables(layer, dataset, [spec])
    batch = Batch.of_staged(layer, spec, stage_records(dataset["csv_record"], spec))
    return batch.load(LOAD_DATE, parents=dataset).inserted.select(spec.feed_columns)


def load_order_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return orders of existing customers, using the first valid message per order."""
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    order_batch = _build_message_batch(dataset, layer, model.ORDER_HEADER)
    return order_batch.load(LOAD_DATE, parents=dataset).inserted.drop("loaded_on")


def load_order_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order messages, then line messages, and return the inserted lines with `line_total`."""
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    build_batch = partial(_build_message_batch, dataset, layer)
    order_batch, line_batch = run_concurrently(
        spark,
        [
            partial(build_batch, model.ORDER_HEADER),
            partial(build_batch, model.ORDER_LINE),
        ],
    )
    headers = order_batch.load(LOAD_DATE, parents=dataset).table_after
    result = line_batch.load(
        LOAD_DATE, parents=ChainMap({"order_header": headers}, dataset)
    )
    return result.inserted.drop("loaded_on")


def _build_message_batch(dataset: Dataset, layer: Layer, spec: TableSpec) -> Batch:
    import_tables(layer, dataset, [spec])
    return Batch.of_staged(
        layer, spec, stage_messages(dataset[f"stg_{spec.name}"], spec, LOAD_DATE)
    )


def merge_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Upsert the order messages and return all orders with the `action` applied to each."""
    dataset = Dataset(spark, data_dir)
    layer = Store(spark, output_dir).operational
    import_tables(layer, dataset, [model.ORDER_HEADER])
    actions = merge_orders(
        layer, dataset["stg_order_header"], dataset["shop_customer"], run_date
    )
    merged = layer["order_header"].read().drop("loaded_on")
    return merged.join(actions, "order_code", "left").fillna({"action": "unchanged"})


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build all nine warehouse tables, validate key constraints and return the row counts."""
    warehouse = Store(spark, output_dir).warehouse
    WarehouseRefresh(warehouse, Dataset(spark, data_dir), run_date).run()
    audit_tasks = [
        partial(record_row_counts, warehouse, run_date),
        partial(release, warehouse),
    ]
    return run_concurrently(spark, audit_tasks)[0]


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, extended by whole years to cover every order and rental."""
    dataset = Dataset(spark, data_dir)
    warehouse = Store(spark, output_dir).warehouse
    WarehouseRefresh(warehouse, dataset, REPORTING_DATE, extend_calendar(dataset)).run(
        ["dim_date"]
    )
    return warehouse["dim_date"].read()


def dim_breed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the breed dimension."""
    return build_tables(spark, data_dir, "dim_breed", output_dir=output_dir)[0]


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, with the city in place of the address."""
    return build_tables(spark, data_dir, "dim_customer", output_dir=output_dir)[0]


def dim_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the category dimension, with the name of each category's direct parent."""
    return build_tables(spark, data_dir, "dim_product_category", output_dir=output_dir)[
        0
    ]


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension and return it with each product's category code."""
    products, categories = build_tables(
        spark, data_dir, "dim_product", "dim_product_category", output_dir=output_dir
    )
    return products.join(categories, "category_key").select(
        "product_key",
        "product_code",
        "category_key",
        "category_code",
        "product_name",
        "unit_price",
        "unit",
    )


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table and return it with dimension keys resolved to business keys."""
    tables = ("fact_sales", "dim_customer", "dim_product", "dim_goat")
    sales, customers, products, goats = build_tables(
        spark, data_dir, *tables, output_dir=output_dir
    )
    lookup = partial(balanced_lookup, spread_by="sales_key", origin=sales)
    sales = sparse_lookup(sales, goats.select("goat_key", "goat_code"), "goat_key")
    sales = lookup(sales, products.select("product_key", "product_code"), "product_key")
    customers = customers.select("customer_key", "customer_code")
    return lookup(sales, customers, "customer_key", how="inner").select(
        "sales_key",
        "order_line_code",
        "order_code",
        "date_key",
        "customer_code",
        "product_code",
        "goat_code",
        "line_type",
        "quantity",
        "unit_price",
        "line_total",
        "payment_method",
        "order_status",
    )


def restate_fact_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Apply order status updates and return every sales fact with its status and revenue change."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    (before,) = build_tables(spark, data_dir, "fact_sales", output_dir=store.root)
    restate_sales(store.warehouse, dataset["stg_order_header"], run_date)
    before = before.select("order_line_code", "sales_key", "order_status")
    before = before.toDF("order_line_code", "key_before", "status_before")
    sign = is_not_cancelled("order_status").cast("int") - is_not_cancelled(
        "status_before"
    ).cast("int")
    return before.join(store.warehouse["fact_sales"].read(), "order_line_code").select(
        "order_line_code",
        "order_code",
        "key_before",
        "sales_key",
        "date_key",
        "line_total",
        "status_before",
        "order_status",
        (sign * F.zeroifnull("line_total")).cast(model.TOTAL).alias("revenue_change"),
    )


def fact_rental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the rental fact table and return it with dimension keys resolved to business keys."""
    rentals, customers, goats = build_tables(
        spark,
        data_dir,
        "fact_rental",
        "dim_customer",
        "dim_goat",
        output_dir=output_dir,
    )
    return (
        rentals.join(customers, "customer_key")
        .join(goats, "goat_key")
        .select(
            "rental_key",
            "rental_code",
            "start_date_key",
            "end_date_key",
            "customer_code",
            "goat_code",
            "event_type",
            "rental_days",
            "rental_price",
            "rental_status",
        )
    )


def bridge_order_goat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weighted bridge table between orders and the goats sold on them."""
    bridge, goats = build_tables(
        spark, data_dir, "bridge_order_goat", "dim_goat", output_dir=output_dir
    )
    return bridge.join(goats, "goat_key").select(
        "bridge_key", "order_code", "goat_code", "weight_factor"
    )


def dim_goat_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the goat dimension's SCD Type 2 history from all archived snapshots.

    Breeds are loaded only for a persistent warehouse, where goat versions need breed keys.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Store(spark, output_dir).warehouse
    if output_dir:
        WarehouseRefresh(warehouse, dataset, REPORTING_DATE).run(["dim_breed"])
    return backfill_goats(warehouse, dataset["goat_snapshot"]).drop(
        "goat_key", "breed_key"
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the warehouse, write the ten standard reports and return their control totals."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    WarehouseRefresh(store.warehouse, dataset, run_date).run()
    return publish(dataset, store.warehouse, store.reports_dir, run_date)


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the CSV deliveries, refresh the warehouse and report monthly revenue from the facts."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    store.load(dataset["csv_record"], run_date, initial=dataset)
    store.refresh(run_date)
    revenue = monthly_fact_revenue(
        *store.warehouse.read("fact_sales", "fact_rental", "dim_date")
    )
    return write_report(revenue, store.reports_dir, "monthly_fact_revenue").orderBy(
        "month"
    )


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DORMANCY_CUTOFF,
) -> DataFrame:
    """Erase stored copies of PII for customers last active before `cutoff`; return all customers."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    import_tables(store.operational, dataset, [model.CUSTOMER])
    if not store.archive.exists():
        store.archive.replace(dataset["csv_record"])
    WarehouseRefresh(store.warehouse, store.operational.read_all(), REPORTING_DATE).run(
        ["dim_customer"]
    )
    erasure_results = erase_dormant(store, cutoff, activity=dataset).customers
    cities = store.warehouse["dim_customer"].read().select("customer_code", "city")
    pii_columns = ["email", "first_name", "last_name", "phone", "address", "city"]
    return (
        erasure_results.join(store.operational["shop_customer"].read(), "customer_code")
        .join(cities, "customer_code")
        .select(
            "customer_code", "last_active", "erased", *pii_columns, "records_removed"
        )
    )
