"""Command-line interface: `python -m hayloft <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hayloft.analytics import queries as analytics
from hayloft.learning import queries as learning
from hayloft.model.operational import TABLES
from hayloft.model.periods import CALENDAR, Calendar
from hayloft.plans import queries as jobs
from hayloft.plans import replays
from hayloft.plans.audit import record_row_counts, validate_layer
from hayloft.plans.erasure import erase_dormant
from hayloft.plans.load import import_tables, load_files
from hayloft.plans.order_updates import merge_orders, restate_sales
from hayloft.plans.release import BrokenWarehouse, release
from hayloft.plans.store import Store
from hayloft.plans.warehouse import extend_calendar
from hayloft.quality import queries as quality
from hayloft.quality.differences import diff_values
from hayloft.reports import queries as reports
from hayloft.session import build_session
from hayloft.sources.csv_files import read_files, read_inbox
from hayloft.sources.dataset import Dataset, read_table_streams
from hayloft.streaming import queries as streaming
from hayloft.streaming.goats import GoatDimension
from hayloft.streaming.loads import DeliveryRouter, OrderLineLoader, SalesFactLoader
from hayloft.streaming.matching import LineOrderMatcher
from hayloft.streaming.monitors import DailyRevenue, FeedHealth, OrderStatus

logger = logging.getLogger(__name__)

QUERY_MODULES = (jobs, replays, reports, quality, analytics, learning, streaming)
STREAM_JOBS = {
    "deliveries": DeliveryRouter,
    "order-lines": OrderLineLoader,
    "sales-facts": SalesFactLoader,
    "daily-revenue": DailyRevenue,
    "goat-dimension": GoatDimension,
    "order-status": OrderStatus,
    "line-matches": LineOrderMatcher,
    "feed-health": FeedHealth,
}
LAYERS = ("operational", "warehouse")
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if input is rejected, validation fails or cleanup is still needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hayloft").setLevel(logging.INFO)
    spark = build_session()
    try:
        return max([step(spark, args) or 0 for step in args.steps])
    except BrokenWarehouse as error:
        logger.error("%s", error)
        return 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    layer = Store(spark, args.store).operational
    import_tables(layer, Dataset(spark, args.dataset))
    _show_or_write(layer.row_counts())


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.inbox:
        delivery = read_inbox(spark, args.inbox)
    else:
        delivery = read_files(spark, dict(args.file), args.run_date)
    store = Store(spark, args.store)
    rejected_files = delivery.files.filter("refusal is not null")
    if not args.strict:
        _show_or_write(load_files(store.operational, delivery, args.run_date))
        record_row_counts(store.operational, args.run_date)
        return int(not rejected_files.isEmpty())
    audit = store.load(delivery.records, args.run_date, strict=True)
    _show_or_write(audit)
    _show_or_write(rejected_files)
    return int(
        not (rejected_files.isEmpty() and audit.filter("outcome = 'aborted'").isEmpty())
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    calendar = Calendar(*args.calendar)
    if args.cover_all_dates:
        calendar = extend_calendar(store.operational.read_all(), calendar)
    _show_or_write(store.refresh(args.run_date, calendar))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_write(Store(spark, args.store).publish(args.run_date))


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    violations = validate_layer(getattr(Store(spark, args.store), args.layer))
    _show_or_write(violations)
    return int(not violations.isEmpty())


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    getattr(Store(spark, args.store), args.layer).reset()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    _show_or_write(store.compact(getattr(store, args.layer), args.file_mb << 20))


def _update_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    messages = Dataset(spark, args.dataset)["stg_order_header"]
    customers = store.operational["shop_customer"].read()
    actions = merge_orders(store.operational, messages, customers, args.run_date)
    restate_sales(store.warehouse, messages, args.run_date)
    release(store.warehouse)
    _show_or_write(actions.groupBy("action").count())


def _diff(spark: SparkSession, args: argparse.Namespace) -> None:
    old, new = (
        Store(spark, root).warehouse.read_all() for root in (args.store, args.other)
    )
    _show_or_write(diff_values(old, new), args.output)


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    store = Store(spark, args.store)
    customers, stale_dirs = erase_dormant(
        store, args.inactive_since, store.operational.read_all()
    )
    _show_or_write(customers.groupBy("erased").count())
    for path in stale_dirs:
        logger.warning("Remove this replaced folder to complete the erasure: %s", path)
    return int(bool(stale_dirs))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job].on_dataset(
        spark, f"{args.store}/streams/{args.job}", args.dataset
    )
    streams = read_table_streams(spark, args.inbox, *job.inputs)
    job.start(*streams, every=args.every).awaitTermination()
    _show_or_write(job.result())


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).register_views()
    _show_or_write(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_write(discover_queries()[args.name](spark, args.dataset), args.output)


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    """Write `df` to `output_path` as Parquet if given; otherwise print its first rows."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _feed_file(argument: str) -> tuple[str, str]:
    feed, _, path = argument.partition("=")
    feeds = [spec.name for spec in TABLES]
    if feed not in feeds or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATH with one of {', '.join(feeds)}"
        )
    return feed, path


def _build_parser() -> argparse.ArgumentParser:
    store, run_date, feeds, calendar, layer, dataset, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument(
        "--store", required=True, help="folder of the tables and reports"
    )
    run_date.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    source = feeds.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="folder of <yyyy-MM-dd>/<feed>[_<number>].csv files"
    )
    source.add_argument("--file", type=_feed_file, nargs="+", metavar="FEED=PATH")
    feeds.add_argument(
        "--strict", action="store_true", help="one bad record aborts its feed"
    )
    calendar.add_argument(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(CALENDAR.first, CALENDAR.last),
    )
    calendar.add_argument(
        "--cover-all-dates",
        action="store_true",
        help="widen the calendar to all years in the data",
    )
    layer.add_argument("layer", choices=LAYERS)
    dataset.add_argument(
        "--dataset", required=True, help="folder of <table>.parquet inputs"
    )
    output.add_argument("--output", help="new folder for the whole result as Parquet")

    parser = argparse.ArgumentParser(
        prog="hayloft", description="A sales and rental warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, summary: str, parents: list, *steps: Callable):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(steps=steps)
        return subparser

    add_command(
        "import",
        "start the operational tables from typed data",
        [store, dataset],
        _import,
    )
    add_command(
        "load",
        "load CSV feeds into the operational tables",
        [store, run_date, feeds],
        _load,
    )
    add_command(
        "refresh",
        "bring the warehouse up to date",
        [store, run_date, calendar],
        _refresh,
    )
    add_command(
        "publish", "write the ten standard reports", [store, run_date], _publish
    )
    run_parents = [store, run_date, feeds, calendar]
    add_command(
        "run", "load, refresh and publish", run_parents, _load, _refresh, _publish
    )
    add_command(
        "verify", "check a layer's keys, references and rules", [store, layer], _verify
    )
    add_command(
        "reset", "replace a layer's tables by empty ones", [store, layer], _reset
    )
    compact = add_command(
        "compact", "merge and sort a layer's files", [store, layer], _compact
    )
    compact.add_argument(
        "--file-mb", type=int, default=128, help="the file size to aim at"
    )
    update_parents = [store, run_date, dataset]
    add_command(
        "update-orders",
        "apply order messages to both layers",
        update_parents,
        _update_orders,
    )
    diff = add_command(
        "diff", "list how another store's warehouse differs", [store, output], _diff
    )
    diff.add_argument(
        "--other", required=True, help="folder of the store to compare with"
    )
    erase = add_command(
        "erase", "erase the personal data of dormant customers", [store], _erase
    )
    erase.add_argument("--inactive-since", type=date.fromisoformat, required=True)
    stream = add_command(
        "stream", "run a streaming job on arriving files", [store, dataset], _stream
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder of <table>.parquet folders to watch"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    sql = add_command(
        "sql", "run a Spark SQL statement on a store's tables", [store, output], _sql
    )
    sql.add_argument("statement")
    query = add_command(
        "query", "run a ready-made query on a dataset", [dataset, output], _query
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    return parser
