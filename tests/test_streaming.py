"""Tests for streaming job restarts, retries and late-arriving data, using synthetic messages."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hayloft.plans.sql import DIM_GOAT_BACKFILL
from hayloft.sources.dataset import SCHEMAS, read_table
from hayloft.streaming.goats import GoatDimension
from hayloft.streaming.loads import DeliveryRouter, OrderLineLoader, SalesFactLoader
from hayloft.streaming.matching import LineOrderMatcher
from hayloft.streaming.monitors import DailyRevenue, FeedHealth, OrderStatus
from hayloft.streaming.replay import replay
from tests.comparison import assert_same_table, run_sql
from tests.outages import outage
from tests.rows import DAY, make_delivery, make_df, collect_sorted, make_shop_tables

NOON = datetime(2026, 7, 1, 12)
LINES = "stg_order_line"
ORDERS = "stg_order_header"


def make_line_message(
    row_id: int, line_code: str, order_code: str, quantity: str = "1", hours: float = 0
) -> tuple:
    return (
        row_id,
        NOON + timedelta(hours=hours),
        line_code,
        order_code,
        None,
        "P1",
        quantity,
        "2",
    )


def make_order_message(
    row_id: int, order_code: str, status: str = "new", hours: float = 0, customer="C1"
) -> tuple:
    return (
        row_id,
        NOON + timedelta(hours=hours),
        order_code,
        customer,
        "2026-07-01",
        status,
        "card",
        "2",
    )


class Inbox:
    """Test harness that writes input batches as Parquet and runs a streaming job over them."""

    def __init__(self, job, *tables: str):
        self.job = job
        self.tables = tables
        self.folder = f"{job.root}/inbox"

    def deliver(self, *batches) -> None:
        for table, batch in zip(self.tables, batches, strict=True):
            batch = (
                make_df(self.job.spark, SCHEMAS[table], batch)
                if isinstance(batch, list)
                else batch
            )
            batch.write.mode("append").parquet(f"{self.folder}/{table}")
        self.resume()

    def resume(self) -> None:
        streams = [
            self.job.spark.readStream.schema(SCHEMAS[table]).parquet(
                f"{self.folder}/{table}"
            )
            for table in self.tables
        ]
        self.job.start(*streams).awaitTermination()


def test_records_are_routed_exactly_once_on_batch_retry(spark, tmp_path):
    job = DeliveryRouter(spark, str(tmp_path))
    inbox = Inbox(job, "csv_record")
    breed_records = ["B,Dale,mini,,", "B,Dale,huge,,", "B"]
    with outage("/breed"):
        inbox.deliver(
            make_delivery(spark, breed=breed_records, order_line=["L,O,G,,2,3"])
        )
    inbox.resume()

    assert collect_sorted(
        job.result(), "feed", "records", "malformed", "invalid", "valid"
    ) == [
        ("breed", 3, 1, 1, 1),
        ("order_line", 1, 0, 0, 1),
    ]
    assert collect_sorted(job.feeds["breed"].read(), "size_category") == [("mini",)]
    assert collect_sorted(job.feeds["order_line"].read(), "quantity", "line_total") == [
        (2, 6)
    ]
    assert collect_sorted(job.quarantine.read(), "raw_text", "reason") == [
        ("B", "malformed"),
        ("B,Dale,huge,,", "size_category: not_allowed"),
    ]


def test_order_lines_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    job = OrderLineLoader(spark, str(tmp_path), make_shop_tables(spark)["order_line"])
    inbox = Inbox(job, LINES)
    with outage("/order_line", after_write=True):
        inbox.deliver(
            [
                make_line_message(1, "L1", "O1"),
                make_line_message(2, "L2", "O1"),
                make_line_message(3, "L3", "O1", quantity="0"),
            ]
        )
    inbox.deliver(
        [
            make_line_message(4, "L2", "O1", hours=9000),
            make_line_message(5, "L3", "O1", hours=-9000),
        ]
    )

    assert collect_sorted(job.result(), "order_line_code", "row_id") == [
        ("L2", 2),
        ("L3", 5),
    ]
    assert collect_sorted(job.quarantine.read(), "record_id", "reason") == [
        (3, "quantity: out_of_range")
    ]


@pytest.mark.parametrize("stopped_after", ["/order_header", "/fact_sales", "/waiting"])
def test_unmatched_lines_are_buffered_across_restarts(spark, tmp_path, stopped_after):
    existing_tables = map(
        make_shop_tables(spark).get, ("order_line", "order_header", "shop_customer")
    )
    job = SalesFactLoader(spark, str(tmp_path), *existing_tables)
    inbox = Inbox(job, LINES, ORDERS)
    inbox.deliver(
        [make_line_message(n, f"L{n}", f"O{n - 1}") for n in (2, 3, 4, 5)], []
    )
    assert collect_sorted(job.result(), "order_line_code") == [("L2",)]

    orders = [
        make_order_message(1, "O2"),
        make_order_message(2, "O2", "shipped"),
        make_order_message(3, "O3", customer="C9"),
    ]
    with outage(stopped_after, after_write=True):
        inbox.deliver([], orders)
    inbox.resume()

    facts = collect_sorted(job.result(), "order_line_code", "order_status")
    assert facts == [("L2", "delivered"), ("L3", "new")]
    assert collect_sorted(job.refused.read(), "order_line_code") == [("L4",)]
    assert collect_sorted(job.waiting.read(), "order_line_code") == [("L5",)]


def test_daily_revenue_is_not_double_counted_on_retry(spark, tmp_path):
    tables = make_shop_tables(spark)
    job = DailyRevenue(spark, str(tmp_path), tables["order_header"])
    inbox = Inbox(job, "order_line", "rental")
    with outage("/daily_revenue", after_write=True):
        inbox.deliver(tables["order_line"], tables["rental"])
    inbox.deliver(tables["order_line"].withColumn("order_line_code", F.lit("L2")), [])

    assert collect_sorted(job.result()) == [
        (DAY, "product", 2, 20),
        (DAY, "rental", 1, 5),
    ]


def test_out_of_order_message_does_not_overwrite_newer_status(spark, tmp_path):
    job = OrderStatus(spark, str(tmp_path))
    inbox = Inbox(job, ORDERS)
    with outage("/order_status", after_write=True):
        inbox.deliver(
            [
                make_order_message(2, "O1", "shipped"),
                make_order_message(1, "O1", "processing"),
            ]
        )
    inbox.deliver(
        [
            make_order_message(3, "O1", "cancelled", hours=-9000),
            make_order_message(4, "O1", "Lost", hours=1),
        ]
    )

    assert collect_sorted(job.result()) == [
        ("O1", "shipped", NOON - timedelta(hours=9000), NOON, 3, True)
    ]


def test_late_message_is_counted_in_its_event_time_window(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    job = FeedHealth(spark, str(tmp_path))
    inbox = Inbox(job, LINES)
    inbox.deliver(
        [make_line_message(1, "L1", "O1"), make_line_message(2, "L2", "O1", hours=9000)]
    )
    inbox.deliver([make_line_message(3, "L3", "O1", quantity="x", hours=0.99)])

    assert collect_sorted(job.result()) == [
        (NOON, 2, 1, 2),
        (NOON + timedelta(hours=9000), 1, 0, 2),
    ]


def test_unmatched_line_is_emitted_immediately_and_replaced_by_late_match(
    spark, tmp_path
):
    job = LineOrderMatcher(spark, str(tmp_path))
    inbox = Inbox(job, LINES, ORDERS)
    inbox.deliver(
        [make_line_message(1, "L1", "O1"), make_line_message(2, "L2", None)],
        [make_order_message(1, None)],
    )
    assert collect_sorted(job.result(), "line_row_id", "header_row_id") == [
        (1, None),
        (2, None),
    ]

    orders = [
        make_order_message(2, "O1", hours=1),
        make_order_message(3, "O1", hours=-1.001),
    ]
    with outage("/matches"):
        inbox.deliver([make_line_message(3, "L3", "O1", hours=2)], orders)
    inbox.resume()
    assert collect_sorted(job.result(), "line_row_id", "header_row_id") == [
        (1, 2),
        (2, None),
        (3, 2),
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_streamed_versions_match_backfilled_history(
    spark, tmp_path, awkward_dir, batches
):
    job = GoatDimension(spark, str(tmp_path))
    replay(job, [read_table(spark, awkward_dir, "goat_snapshot")], "taken_at", batches)
    versions = job.versions.read().toArrow()
    expected = run_sql(awkward_dir, DIM_GOAT_BACKFILL)

    assert_same_table(versions.select(expected.column_names), expected)
    assert len(versions["goat_key"].unique()) == versions.num_rows


def test_expired_version_keeps_surrogate_key_and_duplicate_snapshots_are_ignored(
    spark, tmp_path
):
    def make_snapshot(month: int, health_status: str) -> tuple:
        return (
            "G1",
            "B1",
            "Fern",
            DAY,
            "male",
            None,
            health_status,
            True,
            datetime(2025, month, 1),
        )

    job = GoatDimension(spark, str(tmp_path))
    inbox = Inbox(job, "goat_snapshot")
    inbox.deliver([make_snapshot(1, "healthy")])
    first_version_key = collect_sorted(job.versions.read(), "version", "goat_key")[0]
    with outage("/dim_goat", after_write=True):
        inbox.deliver(
            [
                make_snapshot(1, "healthy"),
                make_snapshot(2, "quarantine"),
                make_snapshot(3, "quarantine"),
            ]
        )
    inbox.deliver([make_snapshot(1, "healthy"), make_snapshot(3, "quarantine")])

    assert (
        collect_sorted(job.versions.read(), "version", "goat_key")[0]
        == first_version_key
    )
    assert collect_sorted(job.versions.read(), "version", "valid_to") == [
        (1, date(2025, 1, 31)),
        (2, None),
    ]
    assert collect_sorted(job.result(), "versions", "last_seen") == [
        (2, date(2025, 3, 1))
    ]


def test_redelivered_large_batch_leaves_versions_unchanged(spark, tmp_path):
    snapshots_df = (
        spark.range(30_000)
        .join(make_shop_tables(spark)["goat"])
        .withColumns(
            {
                "available": F.col("id") % 1000 < 500,
                "taken_at": F.expr(
                    "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id)"
                ),
            }
        )
    )
    job = GoatDimension(spark, str(tmp_path))
    inbox = Inbox(job, "goat_snapshot")
    inbox.deliver([])
    inbox.deliver(snapshots_df)
    versions = collect_sorted(job.versions.changes.read())
    with outage("/last_seen"):
        inbox.deliver(snapshots_df)
    inbox.resume()

    assert len(versions) == 60
    assert collect_sorted(job.versions.changes.read()) == versions
