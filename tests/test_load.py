"""Tests for lenient and strict feed loads. All customers and invalid records are synthetic."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from hayloft.model.operational import (
    CUSTOMER,
    GOAT,
    ORDER_HEADER,
    PRODUCT_CATEGORY,
    TABLES,
)
from hayloft.model.sql import VALID_RECORDS
from hayloft.operators.frames import union_by_name
from hayloft.plans.load import (
    Batch,
    import_tables,
    load_feeds,
    load_messages,
    get_quarantine,
    record_audit,
)
from hayloft.plans.order_updates import merge_orders
from hayloft.plans.queries import files_to_reports, load_operational_strict
from hayloft.plans.sql import FILES_TO_REPORTS
from hayloft.plans.store import Store
from hayloft.plans.strict_load import load_deliveries_strictly
from hayloft.sources.dataset import SCHEMAS
from hayloft.sources.staging import stage_records
from tests.comparison import assert_same_table, run_sql
from tests.outages import outage
from tests.rows import DAY, make_delivery, make_df, collect_sorted, make_shop_tables


@pytest.fixture
def layer(spark, tmp_path):
    """Return an operational layer seeded with one default row per table."""
    operational = Store(spark, str(tmp_path)).operational
    import_tables(operational, make_shop_tables(spark))
    return operational


def load(layer, spec, lines: list[str]):
    staged = stage_records(make_delivery(layer.spark, **{spec.name: lines}), spec)
    return Batch.of_staged(layer, spec, staged).load(DAY)


def make_goat_record(code: str, breed: str) -> str:
    return f"{code},{breed},Fern,2023-01-01,male,,healthy,yes"


def test_each_record_is_inserted_skipped_or_rejected(layer):
    lines = [
        "C1,changed@x.example,Ina,Moss,,,2024-01-01",
        "C1,c1@x.example,Ina,Moss,,,never",
        "C2,c2@x.example,Invalid,,,,2024-01-01",
        "C2,c2@x.example,First,Valid,,,2024-01-01",
        "C2,c2@x.example,Second,Valid,,,2024-01-01",
        "C3,c1@x.example,Stored,Email,,,2024-01-01",
        "C3,c3@x.example,No,Replacement,,,2024-01-01",
        "C4,c2@x.example,Claimed,Email,,,2024-01-01",
    ]
    count_columns = ("records", "inserted", "skipped", "rejected", "rows_after")

    for expected in ((8, 1, 3, 4, 2), (8, 0, 4, 4, 2)):
        audit = record_audit(layer, [load(layer, CUSTOMER, lines)], DAY)
        assert collect_sorted(audit, *count_columns) == [expected]
    assert collect_sorted(layer["shop_customer"].read(), "email", "first_name") == [
        ("c1@x.example", "Ina"),
        ("c2@x.example", "First"),
    ]
    assert collect_sorted(
        get_quarantine(layer, CUSTOMER).read(), "line_no", "raw_text", "reason"
    ) == [
        (3, lines[1], "registration_date: unreadable"),
        (4, lines[2], "last_name: missing"),
        (7, lines[5], "email: taken"),
        (9, lines[7], "email: taken"),
    ]


def test_categories_load_in_any_order_and_rejections_cascade(layer):
    lines = [
        *("child,Early,parent", "parent,Late,K1"),
        *("twice,As child,K1", 'twice,As root,""'),
        *("ping,Loop,pong", "pong,Loop,ping"),
        *("grandchild,Lost,lost", "lost,Lost,nowhere"),
    ]
    result = load(layer, PRODUCT_CATEGORY, lines)
    assert collect_sorted(result.inserted) == [
        ("child", "Early", "parent"),
        ("parent", "Late", "K1"),
        ("ping", "Loop", "pong"),
        ("pong", "Loop", "ping"),
        ("twice", "As root", None),
    ]
    assert result.refused.count() == 2


def test_interrupted_load_completes_on_retry(spark, layer):
    records = make_delivery(
        spark,
        order_line=["L2,O1,G2,,2,7.50", "L3,O1,G3,,1,1"],
        goat=[make_goat_record("G2", "B2"), make_goat_record("G3", "B9")],
        breed=["B2,Dale,dwarf,,"],
    )
    run_date = date(2024, 4, 1)
    with outage("operational/goat"):
        load_feeds(layer, records, run_date)
    load_feeds(layer, records, run_date)

    assert collect_sorted(layer["breed"].read(), "breed_code") == [("B1",), ("B2",)]
    lines = collect_sorted(
        layer["order_line"].read(), "order_line_code", "line_total", "loaded_on"
    )
    assert lines == [("L1", 10, DAY), ("L2", 15, run_date)]
    assert collect_sorted(get_quarantine(layer, GOAT).read(), "reason") == [
        ("breed_code: unknown_parent",)
    ]


def test_strict_load_aborts_only_feeds_with_invalid_records(spark, layer):
    records = make_delivery(
        spark,
        breed=["B2,Dale,dwarf,,", "B1,Fell,huge,,"],
        goat=[make_goat_record("G2", "B1"), make_goat_record("G3", "B2")],
        product=["P2,K1,Salt,,3,kg"],
    )
    audit = load_deliveries_strictly(layer, records, DAY)
    rerun_audit = load_deliveries_strictly(layer, records, DAY)

    assert collect_sorted(
        audit, "feed", "outcome", "inserted", "rows_after", "cause"
    ) == [
        ("breed", "aborted", 0, 1, "size_category: not_allowed"),
        ("goat", "aborted", 0, 1, "breed_code: unknown_parent"),
        ("product", "loaded", 1, 2, None),
    ]
    assert collect_sorted(rerun_audit, "inserted") == [(0,)] * 3
    assert [df.count() for df in layer.read("breed", "goat", "product")] == [1, 1, 2]
    assert collect_sorted(get_quarantine(layer, GOAT).read(), "raw_text") == [
        (make_goat_record("G3", "B2"),)
    ]


def test_strict_load_sees_only_rows_committed_by_earlier_deliveries(spark, layer):
    def make_customer_record(code: str, email_user: str) -> str:
        return f"{code},{email_user}@x.example,Ina,Moss,,,2024-01-01"

    days = [date(2024, 4, day) for day in (1, 2, 3, 4)]
    deliveries = [
        {
            "goat": [make_goat_record("G2", "B2")],
            "product": ["P2,K1,Salt,,3,kg", "P3,K9,Lost,,3,kg"],
            "product_category": ["K2,Early,K3"],
            "shop_customer": [
                make_customer_record("C2", "shared"),
                make_customer_record("C3", "c1"),
            ],
        },
        {
            "breed": ["B2,Dale,dwarf,,"],
            "product": ["P2,K9,A candidate only once the first is aborted,,3,kg"],
            "product_category": ["K3,Late,K1"],
            "shop_customer": [
                make_customer_record("C4", "shared"),
                make_customer_record("C2", "own"),
            ],
        },
        {
            "goat": [make_goat_record("G2", "B2")],
            "product": ["P4,K2,In an aborted category,,3,kg"],
            "product_category": ["K4,Below an aborted one,K2"],
            "shop_customer": [make_customer_record("C5", "shared")],
        },
        {
            "goat": [make_goat_record("G2", "B9")],
            "shop_customer": [make_customer_record("C5", "free")],
        },
    ]
    records = union_by_name(
        make_delivery(spark, day, **feeds) for day, feeds in zip(days, deliveries)
    )
    audit = load_deliveries_strictly(layer, records, DAY)

    assert collect_sorted(
        audit, "feed", "delivered_on", "inserted", "rows_after", "cause"
    ) == [
        ("breed", days[1], 1, 2, None),
        ("goat", days[0], 0, 1, "breed_code: unknown_parent"),
        ("goat", days[2], 1, 2, None),
        ("goat", days[3], 0, 2, None),
        *[("product", day, 0, 1, "category_code: unknown_parent") for day in days[:3]],
        ("product_category", days[0], 0, 1, "parent_category_code: unknown_parent"),
        ("product_category", days[1], 1, 2, None),
        ("product_category", days[2], 0, 2, "parent_category_code: unknown_parent"),
        ("shop_customer", days[0], 0, 1, "email: taken"),
        ("shop_customer", days[1], 2, 3, None),
        ("shop_customer", days[2], 0, 3, "email: taken"),
        ("shop_customer", days[3], 1, 4, None),
    ]


def strict_load_in_python(data_dir: str) -> list[tuple]:
    def fetch_rows(source: str) -> list[dict]:
        return run_sql(data_dir, f"WITH {VALID_RECORDS} FROM {source}").to_pylist()

    tables = {
        spec.name: {row[spec.key]: row for row in fetch_rows(spec.name)}
        for spec in TABLES
    }
    valid_rows = {
        row["record_id"]: row
        for spec in TABLES
        for row in fetch_rows(f"valid_{spec.name}")
    }
    batches = defaultdict(list)
    for record in fetch_rows("records ORDER BY record_id"):
        table_index = list(tables).index(record["feed"])
        batches[record["delivered_on"], table_index].append(
            valid_rows.get(record["record_id"])
        )

    outcomes = []
    for (day, table_index), rows in sorted(batches.items()):
        spec = TABLES[table_index]
        table, new_rows = tables[spec.name], {}
        for row in sorted(
            filter(None, rows), key=lambda r: bool(r.get("parent_category_code"))
        ):
            if row[spec.key] not in table:
                new_rows.setdefault(row[spec.key], row)
        is_valid = None not in rows
        for field in spec.foreign_keys:
            parent_keys = {
                None,
                *{**tables, spec.name: table | new_rows}[field.parent.table],
            }
            is_valid &= all(row[field.name] in parent_keys for row in new_rows.values())
        for column in spec.unique_columns:
            existing = {row[column] for row in table.values()}
            is_valid &= len(
                {row[column] for row in new_rows.values()} - existing
            ) == len(new_rows)
        if is_valid:
            table.update(new_rows)
        outcome = ("loaded", len(new_rows)) if is_valid else ("aborted", 0)
        outcomes.append((day, spec.name, len(rows), *outcome, len(table)))
    return sorted(outcomes)


def test_strict_load_matches_python_reference_implementation(spark, data_dir):
    expected = strict_load_in_python(data_dir)
    assert {outcome[3] for outcome in expected} == {"loaded", "aborted"}
    assert collect_sorted(load_operational_strict(spark, data_dir)) == expected


def test_merge_orders_is_atomic_and_idempotent(spark, layer):
    def make_message(
        row_id: int, hour: int, code: str, customer: str, status: str
    ) -> tuple:
        return (
            row_id,
            datetime(2024, 4, 1, hour),
            code,
            customer,
            "2024-04-01",
            status,
            "cash",
            "1",
        )

    rows = [
        make_message(1, 9, "O1", "C1", "cancelled"),
        make_message(2, 8, "O1", "C1", "shipped"),
        make_message(3, 10, "O1", "C1", "lost"),
        make_message(4, 9, "O2", "C1", "new"),
        make_message(5, 9, "O3", "C9", "new"),
    ]
    messages = make_df(spark, SCHEMAS["stg_order_header"], rows)
    args = (layer, messages, make_shop_tables(spark)["shop_customer"])
    columns = ("order_code", "status", "payment_method")

    with outage("operational/order_header"):
        merge_orders(*args, DAY)
    assert collect_sorted(layer["order_header"].read(), *columns) == [
        ("O1", "delivered", "card")
    ]

    assert collect_sorted(merge_orders(*args, DAY)) == [
        ("O1", "updated"),
        ("O2", "inserted"),
    ]
    assert collect_sorted(merge_orders(*args, DAY)) == []
    merged = collect_sorted(layer["order_header"].read(), *columns)
    assert merged == [("O1", "cancelled", "card"), ("O2", "new", "cash")]
    assert collect_sorted(
        get_quarantine(layer, ORDER_HEADER).read(), "record_id", "reason"
    ) == [
        (3, "status: not_allowed"),
        (5, "customer_code: unknown_parent"),
    ]


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark, layer):
    base_schema = (
        "row_id long, order_line_code string, order_code string, product_code string"
    )
    omitted_quantity = make_df(
        spark, f"{base_schema}, unit_price string", [(1, "L2", "O1", "P1", "3")]
    )
    null_quantity = make_df(
        spark,
        f"{base_schema}, unit_price string, quantity string",
        [(2, "L3", "O1", "P1", "3", None)],
    )
    (result,) = load_messages(
        layer, {"order_line": [omitted_quantity, null_quantity]}, DAY
    )

    assert collect_sorted(
        result.inserted, "order_line_code", "quantity", "line_total"
    ) == [("L2", 1, 3)]
    rejected = get_quarantine(layer, result.batch.spec).read()
    assert collect_sorted(rejected, "record_id", "reason") == [(2, "quantity: missing")]
    with pytest.raises(ValueError, match="lacks the required unit_price"):
        load_messages(layer, {"order_line": [omitted_quantity.drop("unit_price")]}, DAY)


def test_pipeline_recovers_from_failure_after_each_stage(spark, tmp_path, sample_dir):
    for last_write in ("operational/audit/row_counts", "warehouse/audit/row_counts"):
        with outage(last_write, after_write=True):
            files_to_reports(spark, sample_dir, str(tmp_path))
    revenue = files_to_reports(spark, sample_dir, str(tmp_path)).toArrow()
    assert_same_table(revenue, run_sql(sample_dir, FILES_TO_REPORTS))
