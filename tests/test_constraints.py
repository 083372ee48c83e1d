"""Tests for row constraints, defaults and integrity checks. Invalid records are synthetic."""

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

from hayloft.model.operational import GOAT, ORDER_LINE, PRODUCT, TABLES
from hayloft.operators.constraints import apply_defaults, validate
from hayloft.operators.integrity import (
    check_foreign_key,
    check_primary_key,
    check_tables,
    check_unique,
)
from hayloft.quality.queries import check_stored_constraints
from hayloft.sources.staging import stage_messages, stage_records
from tests.comparison import get_physical_plan, run_sql, to_tuples
from tests.rows import DAY, make_delivery, make_df, collect_sorted, make_shop_tables


def test_validate_reports_all_violations_per_record(spark):
    expected = {
        'L1,O1,"",P1, 2 ,1.005': None,
        "L2,O1,,P1,1,0.004": "unit_price: out_of_range",
        "L3,O1,G1,P1,1.5,1": "quantity: unreadable; goat_and_product",
        "L4,,,,1,1": "order_code: missing; no_item",
        f"{'x' * 21},O1,G1,,1,1": "order_line_code: too_long",
        "L6,O1,G1,,101,99999999.99": "line_total: overflow",
        'L7,O1,G1,,"",1': "quantity: unreadable",
        "L8,O1,G1,,1": "malformed",
    }
    staged_df = stage_records(
        make_delivery(spark, order_line=list(expected)), ORDER_LINE
    )
    validated_df = validate(staged_df, ORDER_LINE)

    assert dict(to_tuples(validated_df.select("raw_text", "reason"))) == expected
    valid_df = validated_df.filter("reason is null").select(
        *ORDER_LINE.feed_columns, "line_total"
    )
    assert to_tuples(valid_df) == [
        ("L1", "O1", None, "P1", 2, Decimal("1.01"), Decimal("2.02"))
    ]


def test_filtering_validated_rows_does_not_reparse_them(spark, sample_dir):
    records_df = spark.read.parquet(f"{sample_dir}/csv_record.parquet")
    valid_df = validate(stage_records(records_df, GOAT), GOAT).filter(
        "reason is null and available"
    )
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    base_ddl = (
        "row_id bigint, product_code string, category_code string, product_name string"
    )
    messages_df = make_df(
        spark,
        f"{base_ddl}, unit_price string, unit string",
        [(1, "P", "K", "Hay", "2")],
    )

    def validate_with_defaults(df):
        filled_df = apply_defaults(df, PRODUCT.feed_fields, DAY, as_text=True)
        return collect_sorted(
            validate(stage_messages(filled_df, PRODUCT), PRODUCT), "unit", "reason"
        )

    assert validate_with_defaults(messages_df.drop("unit")) == [("pcs", None)]
    assert validate_with_defaults(messages_df) == [(None, "unit: missing")]


def test_typed_defaults_include_run_date(spark):
    filled_df = apply_defaults(
        make_df(spark, "order_code string", [("O1",)]), ORDER_LINE.fields, DAY
    )
    assert collect_sorted(filled_df, "quantity", "loaded_on", "unit_price") == [
        (1, DAY, None)
    ]


def test_key_checks_list_offending_values(spark):
    df = make_df(spark, "code string", [("a",), ("a",), ("A",), (None,), (None,)])
    parent_df = make_df(spark, "id string", [("A",), (None,)])

    duplicate_violation = ("code", "repeated", "a", 2)
    assert collect_sorted(check_primary_key(df, "code")) == [
        ("code", "missing", None, 2),
        duplicate_violation,
    ]
    assert collect_sorted(check_unique(df, "code")) == [duplicate_violation]
    assert collect_sorted(check_foreign_key(df, "code", parent_df, "id")) == [
        ("code", "unknown_parent", "a", 2)
    ]


def test_check_tables_detects_each_violation_type(spark):
    tables = make_shop_tables(
        spark,
        breed=[{}, {}],
        goat=[{"gender": "Male"}, {"goat_code": "G1", "name": None}],
        order_line=[{"quantity": 0}, {"order_code": "O9", "goat_code": "G1"}],
    )
    assert collect_sorted(check_tables(tables, TABLES)) == [
        ("breed", "breed_name", "repeated", 2, "Fell"),
        ("goat", "gender", "not_allowed", 1, "Male"),
        ("goat", "goat_code", "repeated", 2, "G1"),
        ("goat", "name", "missing", 1, None),
        ("order_line", None, "goat_and_product", 1, None),
        ("order_line", "order_code", "unknown_parent", 1, "O9"),
        ("order_line", "quantity", "out_of_range", 1, "0"),
    ]


def find_violations_in_python(tables: dict[str, list[dict]]) -> Iterator[tuple]:
    for spec in TABLES:
        for field in spec.feed_fields:
            counts = Counter(row[field.name] for row in tables[spec.name])
            parent = field.parent
            valid_keys = (
                {row[parent.column] for row in tables[parent.table]}
                if parent
                else counts
            )
            for value in [value for value in counts.elements() if value is not None]:
                violations = {
                    "repeated": (field.unique or field.name == spec.key)
                    and counts[value] > 1,
                    "unknown_parent": value not in valid_keys,
                    "too_long": field.max_length and len(value) > field.max_length,
                    "not_allowed": field.allowed and value not in field.allowed,
                    "out_of_range": (
                        value <= 0 if field.above == 0 else field.at_least == 0 > value
                    ),
                }
                yield from [
                    (spec.name, field.name, name)
                    for name in violations
                    if violations[name]
                ]
    for line in tables["order_line"]:
        if (line["goat_code"] is None) == (line["product_code"] is None):
            yield "order_line", None, (
                "no_item" if line["goat_code"] is None else "goat_and_product"
            )
        if abs(line["quantity"] * line["unit_price"]) >= 10**10:
            yield "order_line", "line_total", "overflow"
    for rental in tables["rental"]:
        if rental["return_date"] < rental["rental_date"]:
            yield "rental", None, "return_before_start"


def test_check_stored_constraints_matches_python_reference(spark, data_dir):
    tables = {
        spec.name: run_sql(data_dir, f"FROM {spec.name}").to_pylist() for spec in TABLES
    }
    report = check_stored_constraints(spark, data_dir).collect()
    actual = {
        (row.tbl, row.column_name, row.problem): row.rows for row in report if row.rows
    }

    assert actual == Counter(find_violations_in_python(tables))
    assert {row.tbl: row.table_rows for row in report} == {
        n: len(tables[n]) for n in tables
    }
