"""Tests for reading CSV files from disk. The malformed lines are synthetic."""

import gzip
import random
from datetime import date

import pytest

from hayloft.model.operational import BREED, TABLES
from hayloft.plans.load import load_files, get_quarantine
from hayloft.plans.store import Store
from hayloft.sources.csv_files import read_files, read_inbox
from hayloft.sources.dataset import SCHEMAS, Dataset
from hayloft.sources.staging import split_records
from tests.comparison import to_tuples
from tests.rows import DAY, collect_sorted


def read_single_file(spark, tmp_path, content: str) -> list[tuple]:
    (tmp_path / "feed.csv").write_bytes(content.encode())
    records_df = read_files(spark, {"breed": str(tmp_path / "feed.csv")}, DAY).records
    assert records_df.dtypes == spark.createDataFrame([], SCHEMAS["csv_record"]).dtypes
    return to_tuples(records_df.orderBy("record_id").select("line_no", "raw_text"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_file_splits(
    spark, configure, tmp_path, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(8)

    def make_random_field() -> str:
        text = "".join(
            rng.choices(["é", ",", '""', "\n", "\n", "\r\n"], k=rng.randrange(5))
        )
        return rng.choice(["", "bare", f'"{text}"', f'"{text}"'])

    records = [
        "a,b,c",
        *[",".join(make_random_field() for _ in range(3)) for _ in range(300)],
    ]
    expected, line_no = [], 1
    for record in records:
        expected.append((line_no, record))
        line_no += record.count("\n") + 1

    assert (
        read_single_file(spark, tmp_path, line_end.join(records) + line_end) == expected
    )


def test_file_with_unclosed_quote_is_rejected_while_others_load(spark, tmp_path):
    valid_records = [
        *(f"B{n},Name {n},mini,," for n in range(2, 1002)),
        'B0,Last,mini,,"\nlong"',
    ]
    files = {
        "breed_1.csv": ['B1,Bad,mini,,"never closed', *valid_records],
        "breed_2.csv": [*valid_records, valid_records[0], 'B1,Odd,huge,,"a\nb\nc"', ""],
        "breed_3.csv": [],
    }
    (tmp_path / "2026-07-07").mkdir()
    for name, records in files.items():
        (tmp_path / "2026-07-07" / name).write_text("\n".join(["header", *records, ""]))
    layer = Store(spark).operational
    audit_df = load_files(layer, read_inbox(spark, str(tmp_path)), DAY)

    assert collect_sorted(
        audit_df, "refusal", "lines", "records", "inserted", "skipped", "rejected"
    ) == [
        (None, 1, 0, 0, 0, 0),
        (None, 1008, 1004, 1001, 1, 2),
        ("unclosed_quote", 1004, 0, 0, 0, 0),
    ]
    assert layer["breed"].read().filter("breed_code = 'B1'").isEmpty()
    rejected = collect_sorted(
        get_quarantine(layer, BREED).read(), "line_no", "lines_spanned", "reason"
    )
    assert rejected == [(1005, 3, "size_category: not_allowed"), (1008, 1, "malformed")]


def test_record_can_span_thousands_of_lines(spark, tmp_path):
    record = 'a,"' + "line\n" * 3000 + '"'
    assert read_single_file(spark, tmp_path, f"h\n{record}\nb") == [
        (1, "h"),
        (2, record),
        (3003, "b"),
    ]


def test_loading_csv_files_matches_loading_record_table(spark, tmp_path, sample_dir):
    dataset = Dataset(spark, sample_dir)
    records_df = split_records(dataset["csv_record"], TABLES).filter("well_formed")
    records_df = records_df.select(*SCHEMAS["csv_record"].names)
    for spec in TABLES:
        rows = collect_sorted(
            records_df.filter(f"feed = '{spec.name}'"), "record_id", "raw_text"
        )
        raw_records = ["header", *(text for _, text in rows)]
        (tmp_path / f"{spec.name}.csv").write_bytes("\n".join(raw_records).encode())
    files = read_files(
        spark, {path.stem: str(path) for path in tmp_path.iterdir()}, DAY
    )

    audits = [
        Store(spark).load(df, DAY, initial=dataset)
        for df in (files.records, records_df)
    ]
    assert collect_sorted(audits[0]) == collect_sorted(audits[1])


def test_read_inbox_orders_records_by_delivery_file_and_line(spark, tmp_path):
    files = {
        "2026-07-14/goat.csv": b"h\nlate",
        "2026-07-07/order_line_002.csv.gz": gzip.compress(b"h\nsecond\n"),
        "2026-07-07/order_line_001.csv": "﻿h\nfirst\n".encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    records_df = (
        read_inbox(spark, str(tmp_path))
        .records.filter("line_no > 1")
        .orderBy("record_id")
    )
    assert to_tuples(records_df.select("delivered_on", "feed", "raw_text")) == [
        (date(2026, 7, 7), "order_line", "first"),
        (date(2026, 7, 7), "order_line", "second"),
        (date(2026, 7, 14), "goat", "late"),
    ]


@pytest.mark.parametrize("name", ["notes.txt", "2026-07-07/sheep.csv"])
def test_read_inbox_raises_on_unexpected_file(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("hello")
    with pytest.raises(Exception, match=f"Not a delivered feed file.*{name}"):
        read_inbox(spark, str(tmp_path))
