"""Tests for column expressions. The malformed records and contact details are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
)

from hayloft.functions.csv import csv_record, tokenize_csv_record, csv_value
from hayloft.functions.dates import age_label, date_key, inclusive_days
from hayloft.functions.money import rounded_ratio
from hayloft.functions.parsing import parse_text
from hayloft.functions.text import canonical_email, canonical_phone, city_of
from tests.comparison import to_tuples
from tests.rows import make_df


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(to_tuples(df.select("text", column_fn(F.col("text"))))) == expected


def csv_fields(record):
    return F.transform(tokenize_csv_record(record), csv_value)


def test_csv_fields_follow_quoting_rules(spark):
    expected = {
        '"a ""b"", c","",': ('a "b", c', "", None),
        " a ,NULL,b\\": (" a ", "NULL", "b\\"),
        '"two\r\nlines",🐐': ("two\r\nlines", "🐐"),
        '""""': ('"',),
        ",": (None, None),
        "": (None,),
    }
    assert_maps(spark, csv_fields, expected)


def test_csv_fields_are_null_for_malformed_quoting(spark):
    malformed = [
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        '"a" ,b',
        "a\nb",
        "a,b\n",
        "a\r",
        '"""',
    ]
    assert_maps(spark, csv_fields, dict.fromkeys(malformed))


def test_csv_fields_handle_long_field_with_many_escaped_quotes(spark):
    text = 'say "hi", ' * 100_000
    assert_maps(spark, csv_fields, {'x,"' + text.replace('"', '""') + '"': ("x", text)})


def test_csv_records_round_trip(spark):
    rng = random.Random(5)

    def make_random_text() -> str | None:
        return rng.choice(
            [None, "".join(rng.choices('a,"\n\r é\\', k=rng.randrange(5)))]
        )

    rows = [
        (make_random_text(), make_random_text(), make_random_text()) for _ in range(500)
    ]
    df = make_df(spark, "a string, b string, c string", rows)
    parsed_df = df.select(csv_fields(csv_record(map(F.col, "abc"))))
    assert [fields for (fields,) in to_tuples(parsed_df)] == rows


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DateType(),
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "2023",
                "2023-1-1",
                "0000-01-01",
                "2023-01-01T00",
                "2023-01-01\n",
            ],
        ),
        (
            BooleanType(),
            {"ON": True, " y ": True, "1": True, "Off": False, "f": False},
            ["tr", "2", "\ttrue", "yeſ"],
        ),
        (
            IntegerType(),
            {"+7": 7, " 007 ": 7, "-2147483648": -(2**31)},
            ["1.0", "1.5", "2147483648", "1e3", "٣", "1 2", "+"],
        ),
        (
            DecimalType(10, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "5.": 5,
                ".5": Decimal("0.5"),
            },
            ["99999999.995", "1e2", "1,5", ".", "1.2.3", "NaN"],
        ),
    ],
)
def test_parse_text_accepts_only_supported_formats(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", " ", None])
    assert_maps(spark, lambda text: parse_text(text, data_type), expected)


def test_parse_text_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        parse_text(F.col("text"), DoubleType())


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(3)
    pairs = [(Decimal("20101.00"), 20001), (Decimal("-2.01"), 2), (Decimal(10**25), 3)]
    pairs += [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 16)) for _ in range(300)
    ]
    df = make_df(spark, "total decimal(38,2), n bigint", [*pairs, (Decimal(1), 0)])
    with localcontext(prec=60):
        expected = [
            ((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for total, n in pairs
        ]

    assert expected[0] == (Decimal("1.00"),)
    assert to_tuples(df.select(rounded_ratio(F.col("total"), F.col("n")))) == [
        *expected,
        (None,),
    ]


def test_age_counts_completed_months(spark):
    cases = [
        (date(2022, 3, 15), date(2024, 6, 30), "2 y 3 m"),
        (date(2023, 1, 31), date(2023, 2, 28), "0 y 0 m"),
        (date(2023, 1, 31), date(2023, 3, 1), "0 y 1 m"),
        (date(2026, 10, 30), date(2026, 6, 30), "0 y -4 m"),
        (date(2027, 7, 1), date(2026, 6, 30), "-1 y 0 m"),
    ]
    df = make_df(spark, "born date, day date, age string", cases)
    assert (
        to_tuples(df.withColumn("age", age_label(F.col("born"), F.col("day")))) == cases
    )


def test_date_keys_and_day_counts(spark):
    df = make_df(spark, "a date, b date", [(date(2024, 2, 28), date(2024, 3, 1))])
    assert to_tuples(df.select(date_key("a"), inclusive_days("a", "b"))) == [
        (20240228, 3)
    ]


def test_city_is_second_address_field(spark):
    assert_maps(spark, city_of, {"A, B, C": "B", "A": "", "A,\tB ": "\tB", None: None})


def test_emails_and_phone_numbers_are_normalized(spark):
    assert_maps(spark, canonical_email, {" Éa@X.example ": "Éa@x.example", "  ": None})
    assert_maps(
        spark, canonical_phone, {"+999 (55) 01": "9995501", "000": None, None: None}
    )
