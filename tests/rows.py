"""Builders for small test inputs. All names and addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hayloft.model.operational import TABLES
from hayloft.sources.dataset import SCHEMAS
from tests.comparison import to_tuples

DAY = date(2024, 3, 1)

# One default row per table, in column order. Foreign keys reference the parents' default rows.
DEFAULT_ROWS = {
    "breed": ("B1", "Fell", "mini", None, None),
    "goat": ("G1", "B1", "Nettle", date(2022, 1, 1), "female", None, "healthy", True),
    "product_category": ("K1", "Fodder", None),
    "product": ("P1", "K1", "Clover", None, Decimal(5), "kg"),
    "shop_customer": ("C1", "c1@x.example", "Ina", "Moss", None, "Lane 1, Oakby", DAY),
    "order_header": ("O1", "C1", DAY, "delivered", "card", Decimal(10), DAY),
    "order_line": ("L1", "O1", None, "P1", 1, Decimal(10), DAY),
    "rental": ("R1", "C1", "G1", DAY, DAY, "birthday", Decimal(5), "booked", DAY),
}


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_shop_tables(
    spark: SparkSession, **overrides: list[dict]
) -> dict[str, DataFrame]:
    """Build the eight shop tables, each with one default row or the rows given in `overrides`.

    Each row is a dict of values that override the defaults. Codes are numbered from 1.
    """
    tables = {}
    for spec in TABLES:
        defaults = dict(zip(SCHEMAS[spec.name].names, DEFAULT_ROWS[spec.name]))
        rows = [
            {
                **defaults,
                spec.key: f"{defaults[spec.key][0]}{row_number}",
                **row_overrides,
            }
            for row_number, row_overrides in enumerate(
                overrides.get(spec.name, [{}]), start=1
            )
        ]
        tables[spec.name] = make_df(spark, SCHEMAS[spec.name], rows)
    return tables


def make_goat_line(goat_code: str = "G1", **overrides) -> dict:
    """Return the overrides for an order line that sells a goat."""
    return {"goat_code": goat_code, "product_code": None, **overrides}


def make_delivery(
    spark: SparkSession, day: date = DAY, **feeds: list[str]
) -> DataFrame:
    """Build the raw CSV records of a delivery: one file per feed, each with a header row."""
    lines = [
        (day, feed, f"{feed}.csv", line_no, raw_text)
        for feed, records in feeds.items()
        for line_no, raw_text in enumerate(["header", *records], start=1)
    ]
    indexed = enumerate(lines, start=day.toordinal() * 1000)
    return make_df(
        spark,
        SCHEMAS["csv_record"],
        [(record_id, *line) for record_id, line in indexed],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = to_tuples(df.select(*columns) if columns else df)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
