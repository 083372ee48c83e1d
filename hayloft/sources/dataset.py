"""Read a shop dataset: a folder containing one `<table>.parquet` per table.

In addition to the eight operational tables, it may contain:

- `goat_snapshot`: historical full snapshots of `goat`, each with a `taken_at` timestamp;
- `csv_record`: delivered CSV files, one row per record;
- `stg_order_header` and `stg_order_line`: individual messages, already split into string fields.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hayloft.model import operational
from hayloft.operators.incremental import last_per_key
from hayloft.specs import TableSpec


def _build_export_schema(spec: TableSpec) -> StructType:
    stored_fields = [field for field in spec.fields if not field.generated]
    return StructType([StructField(field.name, field.type) for field in stored_fields])


def _messages(spec: TableSpec) -> StructType:
    envelope = [
        StructField("row_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
    ]
    return StructType(
        envelope + [StructField(name, StringType()) for name in spec.feed_columns]
    )


SCHEMAS = {
    **{spec.name: _build_export_schema(spec) for spec in operational.TABLES},
    "goat_snapshot": _build_export_schema(operational.GOAT).add(
        "taken_at", TimestampNTZType()
    ),
    "csv_record": StructType()
    .add("record_id", LongType())
    .add("delivered_on", DateType())
    .add("feed", StringType())
    .add("file_name", StringType())
    .add("line_no", IntegerType())
    .add("raw_text", StringType()),
    "stg_order_header": _messages(operational.ORDER_HEADER),
    "stg_order_line": _messages(operational.ORDER_LINE),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_streams(spark: SparkSession, inbox: str, *names: str) -> list[DataFrame]:
    """Return a streaming DataFrame for each named `<table>.parquet` folder in an inbox."""
    return [
        spark.readStream.schema(SCHEMAS[name]).parquet(f"{inbox}/{name}.parquet")
        for name in names
    ]


class Dataset(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Tables are opened lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class DatasetAsOf(Dataset):
    """A point-in-time view of the dataset at the end of a given day, for replaying past runs.

    Orders, lines and rentals are limited to those loaded by that day, and each goat comes from
    its latest snapshot as of that day. The other tables have no history and are not filtered.
    """

    def __init__(self, spark: SparkSession, data_dir: str, day: date):
        super().__init__(spark, data_dir)
        self.day = day

    def __getitem__(self, name: str) -> DataFrame:
        if name == "goat":
            return last_per_key(
                self["goat_snapshot"], ["goat_code"], ["taken_at"]
            ).drop("taken_at")
        df = super().__getitem__(name)
        if name == "goat_snapshot":
            return df.filter(F.col("taken_at").cast("date") <= self.day)
        if "loaded_on" in SCHEMAS[name].names:
            return df.filter(F.col("loaded_on") <= self.day)
        return df
