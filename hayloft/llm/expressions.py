"""Column expressions and DataFrame helpers shared by the corpus operators. All run in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Half a million narrow rows make a broadcast table of well under 100 MB.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark inlines a column's expression at every reference, so inside a lambda it would be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array's elements as `data_type`, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def sha256_of_list(values: Column, separator: str) -> Column:
    """Return the SHA-256 hex digest of an array's elements, cast to strings and joined."""
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    rows_array = F.from_json(F.lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_row(original_df: DataFrame, replaced: Sequence[str]) -> list[Column]:
    """Extract the columns of `original_df` from its `pack_row` struct, excluding `replaced`."""
    retained_columns = [
        name for name in original_df.columns if name.lower() not in replaced
    ]
    return [F.col("row")[name].alias(name) for name in retained_columns]


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if `size`, an upper bound on its row count, is small."""
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df
