"""Insert-if-absent, update and surrogate keys for tables that only support append or overwrite."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

# Two million 64-bit hashes make a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    This uses an aggregate, so partial aggregation reduces a hot key to one row per task before
    the shuffle.
    """
    return _aggregate_per_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row according to `order_by`."""
    return _aggregate_per_key(df, keys, order_by, F.max_by)


def _aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, reading only its key columns."""
    return df.join(existing_df.select(*keys), list(keys), "left_anti")


def date_in(column: str, dates: Collection[date | None]) -> Column:
    """Build a predicate for membership in `dates`, which may include null. Supports pushdown."""
    # One parsed expression is much faster to build than thousands of literals.
    date_literals = ", ".join(f"date '{day}'" for day in dates if day)
    is_listed = (
        F.expr(f"{column} in ({date_literals})") if date_literals else F.lit(False)
    )
    is_null = F.col(column).isNull()
    return is_listed | is_null if None in dates else is_listed & ~is_null


def filter_new_keys_by_day(
    df: DataFrame, existing_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Like `filter_new_keys` for a unique key, but shuffle only the days that differ.

    Both sides hold each row's arrival date in `date_col`. A day with the same key count and
    checksum on both sides is complete, and finding those days scans only two columns. Unlike a
    high-water mark, this is stateless and still picks up old rows that could not be loaded
    earlier. Days with no existing rows pass through without a shuffle.
    """

    def build_fingerprints(side_df: DataFrame, sign: int) -> DataFrame:
        return side_df.select(
            date_col, F.lit(sign).alias("count"), F.xxhash64(key).alias("checksum")
        )

    differences = (
        build_fingerprints(df, 1)
        .unionByName(build_fingerprints(existing_df, -1))
        .groupBy(date_col)
        .agg(
            ((F.sum("count") != 0) | (F.bit_xor("checksum") != 0)).alias("differs"),
            (F.min("count") < 0).alias("begun"),
        )
    )
    # Safe to collect: at most one row per calendar day.
    changed_days = differences.filter("differs").collect()
    is_partial_day = date_in(
        date_col, [row[date_col] for row in changed_days if row["begun"]]
    )
    is_new_day = date_in(
        date_col, [row[date_col] for row in changed_days if not row["begun"]]
    )
    late_df = filter_new_keys(
        df.filter(is_partial_day), existing_df.filter(is_partial_day), [key]
    )
    return late_df.unionByName(df.filter(is_new_day))


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Drop existing rows that cannot match the batch, if it is small enough to broadcast.

    An anti or outer join cannot broadcast its left side, so even a tiny batch would shuffle a
    huge table. If `batch_size`, an upper bound on the batch's row count, is at most
    `MAX_BROADCAST_KEYS`, the batch's key hashes are broadcast and the table is only scanned.
    Otherwise it is returned unfiltered. The downstream join gives the same result either way.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return existing_df
    hashes = F.broadcast(batch_df.select(F.xxhash64(key).alias("_hash")))
    return existing_df.join(hashes, F.xxhash64(key) == F.col("_hash"), "left_semi")


def insert_if_absent(
    existing_df: DataFrame, batch_df: DataFrame, key: str, order_by: SortOrder
) -> DataFrame:
    """Return the rows to append for an idempotent insert: the first row for each new key."""
    return filter_new_keys(first_per_key(batch_df, [key], order_by), existing_df, [key])


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    when: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return all target rows, applying `assignments` where a source row matches and `when` holds.

    `source_df` must have at most one row per key. Expressions reference target columns
    unqualified and source columns as `source.<column>`.
    """
    source_values = F.struct(
        *[name for name in source_df.columns if name != key]
    ).alias("source")
    should_update = F.col("source").isNotNull() & when
    updated_cols = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    joined_df = target_df.join(source_df.select(key, source_values), key, "left")
    return joined_df.withColumns(updated_cols).select(*target_df.columns)


def assign_keys(df: DataFrame, key: str, after: int) -> DataFrame:
    """Fill missing `key` values with unique 64-bit surrogate keys above `after`, without a shuffle.

    Each task numbers its rows within its own range, so keys have gaps; there are enough ranges
    for about a billion written files per table. Make this the last step before a write and
    read keys only from the written table. A retried task reuses its range and only one attempt
    commits, so losing an executor can neither duplicate a key nor change one that was already
    read.
    """
    new_key = F.monotonically_increasing_id() + (after + 1)
    return df.withColumn(
        key, F.coalesce(key, new_key) if key in df.columns else new_key
    )
