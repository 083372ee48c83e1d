"""Joins and aggregations for skewed keys.

Adaptive query execution (AQE) splits a hot key in a join when both sides come directly from a
shuffle, which covers lookups against stored tables. It cannot split a window or a join against
an aggregate on the same key. This module handles those two cases, plus lookups for the largest
tables, where a partition just below the skew threshold takes several times its size to sort.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorting this many rows takes about 100 MB, which is safe for a single task.
FEW_ROWS = 500_000
# A million keys and their codes produce a broadcast table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
HOT_SHARE = 0.01


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions, which is also a suitable number of salt buckets."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    values: Mapping[str, Column],
    spread_by: str,
) -> DataFrame:
    """Add each `agg_func(value) over (partition by keys)` without shuffling a group to one task.

    `agg_func` is `F.sum`, `F.min` or `F.max`. Each group is salted by a hash of `spread_by`,
    which should vary per row. Only the partial aggregates are combined in a single task, and
    the totals are joined back on key and salt. Rows with a null key are dropped.
    """
    group_window = Window.partitionBy(*keys)
    salted = _with_salt(rows, spread_by)
    totals = (
        salted.groupBy(*keys, "_salt")
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .withColumns(
            {name: agg_func(F.col(name)).over(group_window) for name in values}
        )
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str, spread_by: str
) -> DataFrame:
    """Add the number of rows in each row's group; see `with_group_totals`."""
    return with_group_totals(rows, keys, F.sum, {name: F.lit(1)}, spread_by)


def salted_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Anti-join by looking up each key once per salt, then semi-joining on the unmatched keys."""
    salted = _with_salt(rows, spread_by)
    unmatched_keys = (
        salted.select(*keys, "_salt").distinct().join(existing, list(keys), "left_anti")
    )
    return salted.join(unmatched_keys, [*keys, "_salt"], "left_semi").drop("_salt")


def sparse_lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join on a key that is mostly null. Rows with a null key bypass the shuffle."""
    joined = rows.filter(F.col(key).isNotNull()).join(dimension, key, "left")
    return joined.unionByName(
        rows.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def optional_lookup(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a nullable key, scanning `rows` once.

    Null keys would all hash to one partition, so those rows are partitioned by `spread_by`
    instead and remain unmatched. `spread_by` must have the same type as the key.
    """
    join_condition = (F.coalesce(key, spread_by) == F.col("_key")) & F.col(
        key
    ).isNotNull()
    return rows.join(
        dimension.withColumnRenamed(key, "_key"), join_condition, "left"
    ).drop("_key")


def balanced_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a narrow dimension, avoiding skew from hot or null keys.

    The dimension is counted, and broadcast if it is small. Otherwise, keys that account for over
    `HOT_SHARE` of the rows are salted by `spread_by`, and their dimension rows are replicated per
    salt. If `rows` is expensive to compute, pass the source table of its keys as `origin` to
    profile that table instead. The result always matches that of a plain join.
    """
    keys = (rows if origin is None else origin).select(key)
    if keys.count() <= FEW_ROWS:
        return rows.join(dimension, key, how)
    if dimension.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(dimension), key, how)
    # At most 1 / HOT_SHARE keys.
    hot_keys = [
        value
        for value in keys.freqItems([key], HOT_SHARE).first()[0]
        if value is not None
    ]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    salt = F.when(is_hot, F.col("_salt")).otherwise(0)
    salted = _with_salt(rows, spread_by).withColumn("_salt", salt)
    max_salt = (
        F.when(is_hot, get_shuffle_partitions(rows) - 1).otherwise(0).cast("long")
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
