"""Key lookups in append-only tables, at a cost that scales with the batch size."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.operators.incremental import MAX_BROADCAST_KEYS, prefilter_by_batch_keys

# Keys that differ only in this many trailing characters are grouped into the same range.
KEY_SUFFIX_LENGTH = 3
MAX_RANGES = 16


def prefilter_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Apply `prefilter_by_batch_keys` with an extra range predicate that enables file skipping.

    The predicate covers the batch's keys with a few ranges. It helps when files hold disjoint key
    ranges, as in a sorted table or one written in successive batches of increasing keys.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return stored_df
    key_prefix = F.left(key, F.length(key) - KEY_SUFFIX_LENGTH)
    key_ranges = (
        batch_df.groupBy(key_prefix)
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .withColumn("range", F.ntile(MAX_RANGES).over(Window.orderBy("first")))
        .groupBy("range")
        .agg(F.min("first"), F.max("last"))
        .collect()
    )
    range_filters = [
        F.col(key).between(min_key, max_key) for _, min_key, max_key in key_ranges
    ]
    return prefilter_by_batch_keys(
        stored_df.filter(reduce(or_, range_filters, F.lit(False))),
        batch_df,
        key,
        batch_size,
    )
