"""Exact co-occurrence counts for frequent item pairs in market baskets.

Enumerating every pair in every basket would let one wholesale order of a million items
overwhelm the job. Two exact filters prevent that:

- An item in fewer than `min_support` baskets cannot be in a frequent pair.
- A frequent pair must share a basket that is not among either item's `min_support - 1`
  largest (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Those large baskets are
  therefore deferred: they generate no candidate pairs and are only checked afterwards for
  candidates from smaller baskets.

A basket is collected into a single task only after a count confirms that it is small.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import filter_new_keys
from hayloft.operators.skew import with_group_size
from hayloft.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per pair (`item_a` < `item_b`) that shares at least `min_support` baskets.

    `together` counts the shared baskets, `baskets_a` and `baskets_b` count each item's baskets,
    and `lift` is the ratio of observed co-occurrence to that expected under independence. A
    basket with more than `block_size` items is treated as large; this only affects performance.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").distinct()
    )
    supports = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    large_sizes = (
        basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    supports, large_sizes = run_concurrently(
        df.sparkSession,
        [partial(materialize, counts) for counts in (supports, large_sizes)],
    )

    small_baskets = filter_new_keys(basket_items, large_sizes, ["basket"]).join(
        supports, "item", "left_semi"
    )
    if large_sizes.isEmpty():
        pairs = _count_pairs(_small_basket_pairs(small_baskets))
    else:
        large_baskets = materialize(
            basket_items.join(large_sizes, "basket").join(supports, "item", "left_semi")
        )
        pairs = _count_with_large_baskets(
            _small_basket_pairs(small_baskets), large_baskets, min_support, block_size
        )

    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.filter(F.col("together") >= min_support)
        .join(supports.toDF("item_a", "baskets_a"), "item_a")
        .join(supports.toDF("item_b", "baskets_b"), "item_b")
        .select(*PAIR_COLUMNS, "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift", F.col("together").cast("double") * basket_count / support_product
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("together"))


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("position", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
    )


def _count_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
    block_size: int,
) -> DataFrame:
    size_window = Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    deferred_df = large_baskets.withColumn(
        "place", F.row_number().over(size_window)
    ).filter(F.col("place") < min_support)
    prefix_df = materialize(
        filter_new_keys(large_baskets, deferred_df, ["basket", "item"])
    )
    candidates = _count_pairs(
        union_by_name([small_basket_pairs, _large_basket_pairs(prefix_df, block_size)])
    )
    return _add_deferred_counts(materialize(candidates), deferred_df, large_baskets)


def _large_basket_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs with a blockwise self-join of each basket to avoid skewed join keys."""
    num_blocks = F.ceil(F.col("size") / block_size)
    blocked_df = with_group_size(
        basket_items, ["basket"], "size", spread_by="item"
    ).select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    left = blocked_df.toDF("basket", "item_a", "block_a", "block_b")
    right = blocked_df.toDF("basket", "item_b", "block_b", "block_a")
    joined_df = left.join(right, ["basket", "block_a", "block_b"])
    return joined_df.filter(F.col("item_a") < F.col("item_b")).select(*PAIR_COLUMNS)


def _add_deferred_counts(
    candidates: DataFrame, deferred_df: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared baskets that were deferred for either item."""
    matches = union_by_name(
        candidates.join(
            deferred_df.select("basket", F.col("item").alias(item_col)), item_col
        )
        .join(
            large_baskets.select("basket", F.col("item").alias(other_col)),
            ["basket", other_col],
            "left_semi",
        )
        .select(*PAIR_COLUMNS, "basket")
        for item_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    )
    increments = matches.distinct().select(*PAIR_COLUMNS, F.lit(1).alias("together"))
    return (
        union_by_name([candidates, increments])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
