"""Skew-safe ranking for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.operators.skew import get_shuffle_partitions


def rank_by_counts(
    df: DataFrame,
    group_col: str,
    count_cols: Sequence[str],
    row_key: str,
    output_col: str,
) -> DataFrame:
    """Assign consecutive 1-based ranks within each group, ordered by `count_cols` descending.

    Counts have low cardinality, so rows are numbered within buckets of equal counts, salted by
    `row_key`, and only the bucket sizes are shuffled to a single task. Ties are broken in an
    arbitrary order that is deterministic across retries.
    """
    bucket_cols = [group_col, *count_cols, "_salt"]
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(row_key), F.lit(get_shuffle_partitions(df)))
    )
    group_window = Window.partitionBy(group_col).orderBy(
        *map(F.desc, count_cols), "_salt"
    )
    offsets = (
        salted.groupBy(*bucket_cols)
        .agg(F.count("*").alias("_size"))
        .select(
            *bucket_cols,
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_offset")
        )
    )
    bucket_rank = F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(row_key))
    ranked = salted.join(offsets, bucket_cols).withColumn(
        output_col, F.col("_offset") + bucket_rank
    )
    return ranked.drop("_salt", "_offset")
