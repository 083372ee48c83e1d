"""Deterministic, size-capped stratified sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import broadcast_if_small


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows per non-null `label_col` value, using a hash of `doc_id`.

    A hash threshold derived from the class size prefilters each class to about twice `limit` rows,
    so only those are shuffled and ranked, however large the class. Classes within the limit are
    returned in full.
    """
    class_sizes = (
        df.dropna(subset=[label_col])
        .groupBy(label_col)
        .agg(F.count("*").alias("class_size"))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(uniform_hash, *df.columns)
    )
    return (
        df.join(broadcast_if_small(class_sizes, class_sizes.count()), label_col)
        .filter(uniform_hash * F.col("class_size") < 2 * limit + 64)
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )
