"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.functions.money import money_sum
from hayloft.model.sales import uncancelled_orders
from hayloft.scratch import materialize

RFM_METRICS = ("recency_days", "orders", "spend")
# K-means can converge to a poor local optimum, so keep the lowest-cost model across several seeds.
SEEDS = (1, 2, 3)


def segment_customers(
    headers: DataFrame, lines: DataFrame, run_date: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with purchases by k-means on log-transformed, standardised `RFM_METRICS`.

    Segments are numbered from 0 by ascending spend, so labels are comparable between runs.
    """
    customers = materialize(
        uncancelled_orders(headers, lines)
        .groupBy("customer_code")
        .agg(
            F.datediff(F.lit(run_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            money_sum("amount").alias("spend"),
        )
    )
    feature_cols = _standardised_log_features(customers)
    if not feature_cols:
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, [partial(fit, seed) for seed in SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_spend = [center[-1] for center in best_model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def _standardised_log_features(customers: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed RFM metric, skipping constant metrics."""
    logs = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_METRICS
    ]
    stats = customers.agg(
        *[
            F.struct(F.avg(log), F.stddev_pop(log), F.min(log) < F.max(log))
            for log in logs
        ]
    ).first()
    return [
        (log - mean) / stddev
        for log, (mean, stddev, has_variance) in zip(logs, stats)
        if has_variance
    ]
