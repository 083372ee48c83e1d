"""Replay archived tables through a streaming job, for backfills or to test a change."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.scratch import create_scratch_folder
from hayloft.streaming.job import StreamJob


def replay(
    job: StreamJob, source_dfs: Sequence[DataFrame], order: str, num_batches: int = 3
) -> DataFrame:
    """Feed each source to a new job as a file stream batched by `order`, and return the result.

    Rows are written unchanged, in roughly equal batches of any number of files. The job stops
    after each batch and resumes from its checkpoint, as it does in scheduled runs.
    """
    spark = job.spark
    landing_dir = create_scratch_folder(spark, "inbox")

    def stage_batch(index: int, batch_filter: Column) -> DataFrame:
        df = source_dfs[index]
        path = f"{landing_dir}/{index}"
        df.filter(batch_filter).write.mode("append").parquet(path)
        return spark.readStream.schema(df.schema).parquet(path)

    filters_per_source = run_concurrently(
        spark,
        [partial(_build_range_filters, df, order, num_batches) for df in source_dfs],
    )
    for batch_filters in zip(*filters_per_source):
        streams = run_concurrently(
            spark,
            [
                partial(stage_batch, *indexed_filter)
                for indexed_filter in enumerate(batch_filters)
            ],
        )
        job.start(*streams).awaitTermination()
    return job.result()


def _build_range_filters(rows: DataFrame, order: str, count: int) -> list[Column]:
    """Build filters that split `rows` into consecutive ranges of `order`, which must be non-null."""
    percentiles = [index / count for index in range(1, count + 1)]
    # Collect the bounds as strings to avoid time zone conversion of timestamps.
    quantiles = F.percentile_approx(order, percentiles).cast("array<string>")
    upper_bounds = rows.agg(quantiles).first()[0] or [None] * count
    bound_filters = [
        F.col(order) <= F.lit(bound).cast(rows.schema[order].dataType)
        for bound in upper_bounds
    ]
    cumulative_filters = [F.lit(False), *bound_filters[:-1], F.lit(True)]
    return [~previous & current for previous, current in pairwise(cumulative_filters)]
