"""Approximate aggregates from fixed-size sketches, for when a full shuffle is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.functions.money import MONEY
from hayloft.model.sales import is_not_cancelled, uncancelled_orders
from hayloft.operators.frames import union_by_name
from hayloft.scratch import materialize

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a product's count is below 0.03% of all lines.
TRACKED_PRODUCTS = 10_000
# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 64


def active_customers(headers: DataFrame, rentals: DataFrame) -> DataFrame:
    """Estimate distinct customers with an order or rental per month, per year and overall.

    Sketches are built once for each month, then merged for the yearly and overall estimates.
    """
    transactions = union_by_name(
        df.filter(is_not_cancelled()).select(
            "customer_code", F.col(date_col).alias("day")
        )
        for df, date_col in ((headers, "order_date"), (rentals, "rental_date"))
    )
    return (
        transactions.groupBy(
            F.year("day").alias("year"), F.month("day").alias("month_num")
        )
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64("customer_code"), DISTINCT_PRECISION).alias(
                "sketch"
            ),
        )
        .rollup("year", "month_num")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
    )


def order_value_quantiles(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per year and payment method.

    Each estimate is an actual order value. The sketch stores doubles, which lose cent precision
    for very large amounts, so a second pass over the orders recovers each estimate's exact value.
    """
    keys = ["year", "payment_method"]
    amount_double = F.col("amount").cast("double")
    orders = uncancelled_orders(headers, lines).withColumn("year", F.year("order_date"))
    orders = materialize(orders.select(*keys, "amount"))
    percentiles = F.percentile_approx(
        amount_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(orders.groupBy(*keys).agg(percentiles.alias("estimates")))
    exact_amounts = [
        F.max(F.when(amount_double == F.col("estimates")[index], F.col("amount")))
        .cast(MONEY)
        .alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        orders.join(estimates, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("orders"), *exact_amounts)
    )


def frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products on at least `min_share` of all product lines, with estimated line counts.

    There are no false negatives: the cutoff is lowered by more than the sketch's error bound, so
    products up to 0.1 percentage points below `min_share` may also be returned.
    """
    cutoff = min_share - 0.0005
    if cutoff < 0.0005:
        raise ValueError(
            "The sketch cannot tell apart shares below 0.1%; count exactly instead."
        )
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    sketch = F.call_function(
        "approx_top_k_accumulate", "product_code", F.lit(TRACKED_PRODUCTS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(TRACKED_PRODUCTS)
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(TRACKED_PRODUCTS))
    return (
        lines.filter(F.col("product_code").isNotNull())
        .groupBy(merge_group)
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # On empty input, a global sketch merge fails, whereas a grouped one returns no rows.
        .groupBy(F.col("lines") > 0)
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(F.inline(top_k).alias("product_code", "estimated_lines"), "total_lines")
        .filter(F.col("estimated_lines") >= cutoff * F.col("total_lines"))
    )
