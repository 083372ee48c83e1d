"""Product recommendations based on communities of customers with similar purchases.

Communities are detected by label propagation on the bipartite customer-product graph (Raghavan,
Albert and Kumara, 2007), which needs no preset number of communities. Products are recommended
by popularity within the customer's community, falling back to global popularity. Every step is
a join or an aggregation over the purchases, which avoids pairwise product comparisons and
scoring customers against the whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.model.sales import uncancelled_product_lines
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import filter_new_keys
from hayloft.operators.ranking import rank_by_counts
from hayloft.scratch import Workspace, materialize

CUSTOMER = "customer_code"
PRODUCT = "product_code"
PROPAGATION_STEPS = 3
FULL_WEIGHT = 1_000_000
# Sentinel for the community of all customers; detected communities have non-negative labels.
GLOBAL_COMMUNITY_ID = -1
RANKS_PER_BLOCK = 1000


def recommend_products(
    headers: DataFrame, lines: DataFrame, cutoff_date: date, top_k: int = 10
) -> DataFrame:
    """Recommend unpurchased products to each customer with purchases before `cutoff_date`.

    Returns one row per customer and rank (`place`). A customer gets fewer than `top_k` rows only
    if no more products remain.
    """
    purchases = materialize(
        uncancelled_product_lines(
            headers.filter(F.col("order_date") < cutoff_date), lines
        )
        .groupBy(CUSTOMER, PRODUCT)
        .agg(F.count("*").alias("times"))
    )
    products = materialize(purchases.groupBy(PRODUCT).agg(*_activity_aggregates()))
    members = _detect_communities(purchases, products)
    popularity = _community_product_popularity(purchases, members, products)

    # Fall back to the global ranking only where a community may have too few unpurchased products.
    product_counts = materialize(popularity.groupBy("community").count())
    fallback_members = members.join(product_counts, "community").filter(
        F.col("count") < F.col("partners") + top_k
    )
    memberships = union_by_name(
        [members, fallback_members.withColumn("community", F.lit(GLOBAL_COMMUNITY_ID))]
    )
    rankings = rank_by_counts(
        popularity, "community", ["buyers", "partners"], PRODUCT, "rank"
    )

    is_fallback = F.col("community") == GLOBAL_COMMUNITY_ID
    preference = F.col("rank") + F.when(is_fallback, F.col("depth")).otherwise(0)
    preference_window = Window.partitionBy(CUSTOMER).orderBy("preference")
    return (
        filter_new_keys(
            _generate_candidates(memberships, rankings, top_k),
            purchases,
            [CUSTOMER, PRODUCT],
        )
        .groupBy(CUSTOMER, PRODUCT)
        .agg(F.min(preference).alias("preference"))
        .select(
            CUSTOMER, F.row_number().over(preference_window).alias("place"), PRODUCT
        )
        .filter(F.col("place") <= top_k)
    )


def _activity_aggregates() -> list[Column]:
    """Return aggregates for a node's degree (`partners`) and total purchase count (`times`)."""
    return [F.count("*").alias("partners"), F.sum("times").alias("times")]


def _detect_communities(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Seed one community per product, then alternately update customer and product labels."""
    product_labels = products.withColumn(
        "community", F.shiftrightunsigned(F.xxhash64(PRODUCT), 1)
    )
    with Workspace(purchases.sparkSession) as workspace:
        for _ in range(PROPAGATION_STEPS):
            members = workspace.keep(
                _propagate_labels(purchases, CUSTOMER, product_labels, PRODUCT)
            )
            old_labels, product_labels = product_labels, workspace.keep(
                _propagate_labels(purchases, PRODUCT, members, CUSTOMER)
            )
            workspace.release(old_labels, members)
        return materialize(
            _propagate_labels(purchases, CUSTOMER, product_labels, PRODUCT)
        )


def _propagate_labels(
    purchases: DataFrame, key: str, neighbours: DataFrame, neighbour_key: str
) -> DataFrame:
    """Assign each `key` the community with the highest weighted vote among its neighbours.

    Best sellers and high-volume accounts say little about preferences, so they are downweighted.
    Integer weights make sums order-independent, so ties break deterministically across retries.
    """
    weight = F.ceil(FULL_WEIGHT / F.sqrt("times")).alias("weight")
    return (
        purchases.join(
            neighbours.select(neighbour_key, "community", weight), neighbour_key
        )
        .groupBy(key, "community")
        .agg(
            F.sum(F.col("times") * F.col("weight")).alias("votes"),
            *_activity_aggregates(),
        )
        .groupBy(key)
        .agg(
            F.max(F.struct("votes", "community"))["community"].alias("community"),
            F.sum("partners").alias("partners"),
            F.sum("times").alias("times"),
        )
    )


def _community_product_popularity(
    purchases: DataFrame, members: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each product's customers per community (`buyers`) and globally (`partners`)."""
    community_counts = (
        purchases.join(members, CUSTOMER)
        .groupBy("community", PRODUCT)
        .agg(F.count("*").alias("buyers"))
        .join(products, PRODUCT)
    )
    global_counts = products.withColumns(
        {"community": F.lit(GLOBAL_COMMUNITY_ID), "buyers": F.col("partners")}
    )
    return materialize(union_by_name([community_counts, global_counts]).drop("times"))


def _generate_candidates(
    memberships: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Select candidate products from the top of each of a customer's community rankings.

    For a customer with n purchased products, the best `top_k` unpurchased ones lie in the first
    n + `top_k` ranks. Ranks are exploded in blocks and repartitioned to avoid skew from very
    large customers.
    """
    depth = F.col("partners") + top_k
    block_starts = F.sequence(F.lit(1), depth, F.lit(RANKS_PER_BLOCK))
    ranks = F.sequence("first", F.least(F.col("first") + (RANKS_PER_BLOCK - 1), depth))
    return (
        memberships.withColumn("first", F.explode(block_starts))
        .repartition(CUSTOMER, "first")
        .select(
            CUSTOMER, "community", depth.alias("depth"), F.explode(ranks).alias("rank")
        )
        .join(rankings, ["community", "rank"])
    )
