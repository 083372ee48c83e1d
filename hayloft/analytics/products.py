"""Product analytics: best sellers, market basket analysis and category hierarchy rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.functions.money import MONEY, money_or_zero
from hayloft.model.sales import is_not_cancelled, product_sales
from hayloft.operators.baskets import frequent_pairs
from hayloft.operators.hierarchy import ROOTED, subtree_totals, trace_to_roots
from hayloft.scratch import materialize


def top_products(
    headers: DataFrame, lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and year, breaking ties by lowest code.

    Spark applies the limit on `place` in every task before the shuffle, so skewed category
    sizes are not a problem.
    """
    window = Window.partitionBy("year", "category_code").orderBy(
        F.desc("revenue"), "product_code"
    )
    return (
        product_sales(headers, lines, F.year("order_date").alias("year"))
        .join(products, "product_code")
        .select(
            "year",
            "category_code",
            F.row_number().over(window).alias("place"),
            "product_code",
            "product_name",
            "units_sold",
            F.col("revenue").cast(MONEY),
        )
        .filter(F.col("place") <= top_n)
    )


def frequent_product_pairs(
    headers: DataFrame, lines: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    # Deduplicate before the join. Doing it afterwards would send a huge order to a single task.
    purchases = (
        lines.select("order_code", "product_code")
        .dropna()
        .distinct()
        .join(headers.filter(is_not_cancelled()), "order_code", "left_semi")
    )
    pairs = frequent_pairs(purchases, "order_code", "product_code", min_orders)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's `state` and, if it is 'rooted', its root, depth and path of names."""
    is_rooted = F.col("state") == ROOTED
    hierarchy = trace_to_roots(
        categories, "category_code", "parent_category_code", "category_name"
    )
    return hierarchy.select(
        "category_code",
        "state",
        F.when(is_rooted, F.col("top")).alias("root_code"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
        "path",
    )


def subtree_revenue(
    headers: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's direct product revenue and its total including all descendants."""
    revenue = (
        product_sales(headers, lines)
        .join(products, "product_code")
        .groupBy("category_code")
        .agg(F.sum("revenue").alias("revenue"))
    )
    direct_revenue = materialize(
        categories.join(revenue, "category_code", "left").withColumn(
            "revenue", money_or_zero("revenue")
        )
    )
    totals = subtree_totals(
        direct_revenue, "category_code", "parent_category_code", "revenue"
    )
    return direct_revenue.join(totals, "category_code").select(
        "category_code",
        "category_name",
        F.col("size").alias("subtree_size"),
        F.col("revenue").alias("own_revenue"),
        F.col("total").alias("subtree_revenue"),
    )
