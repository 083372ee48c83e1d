"""Reconciliation checks between the warehouse and the operational tables."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hayloft.functions.money import money_sum
from hayloft.model.dimensional import WEIGHT
from hayloft.operators.frames import union_by_name
from hayloft.reports.operational import REVENUE_STREAMS

# Maximum rounding error of a single bridge weight.
WEIGHT_ROUNDING_TOLERANCE = Decimal("0.5").scaleb(-WEIGHT.scale)


def reconcile_revenue(operational: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare operational and warehouse revenue, returning one row per month and `stream`.

    A non-zero `difference` is revenue that is missing from the fact tables (a date outside the
    calendar or a missing dimension row), or that remains in them after an order was cancelled.
    """
    revenue_by_layer = {
        "operational_revenue": operational,
        "warehouse_revenue": warehouse,
    }
    unpivoted = union_by_name(
        monthly_df.unpivot("month", list(REVENUE_STREAMS), "stream", name)
        for name, monthly_df in revenue_by_layer.items()
    )
    return (
        unpivoted.groupBy("month", "stream")
        .agg(*[money_sum(name).alias(name) for name in revenue_by_layer])
        .withColumn(
            "difference", F.col("operational_revenue") - F.col("warehouse_revenue")
        )
    )


def find_misweighted_orders(bridge: DataFrame) -> DataFrame:
    """Return orders whose bridge weights do not sum to 1 within the rounding tolerance.

    Each run weights only the rows it inserts, so a late-arriving line or a new goat version
    causes every amount allocated through the bridge to be counted again for that order.
    """
    return (
        bridge.groupBy("order_code")
        .agg(
            F.count("*").alias("bridge_rows"),
            F.sum("weight_factor")
            .cast(DecimalType(38, WEIGHT.scale))
            .alias("weight_total"),
        )
        .filter(
            F.abs(F.col("weight_total") - 1)
            > F.col("bridge_rows") * WEIGHT_ROUNDING_TOLERANCE
        )
    )
