"""Monthly demand forecasts per category from shop-wide trend, category share and seasonality."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.functions.dates import month_label
from hayloft.model.sales import product_sales
from hayloft.scratch import materialize

# Weight, in units sold, of the shop-wide prior on a category's seasonal shares. The category's
# own seasonality dominates once its sales exceed this number.
SEASON_PRIOR_UNITS = 2000
# Annual exponential decay applied to past demand when estimating a category's share.
YEAR_DECAY = 0.8
# Fraction of the annual trend increment applied to the forecast.
TREND_DAMPING = 0.5


def forecast_demand(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: date,
    months: int = 6,
) -> DataFrame:
    """Forecast units for up to 12 `months` from the month of `start`, using only earlier months.

    Returns one row per month for each category with prior sales, with `forecast_units`,
    `actual_units` where known, and `baseline_units`, the mean of the trailing 12 months.
    The forecast is useful once categories sell dozens of order lines a month; below that, noise
    outweighs seasonality.
    """
    if not 1 <= months <= 12:
        raise ValueError("The forecast reaches from 1 to 12 months ahead.")
    month_offset = (
        (F.year("order_date") - start.year) * 12 + F.month("order_date") - start.month
    )
    monthly_units = materialize(
        product_sales(headers, lines, month_offset.alias("offset"))
        .join(products, "product_code")
        .groupBy("category_code", "offset")
        .agg(F.sum("units_sold").alias("units"))
    )
    history = monthly_units.filter(F.col("offset") < 0).withColumn(
        "demand", F.greatest("units", F.lit(0))
    )
    # Collects only one row per month of history.
    shop_model = _ShopModel.fit(dict(history.groupBy("offset").sum("demand").collect()))

    def sum_demand(condition: Column) -> Column:
        in_full_years = F.col("offset") >= -12 * shop_model.full_years
        return F.sum(F.when(in_full_years & condition, F.col("demand")).otherwise(0))

    years_ago = F.floor((-1 - F.col("offset")) / 12)
    category_stats = history.groupBy("category_code").agg(
        F.sum(F.when(years_ago == 0, F.col("units")).otherwise(0)).alias("last_year"),
        F.sum(
            F.col("demand") * F.pow(YEAR_DECAY, years_ago).cast("decimal(9,8)")
        ).alias("level"),
        sum_demand(F.lit(True)).alias("overall"),
        F.array(*[sum_demand(F.pmod("offset", 12) == n) for n in range(months)]).alias(
            "season"
        ),
    )
    prior = F.lit(shop_model.month_shares)[F.col("offset")] * SEASON_PRIOR_UNITS
    month_share = (F.col("in_month") + prior) / (F.col("overall") + SEASON_PRIOR_UNITS)
    return (
        category_stats.select("*", F.posexplode("season").alias("offset", "in_month"))
        .join(monthly_units, ["category_code", "offset"], "left")
        .select(
            "category_code",
            month_label(F.add_months(F.lit(start), F.col("offset"))).alias("month"),
            F.zeroifnull("units").alias("actual_units"),
            (F.col("last_year") / 12).alias("baseline_units"),
            (F.col("level") * shop_model.units_per_level * month_share).alias(
                "forecast_units"
            ),
        )
    )


@dataclass(frozen=True)
class _ShopModel:
    """Trend and seasonality across all categories.

    `units_per_level` converts a decayed sum of past demand into forecast units for the next year.
    """

    full_years: int
    month_shares: list[float]
    units_per_level: float

    @classmethod
    def fit(cls, demand_by_offset: dict[int, int]) -> "_ShopModel":
        offsets = np.arange(min(demand_by_offset, default=-1), 0)
        monthly = np.array(
            [demand_by_offset.get(offset, 0) for offset in offsets], dtype=float
        )
        # Fit on full years only, since a partial year would overweight the months it covers.
        years = monthly[len(monthly) % 12 :].reshape(-1, 12)
        shares = years.sum(axis=0) / years.sum() if years.any() else np.full(12, 1 / 12)
        annual_forecast = 12 * monthly[-12:].mean()
        if len(years) > 1:
            trend = np.polynomial.Polynomial.fit(
                range(len(years)), years.sum(axis=1), deg=1
            )
            annual_forecast = max(0.0, trend(len(years) - 1 + TREND_DAMPING))
        level = monthly @ YEAR_DECAY ** ((-1 - offsets) // 12)
        return cls(
            len(years),
            shares.tolist(),
            float(annual_forecast / level) if level else 0.0,
        )
