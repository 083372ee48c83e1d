"""Reports on the warehouse's fact and dimension tables.

Two reports combine both fact tables. Their published figures include join fan-out: each sale is
counted once per rental of the same goat or customer, and each rental once per sales line. This
remains the default to keep figures comparable; `corrected=True` counts each amount once. Both
modes aggregate each fact table separately and never join individual sales to rentals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.functions.money import MONEY, money_or_zero, money_sum, rounded_ratio
from hayloft.functions.text import full_name
from hayloft.model.sales import is_not_cancelled, line_amount
from hayloft.operators.frames import union_by_name
from hayloft.reports.operational import revenue_by_month


def sales_rollup(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up sales by year, quarter and line type, with subtotals and always a grand total."""
    rollup_columns = ["year", "quarter", "line_type"]
    detail = (
        _join_dim_date(fact_sales.filter(is_not_cancelled("order_status")), dim_date)
        .groupBy(*rollup_columns)
        .agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    measures = [
        F.zeroifnull(F.sum("transactions")).alias("transactions"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    ]
    # Spark's rollup returns no rows for empty input, so a placeholder guarantees a grand total.
    placeholder_row = fact_sales.sparkSession.range(1, numPartitions=1).select()
    return (
        union_by_name([detail, placeholder_row])
        .rollup(*rollup_columns)
        .agg(*measures, F.grouping("year").alias("is_grand_total"))
        .filter((F.col("transactions") > 0) | (F.col("is_grand_total") == 1))
        .drop("is_grand_total")
        .withColumn(
            "avg_transaction", rounded_ratio(F.col("revenue"), F.col("transactions"))
        )
        .orderBy(*map(F.asc_nulls_last, rollup_columns))
    )


def rental_seasonality(fact_rental: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate rentals by start month and event type."""
    return (
        _join_dim_date(
            fact_rental.filter(is_not_cancelled("rental_status")),
            dim_date,
            "start_date_key",
        )
        .groupBy("year", "month_name", "month_num", "event_type")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("rental_days").alias("total_days"),
            money_sum("rental_price").alias("revenue"),
        )
        .withColumn(
            "avg_price_per_booking", rounded_ratio(F.col("revenue"), F.col("bookings"))
        )
        .orderBy("year", "month_num", F.desc("revenue"), "event_type")
    )


def breed_performance(
    dim_breed: DataFrame,
    dim_goat: DataFrame,
    fact_sales: DataFrame,
    fact_rental: DataFrame,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Return sales and rental revenue for each breed that has goats. `goats_sold` counts orders.

    In addition to the fan-out, the default includes cancelled sales and only uses facts that
    reference a current goat version. `corrected` excludes cancelled sales and uses all versions.
    """
    breed_columns = ["breed_name", "size_category"]
    sales = fact_sales.filter(F.col("line_type") == "goat")
    if corrected:
        sales = sales.filter(is_not_cancelled("order_status"))
    else:
        dim_goat = dim_goat.filter("is_current")
    goats = dim_goat.join(dim_breed, "breed_key").select("goat_key", *breed_columns)

    sales_by_goat = sales.groupBy("goat_key").agg(
        F.count("*").alias("lines"), F.sum(line_amount()).alias("sold_for")
    )
    sales_value, rental_value = _build_revenue_columns(corrected)
    revenue = (
        goats.join(sales_by_goat, "goat_key", "left")
        .join(_aggregate_rentals(fact_rental, "goat_key"), "goat_key", "left")
        .groupBy(*breed_columns)
        .agg(
            money_sum(sales_value).alias("sales_revenue"),
            F.zeroifnull(F.sum("rentals")).alias("rental_bookings"),
            money_sum(rental_value).alias("rental_revenue"),
        )
    )
    # An order can contain several goats of one breed, so per-goat order counts are not additive.
    order_counts = (
        sales.join(goats, "goat_key")
        .groupBy(*breed_columns)
        .agg(F.count_distinct("order_code").alias("goats_sold"))
    )
    return (
        revenue.join(order_counts, breed_columns, "left")
        .select(
            *breed_columns,
            F.zeroifnull("goats_sold").alias("goats_sold"),
            "sales_revenue",
            "rental_bookings",
            "rental_revenue",
            (F.col("sales_revenue") + F.col("rental_revenue")).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), *breed_columns)
    )


def customer_lifetime_value(
    dim_customer: DataFrame,
    fact_sales: DataFrame,
    fact_rental: DataFrame,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Return each customer's city, cohort year, order and rental counts, and lifetime value."""
    # Pre-aggregate by order to spread hot customer keys across tasks and avoid a distinct count.
    sales_by_customer = (
        fact_sales.filter(is_not_cancelled("order_status"))
        .groupBy("customer_key", "order_code")
        .agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("sold_for"))
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("sold_for").alias("sold_for"),
        )
    )
    sales_value, rental_value = _build_revenue_columns(corrected)
    return (
        dim_customer.join(sales_by_customer, "customer_key", "left")
        .join(_aggregate_rentals(fact_rental, "customer_key"), "customer_key", "left")
        .select(
            "customer_code",
            full_name("first_name", "last_name").alias("customer_name"),
            "city",
            F.year("registration_date").alias("cohort_year"),
            F.zeroifnull("orders").alias("total_orders"),
            sales_value.alias("sales_ltv"),
            F.zeroifnull("rentals").alias("total_rentals"),
            rental_value.alias("rental_ltv"),
            (sales_value + rental_value).alias("lifetime_value"),
        )
        .orderBy(F.desc("lifetime_value"), "customer_code")
    )


def category_revenue_share(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """Return product revenue by quarter and category, with its percentage of the quarter's total.

    Categories are grouped by name and direct parent name, which is null for root categories.
    """
    quarter_columns = ["year", "quarter"]
    revenue = F.sum("revenue").cast(MONEY).alias("revenue")
    sales = fact_sales.filter(
        is_not_cancelled("order_status") & (F.col("line_type") == "product")
    )
    quarter_total = F.sum("revenue").over(Window.partitionBy(*quarter_columns))
    return (
        _join_dim_date(sales, dim_date)
        .groupBy(*quarter_columns, "product_key")
        .agg(F.sum(line_amount()).alias("revenue"))
        .join(dim_product, "product_key")
        .join(dim_category, "category_key")
        .groupBy(
            *quarter_columns,
            F.col("parent_category_name").alias("top_category"),
            F.col("category_name").alias("sub_category"),
        )
        .agg(revenue)
        .withColumn(
            "pct_of_quarter_revenue",
            rounded_ratio(F.col("revenue") * 100, quarter_total),
        )
        .orderBy(*quarter_columns, F.desc("revenue"), "top_category", "sub_category")
    )


def monthly_fact_revenue(
    fact_sales: DataFrame, fact_rental: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return monthly goat, product and rental revenue from the fact tables."""
    day = F.col("full_date").alias("day")
    is_goat = F.col("line_type") == "goat"
    sales = _join_dim_date(
        fact_sales.filter(is_not_cancelled("order_status")), dim_date
    )
    rentals = _join_dim_date(
        fact_rental.filter(is_not_cancelled("rental_status")),
        dim_date,
        "start_date_key",
    )
    return revenue_by_month(
        sales.select(
            day,
            F.when(is_goat, line_amount()).alias("goat_sales"),
            F.when(~is_goat, line_amount()).alias("product_sales"),
        ),
        rentals.select(day, F.col("rental_price").alias("rental_revenue")),
    )


def _join_dim_date(
    facts: DataFrame, dim_date: DataFrame, join_key: str = "date_key"
) -> DataFrame:
    """Join the date dimension, which Spark broadcasts if its size on disk is small enough."""
    return facts.join(dim_date.withColumnRenamed("date_key", join_key), join_key)


def _aggregate_rentals(fact_rental: DataFrame, key: str) -> DataFrame:
    return (
        fact_rental.filter(is_not_cancelled("rental_status"))
        .groupBy(key)
        .agg(F.count("*").alias("rentals"), F.sum("rental_price").alias("rented_for"))
    )


def _build_revenue_columns(corrected: bool) -> tuple[Column, Column]:
    """Return per-key sales and rental revenue, reproducing join fan-out unless `corrected`."""
    sales_value = F.col("sold_for")
    rental_value = F.col("rented_for")
    if not corrected:
        sales_value = sales_value * F.coalesce("rentals", F.lit(1))
        rental_value = rental_value * F.coalesce("lines", F.lit(1))
    return money_or_zero(sales_value), money_or_zero(rental_value)
