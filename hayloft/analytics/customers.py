"""Customer analytics: cohort retention, sales by city and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hayloft.functions.dates import is_weekend
from hayloft.functions.money import money_sum, rounded_ratio
from hayloft.functions.text import canonical_email, canonical_phone, city_of
from hayloft.model.periods import Calendar
from hayloft.model.sales import is_not_cancelled, uncancelled_orders
from hayloft.operators.components import connected_components
from hayloft.operators.frames import union_by_name
from hayloft.operators.skew import with_group_size, with_group_totals


def cohort_retention(
    customers: DataFrame, headers: DataFrame, lines: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Compute yearly retention and revenue per registration-year cohort from orders and rentals."""
    activities = [
        uncancelled_orders(headers, lines).select(
            "customer_code", F.year("order_date"), "amount"
        ),
        rentals.filter(is_not_cancelled()).select(
            "customer_code", F.year("rental_date"), "rental_price"
        ),
    ]
    cohorts = customers.select(
        "customer_code", F.year("registration_date").alias("cohort_year")
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(F.count("*").alias("cohort_size"))
    retention = rounded_ratio(F.col("active_customers") * 100, F.col("cohort_size"))
    return (
        union_by_name(
            df.toDF("customer_code", "activity_year", "amount") for df in activities
        )
        .groupBy("customer_code", "activity_year")
        .agg(F.sum("amount").alias("amount"))
        .join(cohorts, "customer_code")
        .groupBy("cohort_year", "activity_year")
        .agg(
            F.count("*").alias("active_customers"), money_sum("amount").alias("revenue")
        )
        .join(cohort_sizes, "cohort_year")
        .select(
            "cohort_year", "activity_year", "cohort_size", "active_customers", "revenue"
        )
        .withColumn("retention_pct", retention.cast(DecimalType(5, 2)))
    )


def city_sales_cube(
    customers: DataFrame, headers: DataFrame, lines: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build a sales cube over city, payment method and weekend flag, with exact counts.

    `level` is the grouping ID: bits 4, 2 and 1 mark the respective dimensions as rolled up, which
    distinguishes a subtotal from a null city. Sales are pre-aggregated to a few rows per customer
    before the cube expands them.
    """
    return (
        uncancelled_orders(headers.filter(calendar.covers("order_date")), lines)
        .groupBy(
            "customer_code",
            "payment_method",
            is_weekend("order_date").alias("is_weekend"),
        )
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        .join(customers.withColumn("city", city_of("address")), "customer_code")
        .cube("city", "payment_method", "is_weekend")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_code").alias("customers"),
            money_sum("amount").alias("revenue"),
        )
        .select(
            "level",
            "city",
            "payment_method",
            "is_weekend",
            "orders",
            "customers",
            "revenue",
        )
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Each group is identified by its smallest customer code. Accounts sharing a contact link only
    to the smallest code among them, so the edge count grows linearly rather than quadratically.
    """
    contact_map = F.create_map(
        F.lit("email"),
        canonical_email("email"),
        F.lit("phone"),
        canonical_phone("phone"),
    )
    contacts = customers.select(
        "customer_code", F.explode(contact_map).alias("kind", "contact")
    )
    agg_columns = {"first_holder": F.col("customer_code")}
    edges = with_group_totals(
        contacts, ["kind", "contact"], F.min, agg_columns, "customer_code"
    )
    components = connected_components(edges, "customer_code", "first_holder")
    identity_groups = with_group_size(
        components, ["component"], "size", spread_by="node"
    )
    return customers.join(
        identity_groups, F.col("customer_code") == F.col("node"), "left"
    ).select(
        "customer_code",
        F.coalesce("component", "customer_code").alias("group_code"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
