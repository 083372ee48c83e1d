"""Herd analytics: rental occupancy, point-in-time goat state and revenue by breed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hayloft.functions.money import money_sum, rounded_ratio
from hayloft.model.dimensional import TRACKED_GOAT_COLUMNS, WEIGHT
from hayloft.model.periods import Calendar
from hayloft.model.sales import is_not_cancelled, line_amount, order_amounts
from hayloft.operators.frames import union_by_name
from hayloft.operators.intervals import compute_daily_occupancy
from hayloft.operators.scd2 import scd2_history, join_version_as_of
from hayloft.scratch import materialize


def rental_occupancy(rentals: DataFrame, calendar: Calendar) -> DataFrame:
    """Count active, starting and ending rentals, and goats rented out, for each calendar day."""
    bookings = rentals.filter(
        is_not_cancelled() & (F.col("return_date") >= F.col("rental_date"))
    )
    occupancy = compute_daily_occupancy(
        bookings,
        "goat_code",
        "rental_date",
        "return_date",
        calendar.first,
        calendar.last,
    )
    return occupancy.withColumnRenamed("busy_keys", "goats_out")


def goat_state_at_rental(rentals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each rental to its goat's health and availability as of the rental start date."""
    states = snapshots.select("goat_code", "taken_at", *TRACKED_GOAT_COLUMNS)
    versions = materialize(
        scd2_history(states, "goat_code", TRACKED_GOAT_COLUMNS, "taken_at")
    )
    return join_version_as_of(rentals, versions, "goat_code", "rental_date").select(
        "rental_code", "goat_code", "rental_date", "valid_from", *TRACKED_GOAT_COLUMNS
    )


def revenue_on_closed_versions(
    previous_goats: DataFrame,
    current_goats: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    rentals: DataFrame,
) -> DataFrame:
    """Compute revenue per breed on the SCD2 goat versions that a refresh closes.

    Reports on current goat versions exclude this revenue. The orders, lines and rentals are
    those that were loaded while `previous_goats` was current.
    """
    goat_lines = lines.filter(F.col("goat_code").isNotNull())
    sales = goat_lines.join(
        headers.filter(is_not_cancelled()), "order_code", "left_semi"
    )
    amounts = [
        sales.select("goat_code", line_amount().alias("amount")),
        rentals.filter(is_not_cancelled()).select(
            "goat_code", F.col("rental_price").alias("amount")
        ),
    ]
    goat_revenue = (
        union_by_name(amounts).groupBy("goat_code").agg(F.sum("amount").alias("amount"))
    )
    state = F.struct(*TRACKED_GOAT_COLUMNS)
    current_states = current_goats.select("goat_code", state.alias("state_now"))
    has_changed = F.col("state_now").isNotNull() & (state != F.col("state_now"))
    return (
        previous_goats.join(current_states, "goat_code", "left")
        .join(goat_revenue, "goat_code", "left")
        .groupBy("breed_code")
        .agg(
            F.count("*").alias("goats"),
            F.count_if(has_changed).alias("closed_goats"),
            money_sum(F.when(~has_changed, F.col("amount"))).alias("kept_revenue"),
            money_sum(F.when(has_changed, F.col("amount"))).alias("lost_revenue"),
        )
    )


def allocate_supplies_by_breed(
    headers: DataFrame, lines: DataFrame, goats: DataFrame, breeds: DataFrame
) -> DataFrame:
    """Allocate each order's supplies revenue to its goats' breeds using bridge table weights."""
    goats_sold = materialize(
        lines.join(goats.join(breeds, "breed_code"), "goat_code")
        .groupBy("order_code", "breed_code", "breed_name")
        .agg(F.count("*").alias("goats"))
    )
    weight = rounded_ratio(F.lit(1), F.sum("goats"), WEIGHT.scale).cast(WEIGHT)
    orders = materialize(
        goats_sold.groupBy("order_code")
        .agg(weight.alias("weight"))
        .join(headers.filter(is_not_cancelled()), "order_code", "left_semi")
        .join(
            order_amounts(lines.filter(F.col("goat_code").isNull())),
            "order_code",
            "left",
        )
    )
    breed_share = F.col("weight") * F.col("goats")
    return (
        goats_sold.join(orders, "order_code")
        .groupBy("breed_code", "breed_name")
        .agg(
            F.count("*").alias("orders"),
            F.sum(breed_share).cast(DecimalType(38, 4)).alias("weight_total"),
            F.sum(breed_share * F.zeroifnull("amount"))
            .cast(DecimalType(38, 6))
            .alias("allocated_supplies"),
        )
    )
