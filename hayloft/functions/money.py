"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide and round once, half away from zero. Return null for a zero denominator.

    Spark rounds a high-precision decimal quotient (and `avg`) to six decimal places, so double
    rounding would turn 1.0049997 into 1.01. Truncating the quotient to `scale` + 1 places is
    exact and preserves the digit needed for rounding. Inputs must have at most two decimal
    places, and `scale` must be at most 5.
    """
    scale_factor = 10 ** (scale + 1)
    dividend = numerator.cast(MONEY) * scale_factor
    divisor = F.nullif(denominator, F.lit(0))
    truncated = (dividend - dividend % divisor) / divisor / scale_factor
    return F.round(truncated, scale).cast(DecimalType(38, scale))
