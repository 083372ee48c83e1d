"""Column expressions for customer names and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def city_of(address: Column | str) -> Column:
    """Extract the trimmed second field of a 'street, city' address; empty if it has no comma."""
    return F.trim(F.split_part(address, F.lit(","), F.lit(2)))


def canonical_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters; null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def canonical_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; null if it is too short and so likely a placeholder."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
