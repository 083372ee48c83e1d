"""Strict parsing of raw strings into typed values.

Spark's casts are lenient: they accept '2026' as a date and '1e3' as a decimal. Each conversion
therefore validates the format first and casts only matching values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType

# Accepted formats. Surrounding spaces are ignored, and booleans are case-insensitive.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")
TYPE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegralType: r"[+-]?[0-9]++",
    DecimalType: r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)",
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as a date, boolean, integer or decimal; null if malformed or out of range.

    Decimals are rounded to the type's scale, half away from zero.
    """
    if isinstance(data_type, BooleanType):
        is_true = _matches_pattern(text, "|".join(TRUE_VALUES))
        is_false = _matches_pattern(text, "|".join(FALSE_VALUES))
        return F.when(is_true, True).when(is_false, False)
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(
                _matches_pattern(text, pattern), F.trim(text).try_cast(data_type)
            )
    raise TypeError(f"No text spelling is defined for {data_type.simpleString()}.")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?i)\A *+(?:{pattern}) *+\z")
