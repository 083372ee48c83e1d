"""Parsing and formatting of individual CSV records.

`from_csv` silently repairs stray quotes and pads short records. Loads must report both,
so the format is defined strictly with regular expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def tokenize_csv_record(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes; null if quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    quoted_tokens = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(_RECORD), quoted_tokens
    )


def csv_value(token: Column) -> Column:
    """Unquote a field without trimming it. An empty field is null if unquoted, '' if quoted."""
    unquoted = F.substring(token, 2, F.length(token) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), unescaped).when(token != "", token)


def csv_record(values: Iterable[Column]) -> Column:
    """Serialise string values as a CSV record that parses back to the same values."""
    quote = F.lit('"')
    quoted = [
        F.concat(quote, F.replace(value, quote, F.lit('""')), quote) for value in values
    ]
    return F.array_join(F.array(*quoted), ",", "")


def first_field(record: Column) -> Column:
    """Parse the first comma-terminated field, ignoring the rest; null if it is malformed."""
    return csv_value(F.regexp_extract(record, rf"\A({_FIELD}),", 1))
