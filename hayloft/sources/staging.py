"""Stage raw input as rows with one nullable string column per field of the target table.

Regardless of source, staged rows also include `record_id` (the position in the input, lower
is earlier), `feed`, `file_name`, `line_no`, `raw_text` and `well_formed`. The fields of a
malformed record are all null.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.functions.csv import csv_record, tokenize_csv_record, csv_value
from hayloft.operators.constraints import apply_defaults
from hayloft.operators.frames import select_evaluated_once
from hayloft.specs import Columns, TableSpec

HEADER_LINE = 1


def split_records(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Split the given feeds' CSV records into fields in one scan, skipping file headers.

    Adds `well_formed` and the `positional_columns`. A record is malformed if its quoting is
    invalid or its field count does not match its feed.
    """
    in_scope, tokens, parsed_columns, unquoted_fields = _build_split_expressions(
        tuple(specs)
    )
    tokenized = records.filter(in_scope).withColumn("tokens", tokens)
    return select_evaluated_once(
        tokenized, records.columns, parsed_columns
    ).withColumns(unquoted_fields)


@cache
def _build_split_expressions(
    specs: tuple[TableSpec, ...],
) -> tuple[Column, Column, Columns, Columns]:
    """Build the `split_records` expressions, cached as they are slow to build and used in every batch.

    Fields are unquoted column by column because Spark has no codegen for a lambda over the array.
    """
    field_counts = {spec.name: len(spec.feed_fields) for spec in specs}
    in_scope = (F.col("line_no") != HEADER_LINE) & F.col("feed").isin(*field_counts)
    expected_count = F.create_map(
        *[F.lit(item) for pair in field_counts.items() for item in pair]
    )[F.col("feed")]
    well_formed = F.array_size("tokens").eqNullSafe(expected_count)
    names = positional_columns(specs)
    raw_fields = {
        name: F.when(well_formed, F.get("tokens", n)) for n, name in enumerate(names)
    }
    unquoted_fields = {name: csv_value(F.col(name)) for name in names}
    return (
        in_scope,
        tokenize_csv_record(F.col("raw_text")),
        {"well_formed": well_formed, **raw_fields},
        unquoted_fields,
    )


def positional_columns(specs: Sequence[TableSpec]) -> list[str]:
    """Return the positional column names for split records, one per field of the widest feed."""
    return [
        f"field_{n + 1}" for n in range(max(len(spec.feed_fields) for spec in specs))
    ]


def get_raw_fields(spec: TableSpec) -> Columns:
    """Map a feed's column names to the positional columns of split records."""
    return dict(zip(spec.feed_columns, map(F.col, positional_columns([spec]))))


def stage_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Stage the CSV records of one feed. Fields are mapped by position, not by header."""
    column_mapping = dict(zip(positional_columns([spec]), spec.feed_columns))
    return split_records(records, [spec]).withColumnsRenamed(column_mapping)


def stage_messages(
    messages: DataFrame, spec: TableSpec, run_date: date | None = None
) -> DataFrame:
    """Stage rows that are already split into fields, renaming `row_id` to `record_id`.

    The raw text is the row serialized as CSV, so a quarantined row can be corrected and
    redelivered in a file. Missing columns get their defaults; date defaults use `run_date`,
    falling back to today. Raises `ValueError` if a required column with no default is missing.
    """
    required = [
        field.name
        for field in spec.feed_fields
        if field.required and field.default is None
    ]
    if missing := [name for name in required if name not in messages.columns]:
        raise ValueError(
            f"The {spec.name} feed lacks the required {', '.join(missing)}."
        )
    messages = apply_defaults(
        messages, spec.feed_fields, run_date or date.today(), as_text=True
    )
    return messages.withColumnRenamed("row_id", "record_id").withColumns(
        {
            "feed": F.lit(spec.name),
            "file_name": F.lit(None).cast("string"),
            "line_no": F.lit(None).cast("int"),
            "raw_text": csv_record(F.col(name) for name in spec.feed_columns),
            "well_formed": F.lit(True),
        }
    )
