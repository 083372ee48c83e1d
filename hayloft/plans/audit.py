"""Row counts and integrity checks for a layer, stored alongside its tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.operators.integrity import check_tables
from hayloft.sources.tables import Layer

logger = logging.getLogger(__name__)

ROW_COUNTS_SCHEMA = "tbl string, rows bigint, run_date date"
VIOLATIONS_SCHEMA = (
    "tbl string, column_name string, problem string, rows bigint, example string"
)


def record_row_counts(layer: Layer, run_date: date) -> DataFrame:
    """Append the written tables' row counts to the layer's audit history and return them."""
    counts = layer.row_counts().withColumn("run_date", F.lit(run_date))
    return (
        layer.side_table("audit/row_counts", ROW_COUNTS_SCHEMA)
        .append(counts)
        .drop("run_date")
    )


def validate_layer(layer: Layer) -> DataFrame:
    """Check all key, foreign key and row-level constraints; store and return the violations."""
    violations = check_tables(layer.read_all(), layer.specs.values())
    written = layer.side_table("audit/integrity", VIOLATIONS_SCHEMA).replace(violations)
    # Safe to collect: at most one row per declared constraint.
    for violation in written.collect():
        logger.warning("Integrity problem: %s", violation.asDict())
    return written
