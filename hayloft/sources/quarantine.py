"""Quarantine table for rejected records awaiting manual correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.sources.tables import ParquetTable

REJECTED_RECORDS_SCHEMA = (
    "feed string, file_name string, line_no int, record_id bigint, raw_text string, reason string,"
    " lines_spanned int"
)


class Quarantine(ParquetTable):
    """Rejected records with their source location, raw text and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REJECTED_RECORDS_SCHEMA)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append the records, adding the number of lines each one spans in its source file."""
        lines_spanned = F.regexp_count("raw_text", F.lit("\n")) + 1
        return super().append(df.withColumn("lines_spanned", lines_spanned), batch_id)

    def add(self, rejected: DataFrame) -> None:
        """Append the records, skipping any that an earlier attempt rejected for the same reason."""
        existing = self.read().drop("lines_spanned")
        join_condition = [
            rejected[name].eqNullSafe(existing[name]) for name in existing.columns
        ]
        self.append(rejected.join(existing, join_condition, "left_anti"))
