"""Compaction of a layer's appended files into fewer, sorted files to enable data skipping."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_concurrently
from hayloft.operators.frames import checksum, union_by_name
from hayloft.sources.filesystem import size_in_bytes
from hayloft.sources.tables import Layer
from hayloft.specs import TableSpec

TARGET_FILE_BYTES = 128 << 20
COMPACTION_AUDIT_SCHEMA = (
    "tbl string, rows_before bigint, rows_after bigint, changed_rows bigint, "
    "files_before bigint, files_after bigint"
)


def compact(layer: Layer, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact every table into files of about `file_bytes`; record and return an audit.

    New files are committed only after they are verified to contain exactly the existing rows.
    Tables unchanged since their last compaction are skipped. Replaced files remain until discarded.
    """
    tasks = [
        partial(_compact_table, layer, spec, file_bytes)
        for spec in layer.specs.values()
    ]
    audit = union_by_name(run_concurrently(layer.spark, tasks)).coalesce(1)
    return layer.side_table("audit/compactions", COMPACTION_AUDIT_SCHEMA).append(audit)


def _compact_table(layer: Layer, spec: TableSpec, file_bytes: int) -> DataFrame:
    table = layer[spec.name]
    table_bytes = sum(size_in_bytes(layer.spark, path) for path in table.live_paths())
    metrics = {"tbl": spec.label, "files_before": len(table.read().inputFiles())}
    # Add the key as the last sort column so that a large day or order can span multiple files.
    sort_cols = [*spec.cluster_by, spec.key]

    def cluster_rows(df: DataFrame) -> DataFrame:
        num_files = max(math.ceil(table_bytes / file_bytes), 1)
        return df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
            *sort_cols
        )

    def validate_rewrite(existing: DataFrame, rewritten: DataFrame) -> None:
        metrics.update(_compare_tables(existing, rewritten))
        if changed := metrics["changed_rows"]:
            raise RuntimeError(f"Compacting {spec.name} would change {changed} rows.")

    table.reorganise(cluster_rows, validate_rewrite)
    if "changed_rows" not in metrics:
        row_count = table.read().count()
        metrics.update(rows_before=row_count, rows_after=row_count, changed_rows=0)
    metrics["files_after"] = len(table.read().inputFiles())
    columns = [F.lit(value).alias(name) for name, value in metrics.items()]
    return layer.spark.range(1, numPartitions=1).select(*columns)


def _compare_tables(before: DataFrame, after: DataFrame) -> dict[str, int]:
    """Return both row counts and the size of the symmetric difference, including duplicates.

    Tables with equal row counts and all-column checksums are treated as equal, avoiding a shuffle.
    """
    summary_exprs = [F.count("*"), *checksum(before.columns).values()]
    scans = [df.agg(*summary_exprs).first for df in (before, after)]
    before_stats, after_stats = run_concurrently(before.sparkSession, scans)
    if before_stats == after_stats:
        return {
            "rows_before": before_stats[0],
            "rows_after": after_stats[0],
            "changed_rows": 0,
        }
    combined = union_by_name(
        [before.withColumn("_old", F.lit(1)), after.withColumn("_new", F.lit(1))]
    )
    occurrences = combined.groupBy(*before.columns).agg(
        F.count("_old").alias("_old"), F.count("_new").alias("_new")
    )
    totals = {
        "rows_before": F.col("_old"),
        "rows_after": F.col("_new"),
        "changed_rows": F.abs(F.col("_old") - F.col("_new")),
    }
    sums = [F.zeroifnull(F.sum(value)).alias(name) for name, value in totals.items()]
    return occurrences.agg(*sums).first().asDict()
