"""Read UTF-8 CSV files with headers as raw records for the loads and feed checks.

Spark's CSV reader can either split a large file across tasks or allow line breaks inside
quotes, but not both, and it discards the raw text and line numbers. This module reads files
as plain text in parallel and reassembles only the few lines that belong to multi-line
records. A line break ends a record if an even number of quotes precede it in the file.

If a file has an odd number of quotes, record boundaries after the unmatched quote are
ambiguous, so the entire file is rejected. Two stray quotes are valid CSV for one long field.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hayloft.model.operational import TABLES
from hayloft.operators.frames import union_by_name
from hayloft.scratch import materialize
from hayloft.sources.filesystem import literal_path

# Inbox files are named <yyyy-MM-dd>/<feed>.csv or <feed>_001.csv etc., optionally compressed.
_FEEDS = "|".join(spec.name for spec in TABLES)
INBOX_LAYOUT = rf"/(\d\d\d\d-\d\d-\d\d)/({_FEEDS})(?:_\d+)?\.csv[.\w]*$"

FILE_KEY = ["delivered_on", "feed", "file_name"]
SPLIT_KEY = [*FILE_KEY, "block"]
UNCLOSED_QUOTE = "unclosed_quote"
# Chunk size for generating the line numbers of a multi-line record.
LINES_PER_CHUNK = 1024


class Delivery(NamedTuple):
    """The `records` of the accepted files, and all `files` with their `lines` and any `refusal`."""

    records: DataFrame
    files: DataFrame


def read_files(
    spark: SparkSession, paths: Mapping[str, str], delivered_on: date
) -> Delivery:
    """Read one delivery, given a file, folder or glob for each of its feeds."""
    feed_dfs = [
        _read_lines(spark, path).withColumn("feed", F.lit(feed))
        for feed, path in paths.items()
    ]
    return _build_delivery(
        union_by_name(feed_dfs).withColumn("delivered_on", F.lit(delivered_on))
    )


def read_inbox(
    spark: SparkSession, inbox: str, path_pattern: str = INBOX_LAYOUT
) -> Delivery:
    """Read all deliveries under a folder. A file that does not match `path_pattern` is an error.

    `path_pattern` is a regex whose capture groups are the delivery date and the feed.
    """

    def extract_from_path(group: int) -> Column:
        path_error = F.raise_error(
            F.concat(F.lit("Not a delivered feed file: "), "file_name")
        )
        extracted = F.regexp_extract("file_name", path_pattern, group)
        return F.when(extracted != "", extracted).otherwise(path_error)

    path_columns = {
        "delivered_on": extract_from_path(1).cast("date"),
        "feed": extract_from_path(2),
    }
    return _build_delivery(
        _read_lines(spark, literal_path(inbox)).withColumns(path_columns)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_text"),
    )


def _build_delivery(lines: DataFrame) -> Delivery:
    """Assemble lines into records. `line_no` is a record's first line; `record_id` increases with it."""
    quote_count = F.octet_length("raw_text") - F.octet_length(
        F.replace("raw_text", F.lit('"'))
    )
    lines = materialize(lines.withColumn("toggles", quote_count % 2 == 1))
    splits = materialize(_compute_split_offsets(lines))
    lines = lines.join(splits.filter(F.col("refusal").isNull()), SPLIT_KEY).withColumns(
        {
            "record_id": F.col("position") + F.col("to_record_id"),
            "line_no": (F.col("position") + F.col("to_line_no")).cast("int"),
        }
    )
    multiline_ids = materialize(_find_multiline_record_lines(lines))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "raw_text")))[
        "raw_text"
    ]
    multiline_records = (
        lines.join(multiline_ids, "record_id")
        .groupBy(*FILE_KEY, F.col("first_id").alias("record_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("raw_text"),
        )
    )
    records = union_by_name(
        [lines.join(multiline_ids, "record_id", "left_anti"), multiline_records]
    )
    return Delivery(
        records.select(
            "record_id", *FILE_KEY, "line_no", _strip_line_ending().alias("raw_text")
        ),
        splits.groupBy(*FILE_KEY, "refusal").agg(F.sum("lines").alias("lines")),
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute cumulative offsets for each file split. Positions are consecutive within a split."""
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    has_unclosed_quote = F.sum("toggling").over(Window.partitionBy(*FILE_KEY)) % 2 == 1
    return (
        lines.groupBy(*SPLIT_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.max("position").alias("last"),
            F.count_if("toggles").alias("toggling"),
        )
        .select(
            *SPLIT_KEY,
            "lines",
            (F.sum("lines").over(Window.orderBy(*SPLIT_KEY)) - F.col("last")).alias(
                "to_record_id"
            ),
            (F.sum("lines").over(file_window) - F.col("last")).alias("to_line_no"),
            (F.sum("toggling").over(file_window) - F.col("toggling")).alias(
                "toggled_before"
            ),
            F.when(has_unclosed_quote, UNCLOSED_QUOTE).alias("refusal"),
        )
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map the `record_id` of each line in a multi-line record to that record's `first_id`.

    Lines with an odd number of quotes alternately open and close these records. They are
    numbered per split, so a file of any size is processed in parallel.
    """
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("record_id")
    toggle_number = F.col("toggled_before") + F.row_number().over(split_window)
    chunk_starts = F.sequence(
        "first_id", "last_id", F.lit(LINES_PER_CHUNK).cast("long")
    )
    chunk_line_ids = F.sequence(
        "start", F.least(F.col("start") + LINES_PER_CHUNK - 1, "last_id")
    )
    return (
        lines.filter("toggles")
        .select(
            *FILE_KEY, "record_id", F.shiftright(toggle_number + 1, 1).alias("number")
        )
        .groupBy(*FILE_KEY, "number")
        .agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
        .withColumn("start", F.explode(chunk_starts))
        .select("first_id", F.explode(chunk_line_ids).alias("record_id"))
    )


def _strip_line_ending() -> Column:
    """Strip the trailing CR left by splitting on LF only. CRs inside a record are preserved."""
    text = F.col("raw_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
