"""Helpers for reading a corpus, stored as a directory with one `<table>.parquet` per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the columns listed in `SCHEMAS` for a table, keeping the types from its Parquet files."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of `num_folds` stable, evenly sized folds."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
