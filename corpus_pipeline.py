"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the documents output by the previous stage, and the corpus
directory. Its output is written to Parquet and read back, so earlier stages are never recomputed.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.llm.corpus import read_corpus_table
from hayloft.llm.decontamination import drop_contaminated
from hayloft.llm.jaccard_join import drop_near_duplicates
from hayloft.llm.language_id import fit_language_model, filter_by_language_confidence
from hayloft.llm.queries import encoded_with_digests
from hayloft.llm.secret_scans import REDACTION_MARKER, redact_secrets
from hayloft.scratch import Workspace, materialize
from hayloft.session import build_session


def identify_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, corpus_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute `n_chars` for the redacted documents."""
    length = F.when(
        F.col("text").contains(REDACTION_MARKER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    return encoded_with_digests(docs)


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, corpus_dir))
            workspace.release(previous_docs)
        return materialize(final_stage(spark, docs, corpus_dir))


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(build_session(), corpus_folder).write.parquet(output_folder)
