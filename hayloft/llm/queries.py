"""Predefined queries that run each corpus operator on a full corpus with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hayloft.llm.byte_bpe import with_round_trip
from hayloft.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from hayloft.llm.decontamination import benchmark_overlap
from hayloft.llm.expressions import sha256_of_list, text_or_empty
from hayloft.llm.jaccard_join import near_duplicate_groups
from hayloft.llm.language_id import fit_language_model, with_language
from hayloft.llm.quality_classifier import fit_quality_model, with_quality_score
from hayloft.llm.quality_rules import fit_language_profiles, with_quality_rules
from hayloft.llm.secret_scans import SECRET_RULES, with_secret_spans
from hayloft.llm.sharding import with_shards
from hayloft.llm.token_counts import count_tokens

COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
GOOD_SCORE = 0.7
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are `held_out` of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, and report their sizes and checksums.

    Null text counts as zero bytes. `grown_shard` is null because assignments depend on other rows.
    """
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return with_shards(records, SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as `kind:start:end`, with a count per strong rule."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    strong_kinds = [rule.name for rule in SECRET_RULES if not rule.is_weak]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_secret_spans(docs).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and near-duplicate count (Jaccard >= 0.8, 5-word shingles)."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language profile distances and quality flags."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return with_quality_rules(docs, fit_language_profiles(docs)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(sorted_item_ids, ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encoded_with_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def encoded_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document as `token_ids`, with digests for downstream verification."""
    return with_round_trip(docs, resolve_tokenizer_path(ENCODING_VOCABULARY)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_of_list(F.col("token_ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
