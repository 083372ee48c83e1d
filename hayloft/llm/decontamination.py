"""Detection of benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm import phrase_index
from hayloft.llm.expressions import broadcast_if_small, let
from hayloft.llm.phrase_index import DOCUMENT_KEY, END_MARKER
from hayloft.scratch import Workspace, materialize


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the sorted matching `item_ids` for each document.

    `benchmark` has `item_id` and `text` columns. Each item is split into n-grams of `window_words`
    words; a shorter item forms a single n-gram. `n_hit` counts the document's words covered by
    at least one n-gram match. See `phrase_index.search` for `slop`.

    Null texts have no words. Rows with a null `doc_id` are dropped, and duplicate rows in either
    input count once. An item with a null id counts towards `n_hit` but is omitted from `item_ids`.
    """
    with Workspace(docs.sparkSession) as workspace:
        ngrams = workspace.keep(_build_benchmark_ngrams(benchmark, window_words))
        distinct_ngrams = ngrams.select("terms").distinct()
        phrases = workspace.keep(
            distinct_ngrams.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        postings = workspace.keep(_get_phrase_postings(docs, phrases))
        matches = phrase_index.search(postings, phrases, slop)
        doc_lengths = (
            postings.filter(F.col("term") == END_MARKER)
            .select(*DOCUMENT_KEY, "position")
            .distinct()
        )
        doc_lengths = workspace.keep(doc_lengths.toDF(*DOCUMENT_KEY, "n_words"))
        phrase_items = workspace.keep(
            ngrams.join(phrases, "terms").select("phrase_id", "item_id")
        )
        matched_items = (
            matches.select(*DOCUMENT_KEY, "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return materialize(
            doc_lengths.join(
                _count_matched_words(matches.join(doc_lengths, DOCUMENT_KEY)),
                DOCUMENT_KEY,
                "left",
            )
            .join(matched_items, DOCUMENT_KEY, "left")
            .select(
                "doc_id",
                F.col("n_words").cast("long"),
                F.zeroifnull("n_hit").alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop all rows for any `doc_id` that has a text containing a benchmark n-gram."""
    overlap = benchmark_overlap(docs, benchmark, window_words)
    contaminated_ids = overlap.filter(F.col("n_hit") > 0).select("doc_id")
    contaminated_ids = broadcast_if_small(contaminated_ids, contaminated_ids.count())
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def extract_ngrams(words):
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, ngram_size))

    ngrams = benchmark.select(
        "item_id",
        F.explode(let(phrase_index.extract_terms(), extract_ngrams)).alias("terms"),
    )
    return ngrams.filter(F.size("terms") > 0).distinct()


def _get_phrase_postings(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the full posting lists for the terms in `phrases`. The search reads no others."""
    phrase_terms = phrases.select(F.explode("terms").alias("term"))
    vocabulary = phrase_terms.union(
        docs.sparkSession.range(1).select(F.lit(END_MARKER))
    ).distinct()
    vocabulary = broadcast_if_small(vocabulary, vocabulary.count())
    return phrase_index.build_postings(docs).join(vocabulary, "term", "left_semi")


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each document's matches, counting overlaps only once."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    stop = F.least("stop", "n_words")
    prev_max_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    num_added = F.greatest(
        stop - F.greatest("start", prev_max_stop, F.lit(0)), F.lit(0)
    )
    return (
        matches.withColumn("added", num_added)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("added").alias("n_hit"))
    )
