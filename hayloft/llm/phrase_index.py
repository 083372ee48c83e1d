"""A DataFrame-based positional inverted index with phrase and proximity search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import ascii_lower, broadcast_if_small, text_or_empty
from hayloft.scratch import Workspace, materialize

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel appended to every document. Its position equals the document's token count.
END_MARKER = ""
# The hash distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def extract_terms() -> Column:
    """Tokenise the `text` column into index terms. Null text yields an empty array."""
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(TERM_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `position` and `term` for each token, dropping null ids."""
    tokens = F.posexplode_outer(F.array_append(extract_terms(), END_MARKER)).alias(
        "position", "term"
    )
    return (
        docs.dropna(subset=["doc_id"])
        .select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "text")
        .select(*DOCUMENT_KEY, tokens)
    )


def write_index(docs: DataFrame, path: str) -> None:
    """Write the postings to Parquet, sorted by term, so repeated searches need not scan the text.

    The range partitioning key includes `doc_id`, so a frequent term's posting list is spread over
    many files.
    """
    sort_keys = ["term", "doc_id", "position"]
    build_postings(docs).repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.parquet(path)


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of `phrases`, each with a unique `phrase_id` and an array of `terms`.

    Returns `phrase_id`, the document key, and the `start` and `stop` (exclusive) positions. A term
    may be up to `slop` positions from its expected position relative to the phrase's rarest term.
    The returned positions are the expected ones.

    Subtracting a term's offset in the phrase from its postings gives candidate start positions.
    Posting lists are intersected rarest term first, so the long lists of common terms are read
    only for the remaining candidate documents.
    """
    with Workspace(index.sparkSession) as workspace:
        # Materialize first so Spark can split skewed join keys (terms shared by many phrases).
        term_counts = workspace.keep(index.groupBy("term").count())
        query_terms = workspace.keep(_rank_terms_by_rarity(term_counts, phrases))
        num_query_terms = query_terms.count()

        def find_starts(rank: int, postings: DataFrame) -> DataFrame:
            # A single-term phrase uses the same term for ranks 1 and 2.
            terms_at_rank = query_terms.filter(
                F.col("rank") == F.least(F.lit(rank), "length")
            )
            start = (F.col("position") - F.col("offset")).alias("start")
            matched_postings = postings.join(
                broadcast_if_small(terms_at_rank, num_query_terms), "term"
            )
            return matched_postings.select(*DOCUMENT_KEY, "phrase_id", "length", start)

        match_key = [*DOCUMENT_KEY, "phrase_id", "length", "start"]
        second_term_starts = _expand_positions_by_slop(
            find_starts(2, index), "start", slop
        )
        candidates = workspace.keep(
            find_starts(1, index).join(second_term_starts, match_key, "left_semi")
        )
        candidate_ids = workspace.keep(candidates.select("doc_id").distinct())
        candidate_ids = broadcast_if_small(candidate_ids, candidate_ids.count())
        candidate_postings = _expand_positions_by_slop(
            index.join(candidate_ids, "doc_id", "left_semi"), "position", slop
        )
        matches = (
            candidates.join(
                broadcast_if_small(query_terms, num_query_terms),
                ["phrase_id", "length"],
            )
            .withColumn("position", F.col("start") + F.col("offset"))
            .join(candidate_postings, [*DOCUMENT_KEY, "position", "term"], "left_semi")
            .groupBy(*match_key)
            .agg(F.count_distinct("offset").alias("found"))
            .filter(F.col("found") == F.col("length"))
        )
        stop = (F.col("start") + F.col("length")).alias("stop")
        return materialize(matches.select("phrase_id", *DOCUMENT_KEY, "start", stop))


def _rank_terms_by_rarity(term_counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their `offset` and their `rank` by ascending frequency."""
    phrase_terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.zeroifnull("count"), "offset"
    )
    with_counts = phrase_terms.join(term_counts, "term", "left")
    return with_counts.withColumn("rank", F.row_number().over(rarity_window)).drop(
        "count"
    )


def _expand_positions_by_slop(df: DataFrame, position_col: str, slop: int) -> DataFrame:
    if not slop:
        return df
    positions = F.sequence(F.col(position_col) - slop, F.col(position_col) + slop)
    return df.withColumn(position_col, F.explode(positions))
