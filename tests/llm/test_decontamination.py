"""Test that the positional index finds the same benchmark overlap as a sliding-window scan."""

import re

from hayloft.llm import phrase_index, queries, sql
from hayloft.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.comparison import assert_same_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_random_texts,
    generate_prose,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple], window_words: int) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_ids - {None})


def test_overlapping_short_and_duplicate_items_match_brute_force(spark):
    fragments = ["a ", "B, ", "c\n", "é ", "É-", "7 "]
    passage = generate_prose(1, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1, 80, fragments, 25),
        f"{generate_prose(2, 20_000)} {passage.upper()}",
    ]
    items = [
        *enumerate(generate_random_texts(2, 8, fragments, 9)),
        (10, passage),
        (10, passage),
        (11, passage),
    ]
    items += [(12, None), (13, "?!"), (None, "two words"), (14, "x")]
    docs_df = make_documents(spark, texts, term=["clash"] * len(texts))
    overlap_df = benchmark_overlap(
        docs_df, make_benchmark(spark, items), window_words=4
    )
    expected = [brute_force(text, items, 4) for text in texts]
    assert collect_by_id(overlap_df, "n_words", "n_hit", "item_ids") == expected


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the quick brown fox",
        "the quick old brown fox",
        "quick a big old brown fox",
        "fox",
    ]
    phrase_index.write_index(make_documents(spark, texts), str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    phrases_df = spark.sql(
        "SELECT 1 AS phrase_id, array('quick', 'brown', 'fox') AS terms"
    )

    assert collect_by_id(
        phrase_index.search(index_df, phrases_df), "doc_id", "start", "stop"
    ) == [(0, 1, 4)]
    assert collect_by_id(
        phrase_index.search(index_df, phrases_df, slop=1), "doc_id"
    ) == [0, 1]


def test_matches_do_not_span_documents_with_duplicate_ids(spark):
    texts = ["one x", "y two", "one two", "one two", "one two"]
    docs_df = make_documents(spark, texts, doc_id=[1, 1, 2, 2, None])
    decontaminated_df = drop_contaminated(
        docs_df, make_benchmark(spark, [(1, "one two")])
    )
    assert sorted((row["doc_id"] for row in decontaminated_df.collect()), key=str) == [
        1,
        1,
        None,
    ]


def test_empty_tables_have_no_overlap(spark):
    overlap_df = benchmark_overlap(
        make_documents(spark, ["some words"]), make_benchmark(spark, [])
    )
    assert collect_by_id(overlap_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
    assert (
        benchmark_overlap(
            make_documents(spark, []), make_benchmark(spark, [(1, "x")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    actual = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, sample_sql(sql.BENCHMARK_CONTAMINATION))
