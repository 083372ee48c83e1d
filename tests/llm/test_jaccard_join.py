"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hayloft.llm import metric_join, queries, sql
from hayloft.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from hayloft.llm.shingles import screen_candidates
from hayloft.llm.workers import ship_library
from hayloft.scratch import Workspace
from tests.comparison import assert_same_table
from tests.events import recorded
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_near_duplicate,
    generate_prose,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force(
    texts: list[str | None], threshold_percent: int = 80
) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            - {()}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = list(range(len(shingle_sets)))
    while labels != (
        next_labels := [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        labels = next_labels
    return list(zip(map(len, shingle_sets), labels, map(len, adjacency)))


def make_number_sequence(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def test_edge_cases_duplicates_and_threshold_boundary_match_brute_force(spark):
    long_text = generate_prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n\twords",
        "éa",
        "Éa",
        # 100, 80 and 79 shingles; the last two sets are subsets of the first.
        make_number_sequence(0, 104),
        make_number_sequence(0, 84),
        make_number_sequence(21, 104),
        long_text,
        make_near_duplicate(long_text, 1, 100),
    ]
    docs_df = make_documents(
        spark, texts, id=["clash"] * len(texts), n_links=[None] * len(texts)
    )
    assert collect_by_id(
        near_duplicate_groups(docs_df), *RESULT_COLUMNS
    ) == brute_force(texts)


@pytest.mark.parametrize("percent", [80, 94])
def test_recursive_partitioning_and_tiling_count_each_pair_once(
    spark, monkeypatch, percent
):
    base_text = generate_prose(2, 300)
    variants = [make_near_duplicate(base_text, seed, 9) for seed in range(5)]
    texts = [
        *(
            make_near_duplicate(variant, seed, seed % 4)
            for variant in variants
            for seed in range(14)
        ),
        *(make_number_sequence(start, start + 150) for start in range(0, 240, 4)),
        *(f"{base_text[:300]} {generate_prose(seed, 10)}" for seed in range(10)),
    ]
    split_calls = []
    original_split = metric_join._cells
    monkeypatch.setattr(
        metric_join,
        "_cells",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), percent / 100, region_capacity=4
    )

    assert collect_by_id(groups_df, *RESULT_COLUMNS) == brute_force(texts, percent)
    assert split_calls


def test_oversized_region_is_split_recursively(spark, monkeypatch):
    starts = [*range(0, 150, 2), *range(1000, 1012)]
    rows = [(start, list(range(start, start + 400))) for start in starts]
    members_df = spark.createDataFrame(
        rows, "id long, shingles array<long>"
    ).withColumns(
        {
            "copies": F.lit(1),
            "region": F.lit("all"),
            "earlier": F.array().cast("array<string>"),
        }
    )
    split_calls = []
    original_split = metric_join._cells
    monkeypatch.setattr(
        metric_join,
        "_cells",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    ship_library(spark)
    with Workspace(spark) as workspace:
        matches_df = metric_join.join_regions(
            workspace, members_df, Fraction(49, 50), capacity=8, pivots=4
        )
        link_counts = dict(matches_df.groupBy("id").agg(F.sum("links")).collect())

    assert link_counts == {a: sum(0 < abs(a - b) <= 4 for b in starts) for a in starts}
    assert len(split_calls) >= 2


@pytest.mark.parametrize("words", [93, 94, 200])
def test_cluster_core_and_boundary_pairs_are_counted_once(spark, words):
    # With 94 words, two copies with one changed word each are exactly at the threshold.
    base_words = make_number_sequence(0, words).split()
    texts = [
        " ".join([*base_words[:i], f"x{i}", *base_words[i + 1 :]])
        for i in range(0, words, 2)
    ]
    texts += [
        *texts[:9],
        *(make_near_duplicate(texts[seed], seed, 1 + seed % 3) for seed in range(12)),
    ]
    groups_df = near_duplicate_groups(make_documents(spark, texts), region_capacity=8)
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == brute_force(texts)


def test_shuffle_scales_linearly_with_near_duplicate_group_size(spark):
    base_text = generate_prose(5, 120)

    def count_shuffled_rows(num_copies: int) -> int:
        docs_df = make_documents(
            spark,
            [
                f"{make_near_duplicate(base_text, n, 1)} page{n}"
                for n in range(num_copies)
            ],
        )
        with recorded(spark) as metrics:
            groups_df = near_duplicate_groups(docs_df, region_capacity=2)
        assert set(collect_by_id(groups_df, "component_id", "n_links")) == {
            (0, num_copies - 1)
        }
        return metrics.rows_shuffled

    assert count_shuffled_rows(2000) < 12 * count_shuffled_rows(200)


def test_candidate_filter_flags_near_duplicates_but_not_shared_boilerplate(spark):
    footer = generate_prose(0, 30)
    texts = [f"{generate_prose(seed, 600)} {footer}" for seed in range(1, 30)]
    ship_library(spark)
    with Workspace(spark) as workspace:
        docs_df = make_documents(spark, [*texts, make_near_duplicate(texts[0], 1, 10)])
        candidate_flags = collect_by_id(
            screen_candidates(workspace, docs_df, 5, Fraction(4, 5)), "may_link"
        )
    assert candidate_flags == [True, *[False] * 28, True]


def test_deduplication_keeps_min_id_per_group_and_null_ids(spark):
    text = generate_prose(3, 200)
    texts = [
        text,
        text,
        make_near_duplicate(text, 1, 1),
        "short",
        text,
        generate_prose(4, 200),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, doc_id=[5, 5, 7, 7, None, 9])
    )
    assert sorted((row["doc_id"] for row in deduplicated_df.collect()), key=str) == [
        5,
        5,
        9,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    actual = queries.near_duplicates(spark, sample_dir).toArrow()
    assert_same_table(actual, sample_sql(sql.NEAR_DUPLICATES))
