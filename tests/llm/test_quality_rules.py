"""Test that quality counts match a Python reference and that distances separate prose from noise."""

import math
import re
from collections import Counter

import pytest

from hayloft.llm import queries
from hayloft.llm.corpus import read_corpus_table
from hayloft.llm.quality_rules import (
    QualityThresholds,
    LanguageProfile,
    fit_language_profiles,
    with_quality_rules,
)
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_random_texts,
    generate_prose,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
OTHER_SYLLABLES = "þo ðu æl øk yr åb gj hv"


def plain_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_counts_match_python_reference(spark):
    fragments = ["a ", "b ", "a\n", "é\t", " \n", "#<😀> ", "a\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *generate_random_texts(1, 300, fragments, 70),
        generate_prose(1, 40_000),
    ]
    num_docs = len(texts)
    docs_df = make_documents(
        spark,
        texts,
        lang=[None] * num_docs,
        kept=["clash"] * num_docs,
        N_WORDS=[None] * num_docs,
    )
    assert collect_by_id(with_quality_rules(docs_df, []), *COUNT_COLUMNS) == list(
        map(plain_counts, texts)
    )


def test_profiles_aggregate_prose_by_language(spark):
    texts = ["the the Cat, 42!", "the a a #", "le", "ignored", None, "NOISE!! ###"]
    docs_df = make_documents(spark, texts, lang=["en", "en", "fr", None, "en", "en"])
    expected = LanguageProfile("en", ["the", "a"], [3, 2, 3], [1, 2, 1, 1, 1, 13, 0])
    assert fit_language_profiles(
        docs_df, common_words=2, min_words=2, min_plain_share=0.5
    ) == [expected]


def test_jensen_shannon_distance_is_corrected_for_sampling_noise(spark):
    profile = LanguageProfile("en", ["a"], [1, 1], [0, 0, 0, 0, 0, 1, 0])
    docs_df = make_documents(spark, ["a " * 100, "A " * 100, "a " * 9], lang=["en"] * 3)
    result_df = with_quality_rules(
        docs_df, [profile], QualityThresholds(guard_characters=10, guard_words=10)
    )
    lowercase_row, uppercase_row, short_row = collect_by_id(
        result_df, "character_distance", "word_distance"
    )
    divergence = (math.log2(4 / 3) + math.log2(2 / 3) / 2 + 1 / 2) / 2
    sampling_noise = [
        (bins - 1 + math.sqrt(8 * (bins - 1))) / (800 * math.log(2)) for bins in (2, 7)
    ]

    assert lowercase_row == pytest.approx(
        (0, math.sqrt(divergence - sampling_noise[0]))
    )
    assert uppercase_row[0] == pytest.approx(math.sqrt(1 - sampling_noise[1]))
    assert short_row == (None, None)


def test_rules_reject_noise_and_accept_prose_with_unknown_language(spark):
    training_texts = [generate_prose(1, 5000), generate_prose(2, 5000, OTHER_SYLLABLES)]
    profiles = fit_language_profiles(
        make_documents(spark, training_texts, lang=["aa", "bb"])
    )
    clean_text = generate_prose(3, 150)
    other_lang_text = generate_prose(4, 150, OTHER_SYLLABLES)
    word_list = " ".join(
        word for word in generate_prose(5, 300).split() if len(word) > 2
    )
    cases = [
        (clean_text, "aa", True),
        (other_lang_text, None, True),
        (other_lang_text, "zz", True),
        (other_lang_text, "aa", False),
        (clean_text.upper(), "aa", False),
        (clean_text.replace(" ", " ### "), "aa", False),
        (word_list, "aa", False),
        (generate_prose(6, 49), "aa", False),
    ]
    texts, langs, expected = map(list, zip(*cases))
    result_df = with_quality_rules(make_documents(spark, texts, lang=langs), profiles)
    assert collect_by_id(result_df, "kept") == expected


def test_empty_input_returns_no_profiles_or_results(spark):
    docs_df = make_documents(spark, [], lang=[])
    assert fit_language_profiles(docs_df) == []
    assert with_quality_rules(docs_df, []).collect() == []


def test_query_matches_labels_without_python_udf_or_shuffle(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    labelled_df = result_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pairs = collect_by_id(labelled_df.filter("n_words >= 50"), "kept", "quality")

    assert sum(
        predicted == true_label for predicted, true_label in pairs
    ) >= 0.97 * len(pairs)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
