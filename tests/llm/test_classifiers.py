"""Test the language and quality classifiers for held-out accuracy and edge-case handling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hayloft.llm import quality_classifier, queries
from hayloft.llm.corpus import read_corpus_table
from hayloft.llm.language_id import (
    OneVsOneClassifier,
    fit_language_model,
    filter_by_language_confidence,
    with_language,
)
from hayloft.llm.quality_classifier import fit_quality_model, with_quality_score
from hayloft.llm.sampling import sample_per_class
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

# Synthetic languages: three closely related ones that differ by one syllable, and two unrelated ones.
LANGUAGES = {
    "da": "sk en de og ik øj",
    "no": "sk en de og ik øy",
    "sv": "sk en de og ik öj",
    "it": "la zi gli co mo ne",
    "xx": "жа ро ни ку ве ты",
}


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_prose(seed, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(12)
    ]
    texts, langs = zip(*rows, rows[0], (None, "fr"), ("123", "fr"), ("no label", None))
    return fit_language_model(make_documents(spark, texts, lang=langs))


@pytest.fixture(scope="module")
def quality_model(spark):
    high_quality_texts = [generate_prose(seed, 80) for seed in range(20)]
    low_quality_texts = [
        *(text.upper().replace(" ", "!! ") for text in high_quality_texts[:10]),
        *["ka " * 60] * 5,
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(36)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    docs_df = make_documents(spark, [*high_quality_texts, *low_quality_texts, None])
    return fit_quality_model(docs_df, make_ratings(spark, labels), neighbours=3)


def test_sampling_is_capped_per_class_and_deterministic(spark):
    label_col = F.when(F.col("id") < 3, "rare").when(F.col("id") > 9, "common")
    df = spark.range(5000).select(F.col("id").alias("doc_id"), label_col.alias("label"))
    sample = collect_by_id(sample_per_class(df, "label", 50), "doc_id", "label")

    assert [label for _, label in sample] == ["rare"] * 3 + ["common"] * 50
    assert (
        collect_by_id(
            sample_per_class(df.repartition(7), "label", 50), "doc_id", "label"
        )
        == sample
    )


def test_language_classifiers_are_grouped_by_family(language_model):
    assert language_model.families.contenders == ["germanic", "romance", "xx"]
    assert language_model.languages[0].contenders == ["da", "no", "sv"]
    assert [classifier.weights.shape[1] for classifier in language_model.languages] == [
        3,
        0,
        0,
    ]


def test_one_vs_one_tie_is_broken_by_smallest_losing_margin():
    classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.array([[0.1, -2.0, 3.0]], np.float32)
    )
    predictions, confidence = classifier.decide(np.ones((1, 1), np.float32))
    assert predictions.tolist() == [1] and confidence[0] < 0.5


def test_distinguishes_closely_related_languages(spark, language_model):
    texts = [
        generate_prose(seed, 60, syllables)
        for syllables in LANGUAGES.values()
        for seed in (100, 101)
    ]
    texts.append(generate_prose(102, 3000, LANGUAGES["no"]).upper() * 150)
    docs_df = make_documents(spark, texts, lang=["wrong"] * 11, score=["clash"] * 11)
    expected = [lang for lang in LANGUAGES for _ in range(2)]
    assert collect_by_id(with_language(docs_df, language_model), "lang_pred") == [
        *expected,
        "no",
    ]


def test_language_is_undetermined_for_texts_without_letters(spark, language_model):
    actual = collect_by_id(
        with_language(make_documents(spark, EDGE_CASE_TEXTS), language_model),
        "lang_pred",
        "score",
    )

    assert actual[:3] == [("und", 0.0)] * 3
    assert all(lang in LANGUAGES and 0 <= score <= 1 for lang, score in actual[3:])


def test_language_filter_drops_unknown_scripts_and_preserves_columns(
    spark, language_model
):
    texts = [
        generate_prose(7, 60, LANGUAGES["it"]),
        None,
        "12 + 3",
        "これは作り物の文章です" * 9,
    ]
    filtered_df = filter_by_language_confidence(
        make_documents(spark, texts, score=["own"] * 4), language_model, 0.7
    )
    assert list(map(tuple, filtered_df.collect())) == [(0, texts[0], "own")]


def test_models_trained_on_empty_data_score_zero(spark):
    empty_df = make_documents(spark, [], lang=[])
    docs_df = make_documents(spark, ["some words"])
    empty_language_model = fit_language_model(empty_df)
    empty_quality_model = fit_quality_model(empty_df, make_ratings(spark, []))

    assert collect_by_id(
        with_language(docs_df, empty_language_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_by_id(with_quality_score(docs_df, empty_quality_model), "score") == [
        0.0
    ]
    assert (
        with_quality_score(
            with_language(empty_df, empty_language_model), empty_quality_model
        ).collect()
        == []
    )


def test_predicts_language_of_held_out_documents_in_single_pass(spark, corpus_dir):
    predictions_df = queries.language_predictions(spark, corpus_dir)
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    pairs = collect_by_id(
        predictions_df.filter("held_out").join(docs_df, "doc_id"), "lang_pred", "lang"
    )

    assert (
        sum(predicted == true_label for predicted, true_label in pairs)
        >= 0.98 * len(pairs)
        > 250
    )
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_batched_knn_scores_match_per_document_search(quality_model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "BLOCK_ROWS", 4)
    noisy_text = generate_prose(50, 40).upper().replace(" ", "!! ")
    texts = pa.array(
        [f"{generate_prose(seed, 20 + 3 * seed)} {noisy_text}" for seed in range(15)]
    )
    expected = []
    for vector in (
        quality_classifier._term_frequencies(texts) @ quality_model.projection
    ):
        similarities = quality_model.vectors @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(similarities)[-3:]
        expected.append(
            np.average(
                quality_model.labels[nearest_indices],
                weights=similarities[nearest_indices],
            )
        )

    assert len(quality_model.labels) == 36
    assert quality_model.score(texts) == pytest.approx(expected, abs=1e-3)


def test_quality_scores_are_valid_for_edge_case_texts(spark, quality_model):
    texts = [
        generate_prose(60, 90),
        generate_prose(61, 90).upper().replace(" ", "!! "),
        "lo " * 800_000,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, texts, score=["clash"] * len(texts))
    scores = collect_by_id(with_quality_score(docs_df, quality_model), "score")

    assert scores[:6] == [1, 0, 0, 0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


def test_quality_model_has_high_held_out_recall_for_both_labels(spark, corpus_dir):
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pairs = collect_by_id(scored_df, "quality", "predicted")
    for label in (0, 1):
        predictions = [
            predicted for true_label, predicted in pairs if true_label == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
