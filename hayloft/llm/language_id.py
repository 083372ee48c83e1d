"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVM
for two related languages is trained on only those two, so its weights focus on the features that
distinguish them. Each SVM is trained in a separate task.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.llm.expressions import literal_table, pack_row, text_or_empty
from hayloft.llm.sampling import sample_per_class
from hayloft.llm.workers import (
    SLICE_BYTES,
    map_slices,
    broadcast_model,
    ship_library,
    utf8_bytes,
)
from hayloft.scratch import Workspace

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

FEATURE_BITS = 12
REGULARISATION = 1e-3
TRAINING_STEPS = 150

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


class OneVsOneClassifier(NamedTuple):
    """A linear classifier with one `weights` column per pair of class labels in `contenders`.

    A positive margin favours the first class of the pair.
    """

    contenders: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and a confidence based on its minimum margin."""
        num_classes = len(self.contenders)
        margins = np.full((len(features), num_classes, num_classes), np.inf, np.float32)
        first, second = np.triu_indices(num_classes, 1)
        margins[:, first, second] = features @ self.weights
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


class LanguageModel(NamedTuple):
    """A language family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text. Texts must be non-null."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _extract_ngram_features(texts)
            families, scores[:] = self.families.decide(features)
            for family in np.unique(families):
                mask = families == family
                classifier = self.languages[family]
                predictions, confidence = classifier.decide(features[mask])
                labels[mask] = np.array(classifier.contenders, object)[predictions]
                scores[mask] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(4)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = 500,
    families: Mapping[str, str] = FAMILIES,
    max_svms: int = 5000,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_per_language` documents per language.

    Rows with a null `lang` or no letters are ignored. Raises `ValueError` if the labels require
    more than `max_svms` SVMs (16 KB each); group them into more `families` to reduce the count.
    """
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    ship_library(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        labelled = docs.select("doc_id", "lang", "text")
        sample = sample_per_class(labelled, "lang", sample_per_language)
        sample = workspace.keep(sample.filter(_has_letter()))
        langs_by_family = defaultdict(list)
        for (lang,) in sorted(
            sample.select("lang").distinct().limit(max_svms + 2).collect()
        ):
            langs_by_family[family_by_lang.get(lang, lang)].append(lang)
        class_maps = [
            langs_by_family,
            *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
        ]
        svm_counts = [len(classes) * (len(classes) - 1) // 2 for classes in class_maps]
        if sum(svm_counts) > max_svms:
            raise ValueError(f"These languages need more than {max_svms} machines.")
        class_pairs = [
            pair for classes in class_maps for pair in combinations(classes.values(), 2)
        ]
        weights = np.hsplit(
            _train_pairwise_svms(sample, class_pairs, sample_per_language),
            np.cumsum(svm_counts),
        )
    family_classifier, *lang_classifiers = (
        OneVsOneClassifier(list(classes), w) for classes, w in zip(class_maps, weights)
    )
    return LanguageModel(family_classifier, lang_classifiers)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, using the full text as the only input.

    Null texts and texts without letters get `und` with score 0. If the model is empty, all rows do.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    prediction = map_slices(
        lambda texts: model_broadcast.value.predict(texts), _valid_text(), schema
    )
    predicted = docs.withColumn("score", prediction)
    return predicted.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("score.lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score.score")).otherwise(0.0),
        }
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows classified as a known language with a confidence of at least `min_score`.

    A text that mixes two known languages is ambiguous at one stage and scores about 0.5, so it is
    kept by default. A text that is ambiguous at both stages scores about 0.25.
    """
    predicted = with_language(docs.select(pack_row(), "text"), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predicted.filter(is_confident).select("row.*")


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalised square roots of each text's hashed 2-, 3- and 4-gram counts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
    )
    data, offsets = utf8_bytes(padded)
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        for slice_start in range(start, stop - 3, SLICE_BYTES):
            normalised = _BYTE_NORMALISATION_TABLE.take(
                data[slice_start : min(slice_start + SLICE_BYTES + 3, stop)]
            )
            # View the buffer as a four-byte sliding window with a one-byte stride.
            ngrams = np.ndarray(len(normalised) - 3, "<u4", normalised, strides=(1,))
            ngrams = ngrams[(ngrams & 0xFFFF) != 0x2020]
            hashed = (
                np.concatenate([ngrams, ngrams << 8 | 3, ngrams << 16 | 2])
                * _HASH_MULTIPLIER
            )
            counts[row] += np.bincount(
                hashed >> (32 - FEATURE_BITS), minlength=1 << FEATURE_BITS
            )
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    examples_per_class: int,
) -> np.ndarray:
    """Train one SVM per class pair and return a weight matrix with one column per SVM.

    The `examples_per_class` quota is split evenly among the languages in each class.
    """
    assignments = literal_table(
        sample.sparkSession,
        (
            (svm_id, lang, sign, -(-examples_per_class // len(class_langs)))
            for svm_id, pair in enumerate(class_pairs)
            for sign, class_langs in zip((1, -1), pair)
            for lang in class_langs
        ),
        "machine int, lang string, sign int, quota int",
    )

    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _extract_ngram_features(texts)])

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
        feature_bytes, _ = utf8_bytes(examples["features"].combine_chunks())
        features = feature_bytes.view(np.float32).reshape(len(examples), -1)
        weights = _fit_linear_svm(features, examples["sign"].to_numpy())
        return pa.table(
            {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
        )

    trained_svms = (
        sample.withColumn(
            "features", map_slices(extract_packed_features, _valid_text(), "binary")
        )
        .select("lang", "place", "features")
        .join(assignments, "lang")
        .filter(F.col("place") <= F.col("quota"))
        .groupBy("machine")
        .applyInArrow(train, "machine int, weights binary")
    )
    weight_bytes = b"".join(weights for _, weights in sorted(trained_svms.collect()))
    return (
        np.frombuffer(weight_bytes, np.float32)
        .reshape(len(class_pairs), 1 << FEATURE_BITS)
        .T
    )


def _fit_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the regularised squared hinge loss by accelerated gradient descent.

    Both classes have equal total weight. The rows are unit vectors, which bounds the curvature of
    the loss by 2.
    """
    labels = labels.astype(np.float32)
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    weighted_labels = (labels / class_sizes).astype(np.float32)
    sqrt_condition_number = ((2 + REGULARISATION) / REGULARISATION) ** 0.5
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    for _ in range(TRAINING_STEPS):
        violations = np.maximum(1 - labels * (features @ lookahead), 0)
        gradient = (
            REGULARISATION * lookahead - (weighted_labels * violations) @ features
        )
        prev_weights = weights
        weights = lookahead - gradient / (2 + REGULARISATION)
        lookahead = weights + (sqrt_condition_number - 1) / (
            sqrt_condition_number + 1
        ) * (weights - prev_weights)
    return weights
