"""Document quality scoring with a k-nearest-neighbours classifier.

Documents are compared in a latent semantic space spanned by the leading singular vectors of a
labelled sample's TF-IDF matrix. The sample vectors are broadcast, and each document is compared
with all of them by block matrix multiplication, so the neighbour search is exact.

The features cover word shape and repetition as well as the words themselves, since low-quality
text often uses the same vocabulary as high-quality text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.llm.expressions import broadcast_if_small, text_or_empty
from hayloft.llm.sampling import sample_per_class
from hayloft.llm.workers import (
    map_slices,
    hash_strings,
    broadcast_model,
    split_words,
    ship_library,
    utf8_bytes,
)
from hayloft.scratch import Workspace

WORD_TERMS = 640
# A word's shape encodes which of these character classes it contains and whether it is short.
SHAPE_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    ".,;:".__contains__,
    "!?".__contains__,
)
SHAPE_TERMS = 4 << len(SHAPE_CLASSES)
# The last two terms count first occurrences and repeats of word bigrams within the text.
TERMS = WORD_TERMS + SHAPE_TERMS + 2
BLOCK_ROWS = 256


def _shape_bit(byte: int) -> int:
    matching_classes = (
        index for index, predicate in enumerate(SHAPE_CLASSES) if predicate(chr(byte))
    )
    return 0 if byte > 127 else 2 << next(matching_classes, len(SHAPE_CLASSES))


_SHAPE_BITS = np.array([_shape_bit(byte) for byte in range(256)], np.uint8)


class QualityModel(NamedTuple):
    """A k-NN model: a term-to-latent-space `projection`, training `vectors` and their `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted fraction of each text's nearest neighbours labelled 1."""
        scores = np.zeros(len(texts))
        if not (k := min(self.neighbours, len(self.labels))):
            return scores
        embeddings = _normalise_rows(_term_frequencies(texts) @ self.projection)
        for start in range(0, len(texts), BLOCK_ROWS):
            similarities = embeddings[start : start + BLOCK_ROWS] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            similarities *= similarities >= np.maximum(kth_similarity, 0)
            total_weight = np.maximum(similarities.sum(axis=1), 1e-9)
            scores[start : start + BLOCK_ROWS] = (
                similarities @ self.labels / total_weight
            )
        return scores.round(4)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    dimensions: int = 32,
    neighbours: int = 9,
) -> QualityModel:
    """Train on the full text of at most `sample_size` labelled documents.

    `labels` has a `doc_id` and a `quality` of 0 or 1; other values, including null, are ignored.
    Rows are deduplicated by id, keeping the lowest label and the text that sorts first.
    """
    labelled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )

    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _term_frequencies(texts)])

    ship_library(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        # Sample all rows as a single class to preserve the label distribution.
        labelled = workspace.keep(labelled.withColumn("everything", F.lit(True)))
        sampled_labels = sample_per_class(labelled, "everything", sample_size).select(
            "doc_id", "quality"
        )
        sample = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast_if_small(sampled_labels, sample_size), "doc_id")
            .groupBy("doc_id", "quality")
            .agg(F.min("text").alias("text"))
            .withColumn(
                "terms", map_slices(extract_packed_features, F.col("text"), "binary")
            )
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
    tf = (
        utf8_bytes(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, TERMS)
    )
    idf = (1 + np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0)))).astype(np.float32)
    tfidf = _normalise_rows(tf * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, TERMS - min(dimensions, len(tf)) :]
    train_labels = sample["quality"].to_numpy().astype(np.float32)
    return QualityModel(
        projection, _normalise_rows(tf @ projection), train_labels, neighbours
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 without a shuffle, using the full text as the only input.

    All neighbours tied for k-th place are included. A text scores 0 if it is null, has no words or
    is not similar to any labelled document.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score = map_slices(
        lambda texts: pa.array(model_broadcast.value.score(texts)),
        text_or_empty(),
        "double",
    )
    return docs.withColumn("score", score)


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's frequency (its count over the text's word count)."""
    rows, word_ids, vocabulary = split_words(texts)
    data, offsets = utf8_bytes(vocabulary)
    shapes = np.bitwise_or.reduceat(_SHAPE_BITS[data], offsets[:-1]) | (
        np.diff(offsets) <= 3
    )
    word_buckets = (hash_strings(vocabulary) % WORD_TERMS).astype(np.int64)
    flat_indices = (
        np.stack([word_buckets, WORD_TERMS + shapes.astype(np.int64)])[:, word_ids]
        + rows * TERMS
    )
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * TERMS).reshape(
        -1, TERMS
    )
    # Slices with multiple texts are small, so a row index and two word ids fit in 64 bits.
    base = max(len(vocabulary), 1)
    bigrams = np.sort(
        ((rows[1:] * base + word_ids[:-1]) * base + word_ids[1:])[rows[1:] == rows[:-1]]
    )
    doc_lengths = np.bincount(rows, minlength=len(texts))
    counts[:, -1] = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // base**2, minlength=len(texts)
    )
    counts[:, -2] = doc_lengths - counts[:, -1]
    return np.sqrt(counts / np.maximum(doc_lengths, 1)[:, None], dtype=np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
