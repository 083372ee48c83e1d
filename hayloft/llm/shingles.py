"""64-bit word shingle hashes and a lossless prefix filter for near-duplicate candidates."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.workers import (
    map_slices,
    hash_strings,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    split_words,
)
from hayloft.scratch import Workspace

# Each prefix covers the shingles a near-duplicate may lack, plus 1/SCREEN_MARGIN of the set.
SCREEN_MARGIN = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, ignoring ASCII case.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    row_indices, word_indices, vocabulary = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross document boundaries.
    word_hashes = np.zeros(len(row_indices) + width * (len(texts) + 1), np.uint64)
    word_hashes[np.arange(len(row_indices)) + width * row_indices] = hash_strings(
        vocabulary
    )[word_indices]
    hashes = np.zeros(len(word_hashes) - width, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = lengths_to_offsets(word_counts + width)
    signed_hashes = hashes.view(np.int64)
    return [
        _sorted_distinct(signed_hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def shingle_set(text: Column, width: int) -> Column:
    """Return a struct of a non-null text's `shingles` and a 128-bit `digest` of that set."""

    def build_structs(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [_to_list_array(sets), digests], ["shingles", "digest"]
        )

    return map_slices(build_structs, text, "shingles array<long>, digest binary")


def screen_candidates(
    workspace: Workspace, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return `n_shingles` and `may_link` (false only if no near-duplicate can exist) per `doc_id`.

    Uses prefix filtering with shingles ordered by hash. A near-duplicate lacks at most a fraction
    `1 - similarity` of a set, so the first k shingles that a pair shares fall within a prefix of
    that fraction of either set plus k. Each document therefore emits postings only for its prefix,
    and k of them must also appear in other prefixes. This prunes most of a corpus while shuffling
    less than a third of its shingles.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                sets = shingle_sets(batch["text"][row_slice], width)
                yield _build_prefix_postings(
                    batch["doc_id"][row_slice], sets, similarity
                )
        release_memory()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, needed long, posted array<long>"
    postings = workspace.keep(texts.mapInArrow(emit_postings, schema))
    # A slice emits each shingle once, so even the most frequent has one row per thousand documents.
    shingle_window = Window.partitionBy("shingle").orderBy("shingle")
    adjacent_doc_id = F.coalesce(
        F.lag("doc_id").over(shingle_window), F.lead("doc_id").over(shingle_window)
    )
    matches = (
        postings.select("doc_id", F.explode("posted").alias("shingle"))
        .select("doc_id", adjacent_doc_id.alias("neighbour"))
        .filter(F.col("neighbour").isNotNull())
        .select("doc_id", F.lit(1).alias("found"))
    )
    is_candidate = (F.count("found") >= F.min("needed")) & (F.max("n_shingles") > 0)
    candidate_flags = workspace.keep(
        postings.drop("posted")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), is_candidate.alias("may_link"))
    )
    workspace.release(postings)
    return candidate_flags


def _build_prefix_postings(
    doc_ids: pa.Array, sets: list[np.ndarray], similarity: Fraction
) -> pa.RecordBatch:
    """Build postings for each set's prefix, counting matches within the slice locally."""
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    prefix_lengths = np.minimum(sizes, sizes - min_overlap + sizes // SCREEN_MARGIN + 1)
    prefix_shingles = np.concatenate(
        [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
    )
    doc_indices = np.repeat(np.arange(len(sets)), prefix_lengths)
    # Codes are numbered in order of appearance, so a first occurrence raises the running maximum.
    codes = pa.array(prefix_shingles).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    local_matches = np.bincount(
        doc_indices[np.bincount(codes)[codes] > 1], minlength=len(sets)
    )
    offsets = lengths_to_offsets(
        np.bincount(doc_indices[is_first], minlength=len(sets))
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            # Use the margin of the smallest possible near-duplicate as a lower bound.
            "needed": min_overlap // SCREEN_MARGIN + 1 - local_matches,
            "posted": pa.ListArray.from_arrays(offsets, prefix_shingles[is_first]),
        }
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(shingles) for shingles in sets])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets))
