"""Utilities to distribute code and models to Python workers and process text in bounded slices."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import hayloft
from hayloft.scratch import create_scratch_folder
from hayloft.sources.filesystem import write_file

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on workers, regardless of where the application was launched."""
    sc = spark.sparkContext
    package_dir = Path(hayloft.__file__).parent
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    archive_path = (
        f"{create_scratch_folder(spark, 'code')}/hayloft-{uuid.uuid4().hex}.zip"
    )
    write_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_contexts.add(sc)


def broadcast_model[Model](spark: SparkSession, model: Model) -> "Broadcast[Model]":
    """Broadcast a fixed-size model. Workers reuse the model and its caches across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices so that working memory is independent of the batch size.

    A slice has at most `SLICE_ROWS` rows and `max_bytes` bytes. A larger text gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply `func` to a non-null text column, streaming results back one slice at a time."""

    def process_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for row_slice in iter_slices(texts, SLICE_BYTES // 2):
            yield func(texts[row_slice])
        release_memory()

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(process_batch, batches))
        release_memory()

    return apply(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns each word's row index, each word's dictionary index, and the dictionary of unique words.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
