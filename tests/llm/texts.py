"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Edge cases that tend to break text processing. Prose-like entries are intentionally garbled.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    "It's what we'll've done, 'r 'v 'l ''s !'s don'T",
    "a  b   c\n\n\nd \n e\t\tf  g  h　 i\x85j\x1ck  ",
    "ΟΔΟΣ İstanbul STRAẞE Éa é 가 ǅ",
    "数字123と漢字、😀👩‍👩‍👧 ٣½ \x00\x7f﻿",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> '<|endoftext|>s",
    "a" * 3000,
    "ab" * 700 + " " + "=" * 900,
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a three-partition documents DataFrame, with IDs from 0 unless `doc_id` is provided."""
    texts = pa.array(list(texts), pa.string())
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts, **extra_columns})
    ).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by `doc_id`, as scalars for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    """Generate synthetic text in which short words are frequent, as in natural language."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_lengths = rng.choices([1, 3, 4], [2, 2, 1], k=num_words)
    return " ".join(
        "".join(rng.choices(syllable_list, k=length)) for length in word_lengths
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of `text` with up to `num_edits` words replaced at random."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def generate_random_texts(
    seed: int, num_texts: int, fragments: list[str], max_fragments: int = 14
) -> list[str]:
    """Generate texts by concatenating 1 to `max_fragments` randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(num_texts)
    ]
