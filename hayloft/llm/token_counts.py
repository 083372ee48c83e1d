"""Exact token counts from a counting transducer, without materializing tokens.

Each text is split into chunks at fixed offsets, even mid-word, and the chunks are distributed
across the cluster. Each chunk is independently converted to a state map, and a prefix scan composes
the maps. Single-chunk texts need no composition, so they are counted without a shuffle.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.llm.expressions import text_or_empty
from hayloft.llm.transducer import START, CountingTransducer, StateMap
from hayloft.llm.workers import broadcast_model


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `running_tokens` for each input row.

    `running_tokens` holds the cumulative token count at the end of each chunk of the normalized
    text, which shows where a long document reaches a given length. Null text is treated as empty,
    a special token's name counts as one token, and rows with duplicate or null ids are preserved.
    """
    transducer = broadcast_model(docs.sparkSession, CountingTransducer(tokenizer_path))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_single_chunk = F.col("n_bytes") < chunk_chars
    unchunked_counts = _count_unchunked(texts.filter(is_single_chunk), transducer)
    chunked_counts = _count_by_chunks(
        texts.filter(~is_single_chunk), transducer, chunk_chars
    )
    n_tokens = F.element_at("running_tokens", -1).alias("n_tokens")
    return unchunked_counts.unionByName(chunked_counts).select(
        "doc_id", "n_bytes", n_tokens, "running_tokens"
    )


def prefix_scan[Item](
    items: Sequence[Item], combine: Callable[[Item, Item], Item]
) -> list[Item]:
    """Run an inclusive scan with an associative `combine`, in linear work and logarithmic depth."""
    if len(items) <= 1:
        return list(items)
    pair_prefixes = prefix_scan(list(map(combine, items[0::2], items[1::2])), combine)
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = map(combine, pair_prefixes, items[2::2])
    return prefixes


def _count_unchunked(texts: DataFrame, transducer: Broadcast) -> DataFrame:
    @F.arrow_udf("long")
    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        model = transducer.value
        counts = [model.run(START, model.prepare(text.as_py()))[1] for text in batch]
        return pa.array(counts, pa.int64())

    running_tokens = F.array(count_batch_tokens(F.make_valid_utf8("text")))
    return texts.select("doc_id", "n_bytes", running_tokens.alias("running_tokens"))


def _count_by_chunks(
    texts: DataFrame, transducer: Broadcast, chunk_chars: int
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def split_chunks(batch: pa.Array) -> pa.Array:
        prepared = (transducer.value.prepare(text.as_py()) for text in batch)
        chunks = [
            [
                text[start : start + chunk_chars]
                for start in range(0, len(text), chunk_chars)
            ]
            for text in prepared
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @F.arrow_udf("head string, tokens long, exit string")
    def build_state_maps(chunks: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            {"head": pa.string(), "tokens": pa.int64(), "exit": pa.string()}
        )
        return pa.array(
            [transducer.value.state_map(chunk.as_py()) for chunk in chunks], struct_type
        )

    @F.arrow_udf("array<long>")
    def scan_state_maps(batch: pa.Array) -> pa.Array:
        model, running_counts = transducer.value, []
        for doc_maps in batch:
            # Seed the scan with a constant map so every prefix resolves to a state and a count.
            state_maps = [
                StateMap("", 0, START),
                *(StateMap(**fields) for fields in doc_maps.as_py()),
            ]
            running_counts.append(
                [prefix.tokens for prefix in prefix_scan(state_maps, model.compose)[1:]]
            )
        return pa.array(running_counts, pa.list_(pa.int64()))

    doc_keys = ["doc_id", "n_bytes", "text_hash"]
    chunk_maps = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .select(
            *doc_keys,
            F.posexplode_outer(split_chunks(F.make_valid_utf8("text"))).alias(
                "at", "chunk"
            ),
        )
        .repartition(*doc_keys, "at")
        .select(*doc_keys, "at", build_state_maps("chunk").alias("map"))
    )
    # Duplicate rows yield identical maps, so scan them once and restore the duplicates afterwards.
    maps_by_doc = chunk_maps.groupBy(*doc_keys).agg(
        F.sort_array(F.collect_set(F.struct("at", "map"))).alias("maps"),
        F.count_if(F.col("at") == 0).cast("int").alias("copies"),
    )
    running_tokens = F.explode_outer(
        F.array_repeat(scan_state_maps("maps.map"), F.col("copies"))
    )
    return maps_by_doc.select(
        "doc_id", "n_bytes", running_tokens.alias("running_tokens")
    )
