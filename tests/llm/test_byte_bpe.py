"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the input."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from hayloft.llm import byte_bpe, queries
from hayloft.llm.byte_bpe import PIECE, BacktrackingEncoder, Codec, read_ranks
from hayloft.llm.corpus import resolve_tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_random_texts,
    generate_prose,
)

PIECES = [*"' s ll a e th ing 0 00 = . é — 語 😀".split(), *" \n\t\x1c\x85  ", "  "]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file() -> str:
    return resolve_tokenizer_path(queries.ENCODING_VOCABULARY)


@pytest.mark.parametrize(
    "name", [queries.ENCODING_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_on_random_texts(name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    code_points = (
        *range(0x250),
        *range(0x250, 0xD800, 37),
        *range(0xE000, 0x10000, 97),
    )
    texts = [
        *generate_random_texts(1, 6000, PIECES),
        *(f"a{chr(code_point)} {chr(code_point)}1" for code_point in code_points),
    ]
    codec = Codec(ranks)
    encoded = codec.encode(pa.array(texts))

    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_merge_rank_takes_precedence_over_longest_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    assert BacktrackingEncoder(ranks).encode("abc") == [ord("a"), 256]


def test_encoding_scales_linearly_with_word_length(rank_file):
    encoder = BacktrackingEncoder(read_ranks(rank_file))

    def count_comparisons(length: int) -> int:
        encoder.compatible.cache_clear()
        encoder.encode(generate_prose(1, length).replace(" ", "")[:length])
        hits, misses, *_ = encoder.compatible.cache_info()
        return hits + misses

    assert count_comparisons(40_000) < 11 * count_comparisons(4000)


def test_round_trip_preserves_edge_case_and_long_texts(spark, rank_file):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(2, 2000) * 200]
    docs_df = make_documents(spark, texts, token_ids=["clash"] * len(texts))
    round_trip_df = byte_bpe.with_decoded_bytes(
        byte_bpe.with_token_ids(docs_df, rank_file), rank_file
    )
    encode = make_tiktoken_encoding(read_ranks(rank_file)).encode_ordinary
    expected = [(encode(text or ""), (text or "").encode()) for text in texts]

    assert collect_by_id(round_trip_df, "token_ids", "decoded") == expected
    assert (
        collect_by_id(
            byte_bpe.with_round_trip(docs_df, rank_file), "token_ids", "decoded"
        )
        == expected
    )


def test_invalid_token_ids_decode_to_null(spark, rank_file):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [10**6], [127]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_id(
        byte_bpe.with_decoded_bytes(encoded_df.coalesce(1), rank_file), "decoded"
    )
    assert decoded == [b"ab", b"", None, None, None, None, b"\xc3"]


def test_round_trip_handles_empty_input(spark, rank_file):
    assert (
        byte_bpe.with_round_trip(make_documents(spark, []), rank_file).collect() == []
    )


def test_query_hashes_token_ids_and_bytes_in_single_pass(
    spark, sample_dir, sample_docs, rank_file
):
    encode = make_tiktoken_encoding(read_ranks(rank_file)).encode_ordinary

    def build_expected_row(text: str) -> tuple:
        serialized_ids = " ".join(map(str, encode(text)))
        return len(encode(text)), *(
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text)
        )

    result_df = queries.bpe_round_trip(spark, sample_dir)
    expected = list(map(build_expected_row, collect_by_id(sample_docs, "text")))

    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(result_df)


def test_word_cache_eviction_preserves_token_ids(rank_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_WORDS", 20)
    ranks = read_ranks(rank_file)
    codec = Codec(ranks)
    reference_encoding = tiktoken.Encoding(
        "", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    for text in [
        "",
        *(f"{generate_prose(seed % 7, 60)} {'x' * 40}" for seed in range(20)),
        "",
    ]:
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_encoding.encode_ordinary(text)
        ]
        assert len(codec._memo.words) <= 20
