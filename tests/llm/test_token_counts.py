"""Test that the counting transducer matches the `tokenizers` library regardless of chunk boundaries."""

from itertools import accumulate
from operator import add

import pytest
from tokenizers import Tokenizer

from hayloft.llm import queries, transducer
from hayloft.llm.corpus import resolve_tokenizer_path
from hayloft.llm.token_counts import count_tokens, prefix_scan
from hayloft.llm.transducer import START, CountingTransducer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_random_texts,
    generate_prose,
)

PIECES = [
    *"' s t r e v l m d ! - . 7 É İ Σ 語 😀 tion the ing aaaa".split(),
    " ",
    "\n",
    "́",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library_count(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def machine(vocabulary) -> CountingTransducer:
    return CountingTransducer(vocabulary)


def test_counts_match_reference_tokenizer_on_random_texts(machine, library_count):
    for text in generate_random_texts(1, 4000, [*PIECES, "<|endoftext|>"]):
        assert machine.run(START, machine.prepare(text)) == (
            START,
            library_count(text),
        ), text


def test_counts_match_reference_tokenizer_across_unicode_planes(machine, library_count):
    for code_point in (
        *range(0x250),
        *range(0x250, 0xD800, 37),
        *range(0xE000, 0x32000, 97),
    ):
        text = f"a{chr(code_point)}b {chr(code_point)}!"
        assert machine.run(START, machine.prepare(text))[1] == library_count(text), hex(
            code_point
        )


def test_state_map_composition_is_associative_and_matches_unsplit_text(machine):
    text = machine.prepare("We'll internationalise  it's 12 ''re naïve!!")
    expected = machine.run(START, text)
    for first_split in range(len(text)):
        for second_split in range(first_split, len(text), 3):
            a, b, c = map(
                machine.state_map,
                (
                    text[:first_split],
                    text[first_split:second_split],
                    text[second_split:],
                ),
            )
            composed = machine.compose(machine.compose(a, b), c)
            assert composed == machine.compose(a, machine.compose(b, c))
            assert machine.apply(composed, START) == expected


def test_transition_cache_eviction_preserves_counts(
    vocabulary, library_count, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 20)
    machine = CountingTransducer(vocabulary)
    text = generate_prose(1, 300)
    assert machine.run(START, machine.prepare(text))[1] == library_count(text)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 13])
def test_prefix_scan_returns_all_prefixes_in_order(size):
    letters = list("abcdefghijklm"[:size])
    assert prefix_scan(letters, add) == list(accumulate(letters))


@pytest.mark.parametrize("chunk_chars", [7, 32_768])
def test_counts_are_independent_of_chunk_size(
    spark, vocabulary, library_count, chunk_chars
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2, 100, PIECES),
        generate_prose(3, 3 * chunk_chars // 2),
    ]
    counts_df = count_tokens(make_documents(spark, texts), vocabulary, chunk_chars)
    expected = [(len((text or "").encode()), library_count(text)) for text in texts]
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_preserves_rows_with_duplicate_and_null_ids(spark, vocabulary):
    texts = ["one two three", "one two three", "one two six 7", "one two three"]
    docs_df = make_documents(
        spark, texts, doc_id=[1, 1, 1, None], n_tokens=["clash"] * 4
    )
    counts_df = count_tokens(docs_df, vocabulary, chunk_chars=8).select(
        "doc_id", "running_tokens"
    )
    actual = sorted(map(tuple, counts_df.collect()), key=str)
    assert actual == [(1, [2, 3]), (1, [2, 3]), (1, [2, 4]), (None, [2, 3])]


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_query_flags_documents_over_token_limit(
    spark, sample_dir, sample_docs, library_count
):
    expected_counts = [
        library_count(text) for text in collect_by_id(sample_docs, "text")
    ]
    actual = collect_by_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == [(count, count > 2048) for count in expected_counts]
