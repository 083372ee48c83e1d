"""Byte-level BPE encoding and decoding using a merge rank file.

The encoder never applies merges to the text directly. A token sequence is the BPE encoding of its
bytes if and only if every adjacent pair is *compatible*, meaning that the pair's bytes encode to
those same two tokens. The encoder therefore takes the longest token at each position, found in
one Aho-Corasick pass, and backtracks to shorter ones until adjacent tokens are compatible. No
position is entered twice, so the running time is linear even for a megabyte without whitespace.

Bytes are represented as Latin-1 strings throughout, because the automaton operates on strings.
"""

import base64
import string
from array import array
from collections.abc import Mapping
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.llm.expressions import text_or_empty
from hayloft.llm.workers import (
    map_slices,
    lengths_to_offsets,
    broadcast_model,
    utf8_bytes,
)

# Pre-tokenization pattern. Merges never cross pre-token boundaries.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limits keep each worker's caches at about 30 MB.
MEMO_PAIRS = 1 << 16
MEMO_WORDS = 340_000
MEMO_WORD_BYTES = 32

_ASCII, _BLANK, _LETTER, _MAYBE_BLANK, _WIDE = range(5)
_BYTE_KINDS = np.repeat(np.array([_ASCII, _WIDE], np.uint8), 128)
_BYTE_KINDS[list(string.whitespace.encode())] = _BLANK
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
# UTF-8 lead bytes of non-ASCII whitespace characters.
_BYTE_KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_BLANK


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64 token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def with_token_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add `token_ids`, the BPE encoding of each full text, without a shuffle.

    Null or empty text produces no tokens. Special token strings are encoded as ordinary text.
    """
    codec = broadcast_model(docs.sparkSession, Codec(read_ranks(rank_file)))
    encoded = map_slices(
        lambda texts: codec.value.encode(texts), text_or_empty(), "array<int>"
    )
    return docs.withColumn("token_ids", encoded)


def with_round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Like `with_token_ids` followed by `with_decoded_bytes`, using one worker instead of two."""
    codec = broadcast_model(docs.sparkSession, Codec(read_ranks(rank_file)))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    schema = "token_ids array<int>, decoded binary"
    result_df = docs.withColumn(
        "decoded", map_slices(round_trip, text_or_empty(), schema)
    )
    return result_df.withColumns(
        {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    )


def with_decoded_bytes(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded`, the bytes decoded from `token_ids`.

    The column is binary because a slice of an encoding may not end on a character boundary. It is
    null for a null array and for an array that contains a null or unknown id.
    """
    codec = broadcast_model(encoded_df.sparkSession, Codec(read_ranks(rank_file)))

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.value.decode(token_ids)

    return encoded_df.withColumn("decoded", decode("token_ids"))


class Codec:
    """Encodes and decodes Arrow columns. Lookup tables are built lazily on the worker."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids. Only uncached words are processed in Python."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = _find_pretoken_boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, word_offsets = utf8_bytes(
            self._memo.packed_ids(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[boundaries.searchsorted(text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @cached_property
    def _memo(self) -> "_WordMemo":
        return _WordMemo(BacktrackingEncoder(self.ranks))


def _find_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that are pre-token boundaries in any context. Others may be missed."""
    byte_kinds = _BYTE_KINDS[data]
    left_kinds = byte_kinds[:-1]
    right_kinds = byte_kinds[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_non_whitespace = (
        (right_kinds != _BLANK) & (right_kinds != _MAYBE_BLANK) & ~is_boundary[1:-1]
    )
    is_last_whitespace = (left_kinds == _BLANK) & precedes_non_whitespace
    is_boundary[1:-1] |= (left_kinds == _LETTER) & (right_kinds <= _BLANK)
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & (data[:-1] != ord(" "))
    return np.flatnonzero(is_boundary)


class _WordMemo:
    """Cache of token ids by word, stored in Arrow arrays to use a quarter of a dict's memory."""

    def __init__(self, encoder: "BacktrackingEncoder"):
        self.encoder = encoder
        self.words = self.ids = pa.array([], pa.large_binary())

    def packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, packed as 32-bit integers."""
        # Look up cached words in the batch, not the reverse, to build the smaller hash table.
        batch_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        take_indices = np.full(len(distinct_words), -1)
        take_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._encode, new_words.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        packed = pa.concat_arrays([self.ids, new_ids]).take(take_indices)
        self._remember(new_words, new_ids)
        return packed

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to be seen first, so a full cache evicts its newest entries.
        num_retained = (
            MEMO_WORDS * 3 // 4 if len(self.words) >= MEMO_WORDS else len(self.words)
        )
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MEMO_WORD_BYTES
        )
        added_indices = cacheable_indices[: MEMO_WORDS - num_retained]
        self.words = pa.concat_arrays(
            [self.words[:num_retained], words.take(added_indices)]
        )
        self.ids = pa.concat_arrays([self.ids[:num_retained], ids.take(added_indices)])

    def _encode(self, word: bytes) -> bytes:
        ids = array("i")
        for pretoken in PIECE.findall(word.decode(errors="replace")):
            ids.extend(self.encoder.encode(pretoken.encode().decode("latin-1")))
        return ids.tobytes()


class BacktrackingEncoder:
    """Encodes a single pre-token, given as a Latin-1 string."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.rank = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self.rank for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        # Maps each token to the merge pair that produces it. Unreachable tokens have no entry.
        self.halves: dict[str, tuple[str, str] | None] = dict.fromkeys(
            map(chr, range(256))
        )
        for token in sorted(self.rank, key=self.rank.get):
            self._find_halves(token)
        self.shorter = {
            token: self._longest_proper_prefix(token) for token in self.halves
        }
        self.automaton = ahocorasick.Automaton()
        for token in self.halves:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible = lru_cache(MEMO_PAIRS)(self._stay_apart)

    def encode(self, pretoken: str) -> list[int]:
        """Return the token ids that merging the pre-token's bytes in rank order would produce."""
        if pretoken in self.rank:
            return [self.rank[pretoken]]
        longest_matches = [""] * (len(pretoken) + 1)
        for end_index, token in self.automaton.iter(pretoken):
            longest_matches[end_index + 1 - len(token)] = token
        tokens, position, token = [], 0, longest_matches[0]
        dead_ends = bytearray(len(longest_matches))
        while position < len(pretoken):
            if not token:
                dead_ends[position] = True
                position -= len(tokens[-1])
                token = self.shorter[tokens.pop()]
            elif dead_ends[position + len(token)] or (
                tokens and not self.compatible(tokens[-1], token)
            ):
                token = self.shorter[token]
            else:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
        return [self.rank[token] for token in tokens]

    def _stay_apart(self, left: str, right: str, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between the tokens.

        Undoes the tokens' merges in reverse order. At each step, the pair at the boundary must
        not have a merge that would have taken priority. Equal ranks merge left to right.
        """
        while self.rank.get(left + right, inf) >= rank_limit:
            left_pair = self.halves[left]
            right_pair = self.halves[right]
            if left_pair and (not right_pair or self.rank[left] > self.rank[right]):
                rank_limit, left = self.rank[left], left_pair[1]
            elif right_pair:
                rank_limit = self.rank[right] + 1
                right = right_pair[0]
            else:
                return True
        return False

    def _find_halves(self, token: str) -> None:
        for split_index in range(1, len(token)):
            left = token[:split_index]
            right = token[split_index:]
            both_reachable = left in self.halves and right in self.halves
            if both_reachable and self._stay_apart(left, right, self.rank[token]):
                self.halves[token] = left, right
                return

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self.halves), "")
