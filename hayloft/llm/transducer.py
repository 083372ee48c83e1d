"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer reads one character at a time. A state encodes the kind of the current pre-token and
the trailing bytes whose token boundaries are still ambiguous. Each transition emits the number of
tokens that the character finalizes. Lowercasing, pre-tokenization and BPE merging all happen when a
transition is compiled, so counting costs one table lookup and one addition per character.

Transitions are compiled lazily, since real text reaches only a small fraction of the states.
"""

import json
import re
import unicodedata
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, normalizers, pre_tokenizers

# The pre-tokenization regex that the state kinds below implement. Other tokenizers are rejected.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
CONTRACTION_STARTS = {"'", "'r", "'v", "'l"}

# A state is encoded as its kind followed by its pending bytes. Between pre-tokens it is `START`.
SPACE = " "
DIGIT = "D"
LETTER = "L"
SYMBOL = "S"
CONTRACTION = "C"
START = SPACE

# Once the transition table reaches this size, it is cleared before the next transition is compiled.
MAX_TRANSITIONS = 400_000
MEMO_ENTRIES = 1 << 17

# Vocabulary files map these bytes to the same code point, and all others to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_BYTE_SPELLING = {byte: 0x100 + index for index, byte in enumerate(_HIDDEN_BYTES)}


class StateMap(NamedTuple):
    """A text chunk's mapping from any entry state to an exit state and a token count.

    Whitespace resets every state to `START`, so all runs converge at the first whitespace
    character. The map stores the text through that character as `head`, plus the `tokens` and
    `exit` state of the remainder. Without whitespace, `head` is the whole chunk and `exit` is None.
    """

    head: str
    tokens: int
    exit: str | None


class CountingTransducer:
    """Token counter that matches the `tokenizers` library on the same file, with no tokens added."""

    def __init__(self, tokenizer_file: str):
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        self.word_end = model["end_of_word_suffix"]
        self.merge_ranks = {
            " ".join(pair): rank for rank, pair in enumerate(model["merges"])
        }
        special = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self.special_tokens = re.compile(
            "|".join(map(re.escape, reversed(special))) or "(?!)"
        )
        self._states: dict[str, dict] = {}
        self._transitions = 0

    def prepare(self, text: str) -> str:
        """Preprocess a full text: replace special tokens, normalize to NFC and append a space."""
        # Like a digit, a special token counts as one token and ends the preceding pre-token.
        text = self.special_tokens.sub("0", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text + " "

    def run(self, state: str, text: str) -> tuple[str, int]:
        """Consume prepared text from `state` and return the final state and the token count."""
        row, total = self._row(state), 0
        for char in text:
            try:
                row, emitted = row[char]
            except KeyError:
                row, emitted = self._compile(row, char)
            total += emitted
        return row[""], total

    def state_map(self, chunk: str) -> StateMap:
        """Build the state map for any chunk of prepared text, independently of earlier chunks."""
        whitespace = re.search(r"[ \t-\r]", chunk)
        if not whitespace:
            return StateMap(chunk, 0, None)
        state, token_count = self.run(START, chunk[whitespace.end() :])
        return StateMap(chunk[: whitespace.end()], token_count, state)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. Composition is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        state, token_count = self.apply(second, first.exit)
        return StateMap(first.head, first.tokens + token_count, state)

    def apply(self, state_map: StateMap, state: str) -> tuple[str, int]:
        """Apply a state map to `state`. Equivalent to calling `run` on the original chunk."""
        state, token_count = self.run(state, state_map.head)
        return state_map.exit or state, token_count + state_map.tokens

    def _row(self, state: str) -> dict:
        """Return a state's transitions, keyed by character. The empty key holds the state name."""
        return self._states.get(state) or self._states.setdefault(state, {"": state})

    def _compile(self, row: dict, char: str) -> tuple[dict, int]:
        state, total = row[""], 0
        if self._transitions >= MAX_TRANSITIONS:
            for stale_row in self._states.values():
                stale_row.clear()
            self._states, self._transitions = {}, 0
        for kind, char_bytes in self._lowered(char):
            state, emitted = self._step(state, kind, char_bytes)
            total += emitted
        row[char] = self._row(state), total
        self._transitions += 1
        return row[char]

    def _step(self, state: str, kind: str, char_bytes: str) -> tuple[str, int]:
        state_kind, pending = state[0], state[1:]
        if state_kind == CONTRACTION:
            if pending + char_bytes in CONTRACTIONS:
                return START, self._word_tokens(pending + char_bytes)
            if pending + char_bytes in CONTRACTION_STARTS:
                return state + char_bytes, 0
            if pending == "'":
                return self._step(SYMBOL + pending, kind, char_bytes)
            state, emitted = self._step(LETTER + pending[1:], kind, char_bytes)
            return state, emitted + 1
        if state_kind == kind != SPACE:
            return self._settle(kind, pending + char_bytes)
        emitted = self._word_tokens(pending)
        if kind in (SPACE, DIGIT):
            return START, emitted + (
                self._word_tokens(char_bytes) if kind == DIGIT else 0
            )
        return (CONTRACTION if char_bytes == "'" else kind) + char_bytes, emitted

    def _settle(self, kind: str, pending: str) -> tuple[str, int]:
        """Emit the leading tokens that no continuation of the pre-token can change.

        The token containing the last byte must start at an offset where the rest of `pending` is
        a prefix of some token, and the bytes before that offset encode as they would in isolation.
        A token is final once it is the first token for every such offset.
        """
        emitted = 0
        while pending not in self._token_starts:
            offsets = [
                i for i in range(1, len(pending)) if pending[i:] in self._token_starts
            ]
            lengths = {self._first_token_length(pending[:i]) for i in offsets}
            if len(lengths) > 1:
                break
            pending, emitted = pending[lengths.pop() :], emitted + 1
        return kind + pending, emitted

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            ranks = [
                self.merge_ranks.get(f"{a} {b}", inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    @cached_property
    def _first_token_length(self):
        return lru_cache(MEMO_ENTRIES)(
            lambda prefix: len(self._merged(list(prefix))[0])
        )

    @cached_property
    def _word_tokens(self):
        return lru_cache(MEMO_ENTRIES)(
            lambda tail: (
                len(self._merged([*tail[:-1], tail[-1] + self.word_end])) if tail else 0
            )
        )

    @cached_property
    def _token_starts(self) -> set[str]:
        tokens = {
            merge.replace(" ", "").removesuffix(self.word_end)
            for merge in self.merge_ranks
        }
        tokens.update(chr(_BYTE_SPELLING.get(byte, byte)) for byte in range(256))
        return {
            token[:length] for token in tokens for length in range(1, len(token) + 1)
        }

    @cached_property
    def _lowered(self):
        """Cached function that lowercases a character into (kind, byte-level encoding) pairs.

        Delegates to `tokenizers`, whose Unicode tables may differ from this interpreter's.
        """
        lower = normalizers.Lowercase().normalize_str
        classes = {SPACE: r"\s", DIGIT: r"\p{N}", LETTER: r"\p{L}"}
        splitters = {
            kind: pre_tokenizers.Split(Regex(p), "removed")
            for kind, p in classes.items()
        }

        def classify_and_encode(char: str) -> tuple[str, str]:
            kinds = (
                k
                for k, splitter in splitters.items()
                if not splitter.pre_tokenize_str(char)
            )
            char_bytes = char.encode().decode("latin-1").translate(_BYTE_SPELLING)
            return next(kinds, SYMBOL), char_bytes

        return lru_cache(MEMO_ENTRIES)(
            lambda char: [*map(classify_and_encode, lower(char))]
        )


def _validate_tokenizer_definition(definition: dict) -> None:
    normalizer_steps = (definition["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer_steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        [step["type"] for step in normalizer_steps] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0]["pattern"] == {"Regex": SPLIT_PATTERN}
        and definition["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with word ends can be compiled."
        )
