"""A byte-level BPE tokenizer expressed as a deterministic transducer from characters to token counts.

It composes three transducers: special token matching, pre-tokenization into pieces with the byte-level split
pattern, and BPE merging within each piece. Each buffers only the input it cannot resolve without lookahead,
so a state holds just a few characters regardless of text length.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise, permutations
from typing import TypeVar

from tokenizers.pre_tokenizers import ByteLevel

Memory = TypeVar("Memory")
# (special token prefix, (current piece's character class, buffered characters), pending bytes)
State = tuple[str, tuple[str, str], bytes]

# Sentinels in the character stream. They are lone surrogates, which never occur in valid text.
END, CUT, SPECIAL = "\ud800", "\ud801", "\ud802"
# Each character class is represented by one of its members.
LETTER = "a"
DIGIT = "1"
PUNCTUATION = "!"
SPACE = " "
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_PIECE_BOUNDARY_STATE = ("", "")
START_STATE: State = ("", _PIECE_BOUNDARY_STATE, b"")

_NO_MERGE_RANK = 1 << 62
_CACHE_SIZE = 1 << 17


def _run_transducer(
    step: Callable[[Memory, str], tuple[Memory, str]], state: Memory, symbols: str
) -> tuple[Memory, str]:
    output = ""
    for symbol in symbols:
        state, step_output = step(state, symbol)
        output += step_output
    return state, output


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 up back to the non-visible Latin-1 bytes they represent in tokenizer files."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(escaped_bytes, start=256))


def validate_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer is plain byte-level BPE, the only type that is counted exactly."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    has_unsupported_options = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            inner["content"] in outer["content"]
            for inner, outer in permutations(added_tokens, 2)
        )
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or has_unsupported_options
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


class TokenTransducer:
    """The transition function for a ``tokenizer.json``. ``END`` terminates a text and resets to ``START_STATE``."""

    def __init__(self, tokenizer_file: bytes) -> None:
        config = json.loads(tokenizer_file)
        byte_decoder = _build_byte_decoder()
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        pairs = [
            tuple(part.translate(byte_decoder).encode("latin-1") for part in merge)
            for merge in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._token_starts = {
            token[:end]
            for token in map(b"".join, pairs)
            for end in range(1, len(token))
        }
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._special_starts = {
            token[:end] for token in self._specials for end in range(len(token))
        } | {""}
        self._pattern = ByteLevel(add_prefix_space=False)
        self._kind = cache(self._kind)
        self._cut = lru_cache(_CACHE_SIZE)(self._cut)
        self._known_boundaries = lru_cache(_CACHE_SIZE)(self._boundaries)

    def step(self, state: State, character: str) -> tuple[State, int]:
        """Consume one character, and return the next state and the number of tokens emitted."""
        special_prefix, piece_state, pending = state
        special_prefix, piece_state, symbols = self._cut(
            special_prefix, piece_state, character
        )
        emitted = 0
        for symbol in symbols:
            pending, n_tokens = self._merge(pending, symbol)
            emitted += n_tokens
        return (special_prefix, piece_state, pending), emitted

    def _cut(
        self, special_prefix: str, piece_state: tuple[str, str], character: str
    ) -> tuple[str, tuple[str, str], str]:
        special_prefix, symbols = self._find_special(special_prefix, character)
        return special_prefix, *_run_transducer(self._split, piece_state, symbols)

    def _find_special(self, special_prefix: str, character: str) -> tuple[str, str]:
        text = special_prefix + character
        for token in self._specials:
            if text.endswith(token):
                return "", text.removesuffix(token) + SPECIAL
        start = next(
            start
            for start in range(len(text) + 1)
            if text[start:] in self._special_starts
        )
        return text[start:], text[:start]

    def _kind(self, character: str) -> str:
        """Classify a character with the tokenizer's own pattern, whose Unicode tables may differ from Python's."""
        char_classes = (LETTER, DIGIT, PUNCTUATION)
        return next(
            (
                char_class
                for char_class in char_classes
                if len(self._pattern.pre_tokenize_str(char_class + character)) == 1
            ),
            SPACE,
        )

    def _split(
        self, piece_state: tuple[str, str], symbol: str
    ) -> tuple[tuple[str, str], str]:
        """Pre-tokenize a symbol, buffering an apostrophe that may start a contraction or a space that may start a word."""
        piece_class, buffered = piece_state
        if buffered.startswith("'"):
            text = buffered + symbol
            if text in CONTRACTIONS:
                return _PIECE_BOUNDARY_STATE, text + CUT
            if any(contraction.startswith(text) for contraction in CONTRACTIONS):
                return (piece_class, text), ""
            piece_state, output = _run_transducer(
                self._split, (PUNCTUATION, ""), text[1:]
            )
            return piece_state, "'" + output
        if symbol in (END, SPECIAL):
            return _PIECE_BOUNDARY_STATE, buffered + symbol
        char_class = self._kind(symbol)
        if char_class == SPACE:
            return (SPACE, symbol), buffered or CUT
        if buffered == " ":
            return (char_class, ""), CUT + buffered + symbol
        if char_class == piece_class:
            return piece_state, symbol
        flushed = CUT + buffered + CUT if buffered else CUT
        return (
            ((char_class, symbol), flushed)
            if symbol == "'"
            else ((char_class, ""), flushed + symbol)
        )

    def _merge(self, pending: bytes, symbol: str) -> tuple[bytes, int]:
        """Return the bytes still pending and the number of tokens that later input can no longer change.

        The token covering the next byte must start where the remainder of ``pending`` is a token prefix, and the
        bytes before that point merge independently. A boundary shared by all such candidate splits is final.
        """
        if symbol in (END, CUT, SPECIAL):
            return b"", self._known_boundaries(pending).bit_count() + (
                symbol == SPECIAL
            )
        pending += symbol.encode()
        shared_boundaries = boundaries = self._boundaries(pending)
        for start in range(len(pending)):
            if shared_boundaries and pending[start:] in self._token_starts:
                shared_boundaries &= self._known_boundaries(pending[:start])
        n_final_bytes = shared_boundaries.bit_length()
        return (
            pending[n_final_bytes:],
            (boundaries & ((1 << n_final_bytes) - 1)).bit_count(),
        )

    def _boundaries(self, piece: bytes) -> int:
        """Apply BPE merges in rank order, and return a bitmask with bit i set if a token ends at byte i."""
        get_rank = self._ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        end_bits = [1 << i for i in range(len(piece))]
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i], end_bits[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), _NO_MERGE_RANK)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), _NO_MERGE_RANK)
        return sum(end_bits)
