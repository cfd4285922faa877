"""Byte-level BPE encoding and decoding with tiktoken and a local rank file. Requires no shuffle."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column

from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.workers import (
    to_list_array,
    flatten_list_array,
    apply_arrow_udf,
    lengths_to_offsets,
)

# Pre-tokenisation pattern. Merges apply within each match: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Context-independent pre-token boundaries: before whitespace, and before punctuation that follows a letter or digit.
SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)
SEGMENT_CHARS = 1 << 15

_NO_SPLIT_PATTERN = r"(?s).+"
_EMPTY_TOKEN_IDS = np.empty(0, np.uint32)


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = filter(None, map(bytes.split, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_segments(text: str, length: int = SEGMENT_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``length`` characters."""
    start = 0
    while start + length < len(text) and (
        boundary := SAFE_BOUNDARY_PATTERN.search(text, start + length)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _to_numpy_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0))
    return np.split(flatten_list_array(id_lists), end_offsets)[:-1]


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokeniser. The vocabulary is serialised with the tasks, so executors do not need the rank file.

    Special token strings are encoded as ordinary text. ``segment_chars`` only limits how much of a long text
    is encoded at once and does not affect the token ids.
    """

    rank_file: bytes = field(repr=False)
    segment_chars: int = SEGMENT_CHARS

    @classmethod
    def load(
        cls, path: str | Path, segment_chars: int = SEGMENT_CHARS
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` file containing one base64-encoded token and its rank per line."""
        if segment_chars < 1:
            raise ValueError("segment_chars must be positive")
        return cls(Path(path).read_bytes(), segment_chars)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as an array of token ids. Null or empty text yields an empty array."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = [
                np.concatenate(list(self._encode(value))) for value in texts.to_pylist()
            ]
            return to_list_array(
                lengths_to_offsets(list(map(len, ids))),
                np.concatenate([_EMPTY_TOKEN_IDS, *ids]).view(np.int32),
            )

        return apply_arrow_udf(
            encode_batch, "array<int>", sanitize_text(text), once=True
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null is treated as an empty array.

        An out-of-vocabulary id fails the job.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self._splitting.decode_bytes(ids.tolist())
                    for ids in _to_numpy_arrays(id_lists)
                ],
                pa.binary(),
            )

        return apply_arrow_udf(decode_batch, "binary", token_ids)

    def _encode(self, text: str) -> Iterator[np.ndarray]:
        for segment in split_segments(text, self.segment_chars):
            if len(segment) <= 2 * self.segment_chars:
                yield self._splitting.encode_to_numpy(segment)
            else:
                # Pre-tokenise here, because tiktoken's regex engine overflows its stack on a very long pre-token.
                yield from map(
                    self._merging.encode_to_numpy, regex.findall(SPLIT_PATTERN, segment)
                )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return _load_encoding(self.rank_file, SPLIT_PATTERN)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return _load_encoding(self.rank_file, _NO_SPLIT_PATTERN)


def pack_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the binary format of a training shard."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [ids.astype("<u4").tobytes() for ids in _to_numpy_arrays(id_lists)],
            pa.binary(),
        )

    return apply_arrow_udf(pack_batch, "binary", token_ids)
