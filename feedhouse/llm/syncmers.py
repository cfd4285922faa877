"""Document fingerprinting with closed syncmers (Edgar, 2021), and position-aware similarity.

A k-mer (a substring of k characters) is an anchor if its s-mer with the lowest hash is its first or last.
Selection depends only on the k-mer itself, so a passage has the same anchors in every text that contains it,
and consecutive anchors are at most k - s apart. Short texts have too few of these anchors to compare, so they
also get fine-grained anchors: every character trigram. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.hashing import GOLDEN_GAMMA, mix64
from feedhouse.llm.workers import to_list_array, apply_arrow_udf, lengths_to_offsets

CHARS_PER_CHUNK = 1 << 16

# Each anchor is a 40-bit hash plus a one-byte offset from the previous anchor, which is 8 base64 characters.
_ANCHOR_BYTES, _HASH_BITS, _GAP_BITS = 6, 40, 8
# Appended when a whole text is hashed as a single anchor. Outside the Unicode code point range.
_END_SENTINEL = 0x110000
# Precedes the fine-grained anchors in a fingerprint. Not in the base64 alphabet.
_FINE_GRAINED_MARKER = "."


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _encode(positions: np.ndarray, hashes: np.ndarray) -> str:
    records = (
        hashes << _GAP_BITS | np.diff(positions, prepend=0).astype(np.uint64)
    ).astype("<u8")
    return base64.b64encode(
        records.view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES].tobytes()
    ).decode()


def _decode_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(
        -1, _ANCHOR_BYTES
    )
    padded = np.zeros((len(packed), 8), np.uint8)
    padded[:, :_ANCHOR_BYTES] = packed
    return (
        np.cumsum(packed[:, 0], dtype=np.int64),
        padded.view("<i8").ravel() >> _GAP_BITS,
    )


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of ``k`` code points by their substrings of length ``s``. Density is about 2 / (k - s + 1)."""

    k: int = 24
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k < self.s + (1 << _GAP_BITS):
            raise ValueError("s must be positive, and k larger by 1 to 255")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Encode all of a text's anchors and their positions as a string. Equal texts have equal fingerprints.

        Null or empty text gives an empty string. A text too short to contain an anchor is hashed as a single anchor.
        If half the text could be without an anchor, fine-grained anchors are added for :func:`anchor_similarity`.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [value and self._fingerprint(value) for value in texts.to_pylist()],
                pa.string(),
            )

        return apply_arrow_udf(fingerprint_batch, "string", sanitize_text(text))

    def _fingerprint(self, text: str) -> str:
        is_short = len(text) < 2 * (2 * self.k - self.s)
        return _FINE_GRAINED_MARKER.join(
            _encode(*scheme._anchors(text))
            for scheme in ([self, _FINE_GRAINED_SYNCMERS] if is_short else [self])
        )

    def _anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        positions, hashes = [], []
        for start in range(0, len(code_points) - self.k + 1, CHARS_PER_CHUNK):
            chunk = code_points[start : start + CHARS_PER_CHUNK + self.k - 1].astype(
                np.uint64
            )
            anchor_offsets = self._closed(chunk)
            positions.append(start + anchor_offsets)
            hashes.append(
                _hash_rows(sliding_window_view(chunk, self.k)[anchor_offsets])
            )
        if not any(map(len, positions)):
            return np.zeros(1, np.int64), _hash_rows(
                np.append(code_points, _END_SENTINEL).astype(np.uint64)[None]
            )
        return np.concatenate(positions), np.concatenate(hashes)

    def _closed(self, code_points: np.ndarray) -> np.ndarray:
        raw_hashes = np.zeros(len(code_points) - self.s + 1, np.uint64)
        for offset in range(self.s):
            raw_hashes = (
                raw_hashes * GOLDEN_GAMMA
                + code_points[offset : offset + len(raw_hashes)]
            )
        smer_hashes = mix64(raw_hashes)
        minima = _sliding_minimum(smer_hashes, self.k - self.s + 1)
        return np.flatnonzero(
            (smer_hashes[: len(minima)] == minima)
            | (smer_hashes[-len(minima) :] == minima)
        )


_FINE_GRAINED_SYNCMERS = Syncmers(k=3, s=2)


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    powers = np.cumprod(np.full(code_points.shape[1], GOLDEN_GAMMA))
    return mix64(code_points @ powers) >> 64 - _HASH_BITS


def decode_anchors(fingerprint: Column | str) -> Column:
    """Decode a fingerprint to an array of ``position`` (0-based, in code points) and ``hash``, to explode and join on."""

    def decode_batch(fingerprints: pa.Array) -> pa.Array:
        decoded = [
            np.stack(_decode_fingerprint(value.partition(_FINE_GRAINED_MARKER)[0]))
            for value in ["", *fingerprints.to_pylist()]
        ]
        entries = pa.StructArray.from_arrays(
            list(np.hstack(decoded)), ["position", "hash"]
        )
        return to_list_array(
            lengths_to_offsets([anchors.shape[1] for anchors in decoded[1:]]), entries
        )

    return apply_arrow_udf(
        decode_batch,
        "array<struct<position bigint, hash bigint>>",
        sanitize_text(fingerprint),
    )


def _hash_anchor_occurrences(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and hashes tagged with an occurrence index, to avoid many-to-many matches on repeats."""
    positions, hashes = _decode_fingerprint(fingerprint)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    occurrence_indices = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return positions[order], (hashes << 64 - _HASH_BITS) + occurrence_indices


def _anchor_similarity(one: str, other: str) -> float:
    if one == other:
        return 1.0
    *_, finest_common_level = zip(
        one.split(_FINE_GRAINED_MARKER), other.split(_FINE_GRAINED_MARKER)
    )
    (left_positions, left_hashes), (right_positions, right_hashes) = map(
        _hash_anchor_occurrences, finest_common_level
    )
    _, left_indices, right_indices = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    shifts, counts = np.unique(
        right_positions[right_indices] - left_positions[left_indices],
        return_counts=True,
    )
    return (
        2
        * int(counts[(counts > 1) | (shifts == 0)].sum())
        / (len(left_hashes) + len(right_hashes))
    )


def anchor_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction, from 0 to 1, of two fingerprints' anchors that match by position.

    A shared anchor matches if its shift is zero or equals another anchor's, as when a passage moves. Equal fingerprints
    score 1, even if empty, and null is treated as empty. Two short texts are compared on their fine-grained anchors.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_anchor_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return apply_arrow_udf(
        compare_batch, "double", sanitize_text(one), sanitize_text(other)
    )
