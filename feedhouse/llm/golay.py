"""Fuzzy hash keys from the perfect binary Golay code. Fingerprints within Hamming distance 2 always share a key.

Every 23-bit word decodes to the nearest of 4,096 codewords. Its one-bit neighbors decode to the same codeword or
to one of five others, so a word has at most six nearby codeword indices.

A 64-bit fingerprint is split into three segments, so two bit flips leave at least one segment unchanged. A key
combines one exact segment with a codeword index for each of the other two. Two fingerprints at distance 2 have a
common one-bit neighbor, and both generate a key from that neighbor's pair of nearest codeword indices.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 2
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_NUM_NEARBY_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks for its nearby codewords. The nearest one's mask comes first and pads the row."""
    bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    nearest_masks = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbor_masks = (
        bit_masks
        ^ nearest_masks[_compute_syndromes(nearest_masks[:, None] ^ bit_masks)]
    )
    rows = (
        list(dict.fromkeys([nearest, *neighbors]))
        for nearest, neighbors in zip(nearest_masks.tolist(), neighbor_masks.tolist())
    )
    return np.array(
        [row + row[:1] * (_NUM_NEARBY_CODEWORDS - len(row)) for row in rows]
    )


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: the nearest codeword, then those of its one-bit neighbors."""
    return (
        words[:, None] ^ _build_correction_table()[_compute_syndromes(words)]
    ) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct keys per 64-bit fingerprint (at most 33) and a flat array of those keys."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    indices = [nearby_codeword_indices(segment) for segment in segments]
    keys = []
    for segment_id, segment in enumerate(segments):
        prefix = (segment_id << WORD_BITS | segment[:, None]) << 2 * INDEX_BITS
        left = indices[segment_id - 2] << INDEX_BITS
        right = indices[segment_id - 1]
        keys += [prefix | left | right[:, :1], prefix | left[:, :1] | right]
    keys = np.sort(np.hstack(keys))
    is_distinct = np.diff(keys, prepend=-1) != 0
    return is_distinct.sum(axis=1), keys[is_distinct]
