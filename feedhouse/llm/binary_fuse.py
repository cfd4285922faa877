"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys, with vectorised construction and lookup.

It uses about 18 bits per key, with no false negatives and a false positive rate of 1 in 65,536.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from feedhouse.llm.hashing import mix64

_ARITY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class BinaryFuseFilter:
    """Maps each key to one slot in each of three consecutive segments. A member's slots XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        """Build a filter from unsigned keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Use the sizing from the paper, for which construction succeeds with almost any seed.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), _ARITY)
        candidates = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, "<u2"))
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        length = self.segment_length
        first = (hashes >> 32) * (len(self.slots) - (_ARITY - 1) * length) >> 32
        second = (first + length) ^ (hashes >> _MAX_SEGMENT_BITS) & (length - 1)
        third = (first + 2 * length) ^ hashes & (length - 1)
        return np.stack([first, second, third]).astype(np.int64), mix64(hashes).astype(
            np.uint16
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if any keys remain."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        # Sum of key indices per slot. Once a single key remains, the sum is that key's index.
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.tile(np.arange(len(keys)), _ARITY)
        )
        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while singleton_slots.size:
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, _ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(peel_rounds):
            self.slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[:, peeled]]
            )
        return not key_counts.any()
