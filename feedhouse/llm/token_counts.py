"""Exact token counts without materialising tokens, using a compiled transducer vectorised over a batch's chunks.

Each chunk yields a map from entry state to exit state and token count. A parallel prefix scan composes
the maps to find each chunk's actual entry state and token offset. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.hashing import GOLDEN_GAMMA
from feedhouse.llm.token_transducer import (
    END,
    START_STATE,
    State,
    TokenTransducer,
    validate_tokenizer,
)
from feedhouse.llm.workers import apply_arrow_udf, lengths_to_offsets

CHUNK_CHARS = 128
CHUNKS_PER_SCAN = 1 << 14
# A worker resets its table once it exceeds this many transitions. Recompiling costs time but does not affect counts.
MAX_TRANSITIONS = 1_500_000

_CODE_POINT_BITS = 21
_EMPTY_SLOT = -1


class TransitionTable:
    """A numpy-backed hash table of transducer transitions, for vectorised lookups across thousands of chunks.

    The full transducer would have billions of transitions, so they are compiled on demand, as in a lazy DFA.
    """

    def __init__(self, transducer: TokenTransducer) -> None:
        self.transducer = transducer
        self.states: list[State] = []
        self.size = 0
        self._numbers: dict[State, int] = {}
        self._allocate(16)

    def number(self, state: State) -> int:
        """Return a state's index in ``states``, adding the state if it is new."""
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, state_ids: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its own entry state, and return the exit states and token counts."""
        emitted = np.zeros(len(state_ids), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = state_ids.astype(np.int64) << _CODE_POINT_BITS | code_points
            slots, missing = self._find(keys)
            if missing.size:
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            state_ids = self._targets[slots]
            emitted += self._emitted[slots]
        return state_ids, emitted

    def run_one(self, state_id: int, chunk: str) -> tuple[int, int]:
        """Like :meth:`run` for a single chunk, where calling the transducer directly is faster than using arrays."""
        state, emitted = self.states[state_id], 0
        for character in chunk:
            state, n_tokens = self.transducer.step(state, character)
            emitted += n_tokens
        return self.number(state), emitted

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys = np.full(1 << bits, _EMPTY_SLOT, np.int64)
        self._targets = np.zeros(1 << bits, np.int32)
        self._emitted = np.zeros(1 << bits, np.uint16)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot, found by linear probing, and the indices of keys missing from the table."""
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)
        probing = initial_misses = np.flatnonzero(self._keys[slots] != keys)
        while probing.size:
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots, initial_misses[self._keys[slots[initial_misses]] == _EMPTY_SLOT]

    def _compile(self, keys: np.ndarray) -> None:
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            existing_entries = (
                self._keys[occupied],
                self._targets[occupied],
                self._emitted[occupied],
            )
            self._allocate((2 * self.size).bit_length())
            self._insert(*existing_entries)
        inputs = (divmod(key, 1 << _CODE_POINT_BITS) for key in keys.tolist())
        targets, emitted = zip(
            *(
                self.transducer.step(self.states[state_id], chr(code))
                for state_id, code in inputs
            )
        )
        self._insert(
            keys,
            np.array([self.number(target) for target in targets]),
            np.array(emitted, np.uint16),
        )

    def _insert(
        self, keys: np.ndarray, targets: np.ndarray, emitted: np.ndarray
    ) -> None:
        slots, missing = self._find(keys)
        while missing.size:
            self._keys[slots[missing]] = keys[missing]
            slots[missing], collisions = self._find(keys[missing])
            missing = missing[collisions]
        self._targets[slots], self._emitted[slots] = targets, emitted


def _build_state_maps(
    table: TransitionTable, entry_state: State, chunks: tuple[str, ...]
) -> np.ndarray:
    """Build each chunk's state map, covering every entry state reachable from the previous chunk's map.

    Returns the rows ``exit``, ``emitted`` and ``successor``, with one column per chunk and entry state. The first
    column is the first chunk and the last is an end sentinel. Running a chunk's suffix from ``START_STATE`` nearly
    always predicts its actual exit state, so those states are tried first in one speculative, vectorised pass.
    """
    n_chunks = len(chunks)
    code_points = np.frombuffer(
        "".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4"
    ).reshape(n_chunks, -1)
    predicted_exits, _ = table.run(
        np.full(n_chunks - 1, table.number(START_STATE)),
        code_points[:-1, -len(chunks[0]) // 4 :],
    )
    entry_ids = np.append(table.number(entry_state), predicted_exits)
    exit_ids, emitted = table.run(entry_ids, code_points)
    arcs = np.stack(
        [exit_ids, emitted, np.append(np.arange(1, n_chunks), -1)], axis=1
    ).tolist()

    fallback_arc_ids: dict[tuple[int, int], int] = {}
    run_one = lru_cache(maxsize=None)(table.run_one)
    pending_arcs = [
        (arcs[chunk_idx], chunk_idx + 1)
        for chunk_idx in np.flatnonzero(exit_ids[:-1] != predicted_exits).tolist()
    ]
    while pending_arcs:
        arc, chunk_idx = pending_arcs.pop()
        state_id = arc[0]
        if (
            state_id != entry_ids[chunk_idx]
            and (chunk_idx, state_id) not in fallback_arc_ids
        ):
            fallback_arc_ids[chunk_idx, state_id] = len(arcs)
            arcs.append([*run_one(state_id, chunks[chunk_idx]), -1])
            if chunk_idx + 1 < n_chunks:
                pending_arcs.append((arcs[-1], chunk_idx + 1))
        arc[2] = fallback_arc_ids.get((chunk_idx, state_id), chunk_idx)
    return np.array([*arcs, [0, 0, -1]]).T


def prefix_scan(
    emitted: np.ndarray, successor: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``length`` arcs on the path from arc 0 and their token offsets, using recursive doubling.

    Each pass composes every map with its successor, so after n passes a map spans 2**n chunks.
    """
    path = np.zeros(1, np.int64)
    token_offsets = np.zeros(1, np.int64)
    while len(path) < length:
        path, token_offsets = np.append(path, successor[path]), np.append(
            token_offsets, token_offsets + emitted[path]
        )
        emitted = emitted + emitted[successor]
        successor = successor[successor]
    return path[:length], token_offsets[:length]


class TokenCounter:
    """Counts tokens in batches of texts, caching compiled transitions across batches."""

    def __init__(
        self,
        tokenizer_file: bytes,
        chunk_chars: int = CHUNK_CHARS,
        chunks_per_scan: int = CHUNKS_PER_SCAN,
        max_transitions: int = MAX_TRANSITIONS,
    ) -> None:
        self._table = TransitionTable(TokenTransducer(tokenizer_file))
        self._chunk_chars = chunk_chars
        self._chunks_per_scan = chunks_per_scan
        self._max_transitions = max_transitions

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        width = self._chunk_chars
        chunks = (
            text[start : start + width].ljust(width, END)
            for text in texts
            for start in range(0, len(text) + 1, width)
        )
        return np.diff(
            self._running_totals(chunks)[
                lengths_to_offsets([len(text) // width + 1 for text in texts])
            ]
        )

    def _running_totals(self, chunks: Iterable[str]) -> np.ndarray:
        state = START_STATE
        totals = [np.zeros(1, np.int64)]
        for batch in batched(chunks, self._chunks_per_scan):
            if self._table.size > self._max_transitions:
                self._table = TransitionTable(self._table.transducer)
            exit_ids, emitted, successor = _build_state_maps(self._table, state, batch)
            path, token_offsets = prefix_scan(emitted, successor, len(batch) + 1)
            state = self._table.states[exit_ids[path[-2]]]
            totals.append(totals[-1][-1] + token_offsets[1:])
        return np.concatenate(totals)


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_file: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def token_count(tokenizer_path: str | Path, text: Column | str = "text") -> Column:
    """Count the tokens that a byte-level BPE ``tokenizer.json`` produces for a text, without truncation.

    No BOS or EOS token is added, and a special token inside the text counts as one token. Null or empty
    text gives 0. The tokenizer file is serialised with the tasks, so executors do not need a local copy.
    """
    tokenizer_file = Path(tokenizer_path).read_bytes()
    validate_tokenizer(json.loads(tokenizer_file))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(tokenizer_file).count(texts.to_pylist()))

    return apply_arrow_udf(count_batch, "bigint", sanitize_text(text))
