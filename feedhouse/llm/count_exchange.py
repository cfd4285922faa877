"""Aggregate counts by key across many senders and return to each sender the global totals for its keys.

A sender holds sorted, distinct 64-bit hashes with two counts each. Shards are range-partitioned by hash. The sender
sends one request to each shard that owns any of its keys and receives the totals in the same order, without the keys,
so even a hot key costs only one entry per sender. When there are so many shards that a request would hold only a few
keys, requests are routed through relays, each of which merges those from a group of senders for a range of shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedhouse.llm.workers import to_list_array, flatten_list_array, lengths_to_offsets

MAX_FAN_OUT = 1 << 14

# Messages dominate shuffle size, so counts use a variable-width encoding. Each count takes 4 bits. A saturated
# value refers to the next entry in the medium list, which may in turn refer to the next entry in the large list.
_SMALL, _MEDIUM = 15, (1 << 15) - 1
RESPONSE_SCHEMA = "sender int, receiver int, small array<tinyint>, medium array<smallint>, large array<bigint>"
# Sorted hashes are delta-encoded and split into parts. The high part is nearly always 0 and compresses well.
_DELTA_DTYPE = np.dtype([("low", "<i4"), ("middle", "<i2"), ("high", "<i2")])
REQUEST_SCHEMA = (
    f"{RESPONSE_SCHEMA}, low array<int>, middle array<smallint>, high array<smallint>"
)


class ExchangeLayer(NamedTuple):
    """A routing layer with one receiver for each combination of its hash ``ranges`` and sender ``groups``."""

    ranges: int
    groups: int

    def requests(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a sender's requests to this layer."""
        range_ids, starts = np.unique(
            (keys >> 32) * np.uint64(self.ranges) >> 32, return_index=True
        )
        receivers = (range_ids * self.groups + sender % self.groups).astype(np.int32)
        offsets = np.append(starts, len(keys))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        delta_columns = {
            part: to_list_array(offsets, deltas.view(_DELTA_DTYPE)[part].copy())
            for part in _DELTA_DTYPE.names
        }
        address = {"sender": np.full_like(receivers, sender), "receiver": receivers}
        return pa.table({**address, **_pack_counts(counts, offsets), **delta_columns})


def plan_exchange_layers(shards: int) -> list[ExchangeLayer]:
    """Return the fewest layers that reach at least ``shards`` shards. Only the last has a single sender group."""
    num_layers = max(math.ceil(math.log(shards, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(shards ** (1 / num_layers))
    return [
        ExchangeLayer(fan_out**layer, fan_out ** (num_layers - layer))
        for layer in range(1, num_layers + 1)
    ]


def build_responses(
    requests: DataFrame, next_layers: Sequence[ExchangeLayer]
) -> DataFrame:
    """Build the response to each request, relaying through any layers downstream of its receiver."""
    by_receiver = requests.groupBy("receiver")
    if not next_layers:
        return by_receiver.applyInArrow(
            lambda received: _MergedRequests(received).answers(), RESPONSE_SCHEMA
        )
    relayed = by_receiver.applyInArrow(
        lambda received: _MergedRequests(received).passed_on(next_layers[0]),
        REQUEST_SCHEMA,
    )
    cogrouped = by_receiver.cogroup(
        build_responses(relayed, next_layers[1:]).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda received, responses: _MergedRequests(received).answers(
            decode_totals(responses)
        ),
        RESPONSE_SCHEMA,
    )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into the totals for its keys, in key order."""
    return _unpack_counts(responses.sort_by("receiver"))


class _MergedRequests:
    """The requests to one receiver, with counts summed by key."""

    def __init__(self, requests: pa.Table) -> None:
        self._address = {name: requests[name] for name in ("sender", "receiver")}
        self._bounds = lengths_to_offsets(
            pc.list_value_length(requests["small"]).to_numpy()
        )
        deltas = np.rec.fromarrays(
            [flatten_list_array(requests[part]) for part in _DELTA_DTYPE.names],
            _DELTA_DTYPE,
        ).view(np.uint64, np.ndarray)
        prefix_sums = np.cumsum(deltas)
        starts = self._bounds[:-1]
        requested_keys = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas[starts], np.diff(self._bounds)
        )
        self._keys, self._places = np.unique(requested_keys, return_inverse=True)
        sums = [
            np.bincount(self._places, counts) for counts in _unpack_counts(requests).T
        ]
        self._sums = np.stack(sums, axis=1).astype(np.int64)

    def passed_on(self, next_layer: ExchangeLayer) -> pa.Table:
        """Build the requests that a relay forwards to the next layer."""
        return next_layer.requests(
            self._address["receiver"][0].as_py(), self._keys, self._sums
        )

    def answers(self, global_totals: np.ndarray | None = None) -> pa.Table:
        """Build responses from a shard's own sums, or from the ``global_totals`` returned to a relay."""
        counts = self._sums if global_totals is None else global_totals
        return pa.table(
            {**self._address, **_pack_counts(counts[self._places], self._bounds)}
        )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    flat = counts.ravel()
    nibbles = np.minimum(counts, _SMALL).astype(np.int8)
    medium_idx = np.flatnonzero(flat >= _SMALL)
    large_idx = np.flatnonzero(flat >= _MEDIUM)
    return {
        "small": to_list_array(offsets, nibbles[:, 0] << 4 | nibbles[:, 1]),
        "medium": to_list_array(
            np.searchsorted(medium_idx, 2 * offsets),
            np.minimum(flat[medium_idx], _MEDIUM).astype(np.int16),
        ),
        "large": to_list_array(
            np.searchsorted(large_idx, 2 * offsets), flat[large_idx]
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    small = flatten_list_array(messages["small"])
    counts = (np.stack([small >> 4, small], axis=1) & _SMALL).astype(np.int64)
    counts[counts == _SMALL] = flatten_list_array(messages["medium"])
    counts[counts == _MEDIUM] = flatten_list_array(messages["large"])
    return counts
