"""Tests for SimHash grouping, Golay keys and connected components against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedhouse.llm import golay, queries
from feedhouse.llm.components import connected_components
from feedhouse.llm.simhash import near_duplicate_groups, find_near_duplicate_edges
from feedhouse.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import read_input_rows, collect_sorted_tuples

MASK = 2**64 - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) & MASK).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        canonical_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, canonical_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_each_word_has_one_or_six_nearby_codewords():
    indices = golay.nearby_codeword_indices(np.arange(1 << golay.CHECK_BITS))
    assert Counter(len(set(row)) for row in indices.tolist()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }


def test_fuzzy_keys_collide_within_two_bits_but_not_for_unrelated_fingerprints():
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(64), count)
    ]
    rng = random.Random(0)
    for centre in [0, MASK, *(rng.getrandbits(64) for _ in range(60))]:
        counts, keys = golay.fuzzy_keys(
            np.array([to_signed_int64(centre ^ mask) for mask in masks])
        )
        is_shared_key = np.isin(keys, keys[: counts[0]])
        assert (
            counts.max() <= 33
            and np.logical_or.reduceat(is_shared_key, np.cumsum(counts) - counts).all()
        )
    _, keys = golay.fuzzy_keys(
        np.array([to_signed_int64(rng.getrandbits(64)) for _ in range(20_000)])
    )
    assert len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize(
    ("distance", "max_paired"), [(2, 8), (2, 1), (2, 10_000), (1, 8), (0, 8)]
)
def test_edges_yield_same_components_as_brute_force_with_skewed_keys(
    spark, distance, max_paired
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)] + [MASK] * 40
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(1200)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_near_duplicate_edges(fingerprints_df, distance, max_paired).collect()
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 500)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:490]),
    ]
    edges += [*zip(nodes[490:], nodes[491:] + [nodes[490]])] * 2
    components_df = connected_components(
        create_literal_df(
            spark, [*edges, (5000, 5000), (None, 1)], "a bigint, b bigint"
        )
    )
    assert dict(components_df.collect()) == find_component_roots(nodes, edges)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, as_if_large):
    expected = [
        (doc_id, to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in reference_groups(EDGE_CASE_ROWS)
    ]
    assert Counter(
        collect_sorted_tuples(near_duplicate_groups(odd_documents))
    ) == Counter(expected)
    assert near_duplicate_groups(no_documents).collect() == []
    with pytest.raises(ValueError, match="distances"):
        near_duplicate_groups(no_documents, max_distance=3)


def test_near_duplicates_query_matches_reference(spark, data_dir):
    groups = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")]
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    )
    assert collect_sorted_tuples(queries.near_duplicates(spark, data_dir)) == expected
