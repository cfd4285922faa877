"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidate pairs.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single node. Distinct fingerprints
are self-joined on their fuzzy keys and verified by Hamming distance. Oversized buckets skip the self-join and use
an exact linear-cost method instead, which preserves connectivity and avoids quadratic cost on hot keys.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm import golay
from feedhouse.llm.components import connected_components
from feedhouse.llm.documents import fetch_full_rows, identity, sanitize_text
from feedhouse.llm.workers import to_list_array, apply_arrow_udf, lengths_to_offsets
from feedhouse.operators.joins import lookup_join
from feedhouse.session import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Buckets with more fingerprints than this are too large for pairwise comparison.
MAX_PAIRWISE_BUCKET_SIZE = 8

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of all word shingles' XXH64 hashes, including duplicates.

    ASCII letters are lowercased. A text with too few words forms one shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(value, shingle_words) for value in texts.to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return apply_arrow_udf(hash_batch, "bigint", sanitize_text(text).cast("binary"))


def _fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
    counts, keys = golay.fuzzy_keys(fingerprints.to_numpy())
    return to_list_array(lengths_to_offsets(counts), keys)


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting fingerprints within ``max_distance``, using 65 rows each regardless of density.

    Two fingerprints are within two bits if and only if some midpoint is within one bit of both. Fingerprints that
    share a midpoint are all neighbours, so linking each to the smallest preserves connectivity.
    """
    bit_masks = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )
    exploded_df = fingerprints.select(
        "fingerprint", F.explode(F.array_append(bit_masks, 0)).alias("flip")
    )
    midpoints_df = exploded_df.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    if max_distance == 1:
        return midpoints_df.join(fingerprints.toDF("midpoint"), "midpoint", "left_semi")
    neighbours_df = (
        midpoints_df.groupBy("midpoint")
        .agg(F.collect_list("fingerprint").alias("near"))
        .filter(F.size("near") > 1)
    )
    min_fingerprint = F.array_min("near")
    return neighbours_df.select(
        min_fingerprint, F.explode(F.array_remove("near", min_fingerprint))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_bucket_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values that connect all those within ``max_distance`` bits."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {golay.MAX_DISTANCE}")
    if max_distance == 0:
        return fingerprints.select("fingerprint", F.col("fingerprint").alias("other"))
    keys = apply_arrow_udf(_fuzzy_keys, "array<bigint>", "fingerprint")
    keyed_df = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    bucket_sizes_df = stage(keyed_df.groupBy("key").count().filter("count > 1"))
    candidates_df = stage(keyed_df.join(bucket_sizes_df, "key"))
    small_buckets_df = candidates_df.filter(F.col("count") <= max_bucket_size).select(
        "key", "fingerprint"
    )
    is_match = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )
    edges_df = small_buckets_df.join(
        small_buckets_df.toDF("key", "other"), "key"
    ).filter((F.col("fingerprint") < F.col("other")) & is_match)
    large_buckets_df = (
        candidates_df.filter(F.col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return edges_df.drop("key").union(
        _link_by_midpoints(large_buckets_df, max_distance)
    )


def _find_component_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and a lookup from fingerprint to the identity of its component's first document."""
    hashed_df = stage(
        documents.select(
            identity(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    min_identity = F.min(
        F.struct(F.isnull("identity.doc_id").alias("no_id"), "identity")
    )
    nodes_df = stage(hashed_df.groupBy("fingerprint").agg(min_identity.alias("first")))
    roots_df = connected_components(
        find_near_duplicate_edges(nodes_df.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    representatives_df = stage(
        nodes_df.join(roots_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    joined_df = nodes_df.join(
        lookup_join(roots_df, representatives_df, ["root"]), "fingerprint", "left"
    )
    return hashed_df, stage(
        joined_df.select(
            "fingerprint", F.coalesce("leader", "first")["identity"].alias("leader")
        )
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's doc_id, :func:`simhash` as ``fingerprint``, and smallest connected id as ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, including the 0 of null and empty texts.
    Duplicate rows are preserved, and ``component_id`` is null only if every id in the component is null.
    """
    hashed_df, representatives_df = _find_component_representatives(
        documents, shingle_words, max_distance
    )
    joined_df = lookup_join(hashed_df, representatives_df, ["fingerprint"])
    return joined_df.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one full row per :func:`near_duplicate_groups` component, keeping the smallest id."""
    _, representatives_df = _find_component_representatives(
        documents, shingle_words, max_distance
    )
    return fetch_full_rows(
        documents,
        representatives_df.select(F.col("leader").alias("identity")).distinct(),
    ).select("row.*")
