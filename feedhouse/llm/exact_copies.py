"""Incremental exact deduplication, prefiltered by one binary fuse filter per immutable snapshot.

A new batch is first grouped by the SHA-256 of its whitespace-normalized text. One truncated digest per group is
probed against each snapshot's filter. Only filter hits are joined to the snapshot's exact buckets, and only the
matching texts are reread and compared byte by byte.

A filter grows with its snapshot, so it is split into bounded shards and digests are shuffled to their shard. No shard
is broadcast or collected. Large duplicate groups are aggregated before any shuffle and salted when joined back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from feedhouse.llm.binary_fuse import BinaryFuseFilter
from feedhouse.llm.documents import SPACE, fetch_full_rows, identity, sanitize_text
from feedhouse.llm.workers import choose_num_groups, prepare_workers
from feedhouse.operators.joins import lookup_join
from feedhouse.session import scratch_folder, stage

KEYS_PER_SHARD = 1_000_000
DIGEST_BITS = 60

_FILTER_SCHEMA = (
    "shard int, shards int, seed bigint, segment_length bigint, slots binary"
)


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips spaces that are already single."""
    return F.regexp_replace(sanitize_text(text), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def _truncated_digest(bits: int) -> Column:
    hash_prefix = F.conv(F.substring("text_sha256", 1, DIGEST_BITS // 4), 16, 10).cast(
        "bigint"
    )
    return F.shiftright(hash_prefix, DIGEST_BITS - bits).alias("digest")


def _shard_id(num_shards: int) -> Column:
    return F.pmod("digest", F.lit(num_shards)).cast("int").alias("shard")


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of documents grouped by content hash.

    Attributes:
        rows: Each row's ``text_sha256`` and ``rank``, a sort key that orders ids ascending with nulls last.
        buckets: One row per distinct text, with its truncated ``digest``, number of ``copies`` and ``first`` rank.
    """

    documents: DataFrame
    rows: DataFrame
    buckets: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, digest_bits: int = DIGEST_BITS) -> DocumentBatch:
        """Hash and group documents. ``digest_bits`` must match across batches; fewer bits only add byte comparisons."""
        rank = F.struct(
            F.isnull("doc_id").alias("no_id"),
            identity(),
            F.monotonically_increasing_id().alias("row_no"),
        )
        rows = stage(
            documents.select(
                F.sha2(normalize_whitespace(), 256).alias("text_sha256"),
                rank.alias("rank"),
            )
        )
        groups = rows.groupBy("text_sha256").agg(
            F.count("*").alias("copies"), F.min("rank").alias("first")
        )
        return cls(
            documents, rows, stage(groups.select(_truncated_digest(digest_bits), "*"))
        )

    def seal(self, path: str) -> BatchSnapshot:
        """Write the buckets and their filter to a new snapshot directory. The documents must not change afterwards."""
        spark = self.documents.sparkSession
        prepare_workers(spark)
        write_metrics = Observation()
        self.buckets.observe(write_metrics, F.count("*").alias("keys")).write.parquet(
            f"{path}/buckets"
        )
        num_shards = choose_num_groups(spark, write_metrics.get["keys"], KEYS_PER_SHARD)
        keys = self.buckets.select(
            _shard_id(num_shards), F.lit(num_shards).alias("shards"), "digest"
        )
        keys.groupBy("shard").applyInArrow(_build_shard, _FILTER_SCHEMA).write.parquet(
            f"{path}/filter"
        )
        return BatchSnapshot.open(self.documents, path)


@dataclass(frozen=True)
class BatchSnapshot:
    """An immutable snapshot of a batch: its documents, exact buckets and filter shards."""

    documents: DataFrame
    buckets: DataFrame
    filter: DataFrame

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> BatchSnapshot:
        """Load an existing snapshot. ``documents`` only needs to contain the rows retained after deduplication."""
        spark = documents.sparkSession
        return cls(
            documents,
            spark.read.parquet(f"{path}/buckets"),
            spark.read.parquet(f"{path}/filter"),
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the ``digest`` values that pass the filter, which may include false positives."""
        prepare_workers(digests.sparkSession)
        metadata = self.filter.select("shards").first()
        probes = digests.select(_shard_id(metadata.shards if metadata else 1), "digest")
        partitioned = probes.unionByName(
            self.filter, allowMissingColumns=True
        ).repartition("shard")
        return partitioned.sortWithinPartitions("shard", "digest").mapInArrow(
            _probe_shards, "digest bigint"
        )


def _build_shard(keys: pa.Table) -> pa.Table:
    fuse_filter = BinaryFuseFilter.build(keys["digest"].to_numpy().view(np.uint64))
    serialized = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "slots": [fuse_filter.slots.tobytes()],
    }
    return pa.table(
        {"shard": keys["shard"][:1], "shards": keys["shards"][:1], **serialized}
    )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the digests that pass their shard's filter. Each filter sorts first, so only one is held in memory."""
    filter_cache = {}
    for batch in batches:
        shards, starts = np.unique(batch["shard"], return_index=True)
        for shard, (start, end) in zip(shards, pairwise([*starts, len(batch)])):
            if batch["slots"][start].is_valid:
                (row,) = batch.slice(start, 1).to_pylist()
                slots = np.frombuffer(row["slots"], "<u2")
                filter_cache = {
                    shard: BinaryFuseFilter(row["seed"], row["segment_length"], slots)
                }
            if shard in filter_cache:
                digests = batch["digest"][start:end].drop_null().to_numpy()
                yield pa.record_batch(
                    {
                        "digest": digests[
                            filter_cache[shard].contains(digests.view(np.uint64))
                        ]
                    }
                )


def _fetch_bucket_content(
    source: DocumentBatch | BatchSnapshot, digests: DataFrame
) -> DataFrame:
    """Return the buckets matching ``digests``, each with the normalized ``content`` of its first document."""
    buckets = stage(
        source.buckets.join(digests, "digest", "left_semi").select(
            "*", "first.identity"
        )
    )
    # When there are few filter hits, Spark broadcasts them, so non-matching texts are not shuffled.
    lookup_keys = stage(buckets.select("identity"))
    matched = source.documents.select("doc_id", "text", identity()).join(
        lookup_keys, "identity", "left_semi"
    )
    fetched = fetch_full_rows(matched.drop("identity"), buckets)
    return fetched.select(
        *source.buckets.columns, normalize_whitespace("row.text").alias("content")
    )


def _match_snapshot(batch: DocumentBatch, snapshot: BatchSnapshot) -> DataFrame:
    """Find the batch's texts that exist in a snapshot, with the snapshot's ``first`` rank and ``copies`` for each."""
    filter_hits = stage(snapshot.screen(batch.buckets))
    incoming = _fetch_bucket_content(batch, filter_hits).select(
        "digest", "content", "text_sha256"
    )
    stored = _fetch_bucket_content(snapshot, filter_hits).drop("text_sha256")
    return incoming.join(stored, ["digest", "content"]).select(
        "text_sha256", "first", "copies"
    )


def _select_canonical_documents(
    batch: DocumentBatch, snapshots: Sequence[BatchSnapshot]
) -> DataFrame:
    """Return each batch text's canonical row (``keeper``) from its oldest source, and its cumulative ``group_size``."""
    sources = [
        *(_match_snapshot(batch, snapshot) for snapshot in snapshots),
        batch.buckets,
    ]
    candidates = (
        source.select("text_sha256", "copies", "first", F.lit(batch_index).alias("age"))
        for batch_index, source in enumerate(sources)
    )
    canonical = F.min(F.struct("age", F.col("first").alias("rank"))).alias("keeper")
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("text_sha256")
        .agg(canonical, F.sum("copies").alias("group_size"))
    )


def _flag_duplicates(rows: DataFrame, canonical_docs: DataFrame) -> DataFrame:
    return lookup_join(rows, stage(canonical_docs), ["text_sha256", "age"]).select(
        "rank.identity.doc_id",
        F.col("keeper.rank.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.struct("age", "rank") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "rank.identity",
    )


def find_batch_duplicates(
    batch: DocumentBatch, snapshots: Sequence[BatchSnapshot] = ()
) -> DataFrame:
    """Like :func:`find_exact_duplicates`, for a new batch. Rows in ``snapshots`` (oldest first) take precedence."""
    batch_index = F.lit(len(snapshots)).alias("age")
    return _flag_duplicates(
        batch.rows.select("*", batch_index),
        _select_canonical_documents(batch, snapshots).select("*", batch_index),
    ).drop("identity")


def _split_by_id_range(documents: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split rows into ascending id ranges of roughly equal size. Null ids go in the last range."""
    quantiles = F.lit([i / num_ranges for i in range(1, num_ranges + 1)])
    bounds = (documents.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or [])[
        :-1
    ]
    splits = []
    for bound in sorted(set(bounds)):
        splits.append(documents.filter(F.col("doc_id") <= bound))
        documents = documents.filter(F.isnull("doc_id") | (F.col("doc_id") > bound))
    return [*splits, documents]


def _find_corpus_duplicates(
    documents: DataFrame, batches: int, digest_bits: int
) -> DataFrame:
    snapshots, row_dfs, canonical_dfs = [], [], []
    splits = _split_by_id_range(documents, batches)
    for batch_index, split in enumerate(splits):
        batch = DocumentBatch.of(split, digest_bits)
        row_dfs.append(batch.rows.withColumn("age", F.lit(batch_index)))
        canonical_dfs.append(
            _select_canonical_documents(batch, snapshots).withColumn(
                "age", F.lit(batch_index)
            )
        )
        if split is not splits[-1]:
            snapshots.append(
                batch.seal(scratch_folder(documents.sparkSession, "snapshot"))
            )
    # A group's size is final in the last batch containing it. Each window partition has at most one row per batch.
    final_size = F.max("group_size").over(Window.partitionBy("keeper"))
    canonical_docs = reduce(DataFrame.unionByName, canonical_dfs).withColumn(
        "group_size", final_size
    )
    return _flag_duplicates(reduce(DataFrame.unionByName, row_dfs), canonical_docs)


def find_exact_duplicates(
    documents: DataFrame, batches: int = 2, digest_bits: int = DIGEST_BITS
) -> DataFrame:
    """Flag exact duplicates, returning doc_id, keep_id (the canonical id), group_size, kept and text_sha256 per row.

    The corpus is processed in ``batches`` of ascending ids, each checked against snapshots of the earlier ones, so
    the smallest id in each duplicate group is kept regardless of the batch count. Null text is treated as empty.
    A null id is kept only if its group has no non-null id, and exactly one of any identical rows is kept.
    """
    return _find_corpus_duplicates(documents, batches, digest_bits).drop("identity")


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    canonical_keys = (
        _find_corpus_duplicates(documents, batches, DIGEST_BITS)
        .filter("kept")
        .select("identity")
    )
    return fetch_full_rows(documents, canonical_keys).select("row.*")
