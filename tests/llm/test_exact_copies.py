"""Tests for exact deduplication and its binary fuse filter."""

from collections import Counter

import numpy as np
import pytest

from feedhouse.llm import queries
from feedhouse.llm.binary_fuse import BinaryFuseFilter
from feedhouse.llm.exact_copies import (
    DocumentBatch,
    BatchSnapshot,
    find_batch_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import create_corpus
from tests.support import (
    assert_same_rows,
    to_dicts,
    run_duckdb_query,
    records,
    collect_sorted_tuples,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 11_500, 300_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size, dtype=np.uint64)
    fuse_filter = BinaryFuseFilter.build(np.append(keys, keys))
    assert fuse_filter.contains(keys).all()
    assert (
        fuse_filter.contains(np.arange(size, size + 1_000_000, dtype=np.uint64)).sum()
        < 45
    )
    assert size < 100_000 or fuse_filter.slots.nbytes * 8 / size < 19.5


def test_normalizes_only_ascii_whitespace(spark):
    texts = [
        "a b",
        "a\t\r\n\x0b\x0c b",
        "a  b",
        " a b",
        "\na\nb",
        "A b",
        "a\xa0b",
        "ab",
    ]
    result = find_exact_duplicates(create_corpus(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in collect_sorted_tuples(result, "doc_id", "keep_id")
    ] == [0, 0, 0, 3, 3, 5, 6, 7]


@pytest.mark.parametrize(("batches", "digest_bits"), [(1, 60), (3, 2)])
def test_batching_and_hash_collisions_do_not_affect_result(
    spark, as_if_large, batches, digest_bits
):
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id % 70}" for doc_id in range(200)
    ]
    expected = [
        (doc_id, texts.index(text), texts.count(text), texts.index(text) == doc_id)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(
                create_corpus(spark, enumerate(texts)), batches, digest_bits
            ),
            *DEDUP_COLUMNS,
        )
        == expected
    )


def test_deduplicates_new_batch_against_stored_snapshots(spark, tmp_path):
    older_df = create_corpus(spark, [(10, "a"), (11, "a"), (12, "b")])
    newer_df = create_corpus(spark, [(5, "b"), (6, "c")])
    DocumentBatch.of(older_df).seal(str(tmp_path / "older"))
    snapshots = [
        BatchSnapshot.open(older_df, str(tmp_path / "older")),
        DocumentBatch.of(newer_df).seal(str(tmp_path / "newer")),
    ]
    batch = DocumentBatch.of(
        create_corpus(spark, [(1, "b"), (2, "c"), (3, "new"), (4, "new")])
    )
    assert snapshots[0].screen(batch.buckets).count() == 1
    expected = [(1, 12, 3, False), (2, 6, 2, False), (3, 3, 2, True), (4, 3, 2, False)]
    assert (
        collect_sorted_tuples(find_batch_duplicates(batch, snapshots), *DEDUP_COLUMNS)
        == expected
    )


def test_handles_edge_case_rows_and_empty_corpus(odd_documents, no_documents):
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, None, -(2**63), 2**63 - 1)
    ]
    duplicate_rows = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (5, 5, 3, True),
        (5, 5, 3, False),
        (None, 5, 3, False),
    ]
    assert Counter(
        collect_sorted_tuples(find_exact_duplicates(odd_documents), *DEDUP_COLUMNS)
    ) == Counter(unique_rows + duplicate_rows)
    assert find_exact_duplicates(no_documents).collect() == []


def test_exact_duplicates_match_duckdb_on_full_dataset(spark, data_dir):
    expected = to_dicts(run_duckdb_query(data_dir, queries.EXACT_DUPLICATES_SQL))
    assert_same_rows(records(queries.exact_duplicates(spark, data_dir)), expected)
