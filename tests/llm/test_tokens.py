"""Tests for byte-pair encoding and token counting against the reference tokenizer libraries."""

import base64
import hashlib
import json
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedhouse.llm import queries
from feedhouse.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    pack_ids,
    split_segments,
)
from feedhouse.llm.token_counts import TokenCounter, prefix_scan, token_count
from feedhouse.llm.token_transducer import validate_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    generate_text,
    values,
)
from tests.support import read_input_rows, get_physical_plan, collect_sorted_tuples

EDGE_CASE_TEXTS = [text for _, text, _ in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def rank_path():
    return queries.vocabulary_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(rank_path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_path.read_text().splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_count(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def cramped_counter(tokenizer_path):
    """Return a counter with small limits to force many chunks and scans, and repeated transition table resets."""
    return TokenCounter(
        tokenizer_path.read_bytes(),
        chunk_chars=5,
        chunks_per_scan=7,
        max_transitions=2000,
    )


@pytest.mark.parametrize("segment_chars", [3, 1 << 15])
def test_token_ids_are_independent_of_segment_size(
    spark, rank_path, library_ids, segment_chars
):
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts(2000)
    assert values(
        spark, texts, BytePairCodec.load(rank_path, segment_chars).encode()
    ) == list(map(library_ids, texts))


def test_splits_long_texts_with_or_without_spaces():
    for text in (generate_text(1, 5000), "漢字漢字。" * 5000):
        segments = list(split_segments(text, 100))
        assert "".join(segments) == text and max(map(len, segments)) < 110


def test_texts_without_split_boundaries_round_trip(spark, rank_path):
    codec = BytePairCodec.load(rank_path)
    texts = [" " * 1_100_000 + "x", "x" * 1_100_000, "😀" * 70_000]
    assert (
        values(
            spark, texts, codec.decode(codec.encode()) == F.col("text").cast("binary")
        )
        == [True] * 3
    )


def test_decode_returns_raw_bytes_for_partial_character(spark, rank_path):
    codec = BytePairCodec.load(rank_path)
    (prefix_bytes,) = values(spark, ["😀"], codec.decode(F.slice(codec.encode(), 1, 1)))
    assert 0 < len(prefix_bytes) < 4 and "😀".encode().startswith(prefix_bytes)
    null_ids = F.lit(None).cast("array<int>")
    assert values(
        spark, ["x"], F.array(codec.decode(null_ids), pack_ids(null_ids))
    ) == [[b"", b""]]


def test_all_documents_round_trip_without_shuffle(spark, data_dir, library_ids):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        contents = (struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    result_df = queries.byte_pair_round_trip(spark, data_dir)
    assert collect_sorted_tuples(result_df) == sorted(
        map(build_expected_row, read_input_rows(data_dir, "documents"))
    )
    assert "Exchange" not in get_physical_plan(result_df)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join)
    )
)
def test_counts_match_reference_on_arbitrary_text(
    cramped_counter, library_count, texts
):
    assert cramped_counter.count(texts).tolist() == list(map(library_count, texts))


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "-=", " ", "\n", "0", "'s", "ÃÂ", "<|endoftext|>", "<|"]
)
def test_counts_match_reference_when_pretoken_spans_chunks(
    cramped_counter, library_count, unit
):
    texts = [
        prefix + unit * repeats
        for prefix in ("", "x", " ")
        for repeats in (63, 64, 65, 331)
    ]
    assert cramped_counter.count(texts).tolist() == list(map(library_count, texts))


def test_counts_match_reference_on_concatenated_vocabulary_tokens(
    tokenizer_path, library_count
):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    id_sequences = np.random.default_rng(0).permutation(50_000).reshape(-1, 50).tolist()
    texts = [
        text.replace(" ", "") if i % 2 else text
        for i, text in enumerate(tokenizer.decode_batch(id_sequences))
    ]
    assert TokenCounter(tokenizer_path.read_bytes()).count(texts).tolist() == list(
        map(library_count, texts)
    )


def test_prefix_scan_follows_only_reachable_states():
    path, prefix_sums = prefix_scan(
        np.array([1, 100, 4, 2, 0]), np.array([3, 2, -1, 2, -1]), 4
    )
    assert (path.tolist(), prefix_sums.tolist()) == ([0, 3, 2, -1], [0, 1, 3, 7])


def test_token_count_handles_edge_cases_and_empty_input(
    spark, no_documents, rank_path, tokenizer_path, library_count
):
    texts = EDGE_CASE_TEXTS + generate_edge_case_texts(2000)
    assert values(spark, texts, token_count(tokenizer_path)) == list(
        map(library_count, texts)
    )
    assert (
        no_documents.select(
            token_count(tokenizer_path), BytePairCodec.load(rank_path).encode()
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        validate_tokenizer(
            json.loads(queries.vocabulary_path("word_bpe_49k.json").read_bytes())
        )


def test_token_counts_query_matches_reference(spark, data_dir, library_count):
    def build_expected_row(row):
        n_tokens = library_count(row["text"])
        return (
            row["doc_id"],
            len((row["text"] or "").encode()),
            n_tokens,
            n_tokens > 1024,
        )

    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == sorted(
        map(build_expected_row, read_input_rows(data_dir, "documents"))
    )
