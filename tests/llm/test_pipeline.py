"""Per-stage and end-to-end tests for the corpus pipeline. The abusive sentence is synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedhouse.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

# Expected number of edge-case rows retained by each stage.
EDGE_CASE_KEPT_COUNTS = {
    "toxicity": 11,
    "exact_dedup": 8,
    "simhash_near_dedup": 7,
    "byte_pair_encoding": 11,
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a dataset of 20 equal-sized clean documents, a toxic one, an exact duplicate and a near-duplicate."""
    clean_texts = [generate_text(seed, 3000) for seed in range(20)]
    injected_texts = [
        generate_text(99, 3000) + ". You are an idiot.",
        clean_texts[0].replace(" ", "\n "),
        clean_texts[1].upper() + " more",
    ]
    dataset_dir = tmp_path_factory.mktemp("planted")
    create_corpus(spark, enumerate(clean_texts + injected_texts)).write.parquet(
        str(dataset_dir / "documents.parquet")
    )
    create_literal_df(
        spark, [(0, 0), (20, 1)], "doc_id bigint, toxic int"
    ).write.parquet(str(dataset_dir / "labels.parquet"))
    return str(dataset_dir)


def test_drops_toxic_and_duplicate_documents_then_mixes_and_encodes(spark, planted_dir):
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert sorted(doc_counts) == list(range(20)) and Counter(doc_counts.values()) == {
        1: 10,
        2: 10,
    }
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 3000 for row in rows
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, planted_dir, odd_documents, no_documents, name, stage
):
    result_df = stage(spark, odd_documents, planted_dir)
    rows = result_df.collect()
    assert rows and len(rows) == EDGE_CASE_KEPT_COUNTS.get(name, len(rows))
    assert all(
        (row.identity, row["a.b"], row.settings) == ("mine", "mine", {"k": 1})
        for row in rows
    )
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == odd_documents.dtypes
        assert {row[:3] for row in rows} <= set(EDGE_CASE_ROWS)
    assert stage(spark, no_documents, planted_dir).collect() == []


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark, planted_dir):
    # The text is intentionally invalid UTF-8.
    docs_df = create_corpus(spark, [(1, None)]).withColumn(
        "text", F.expr("CAST(X'61FF2062' AS STRING)")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, planted_dir)
    expected_df = corpus_pipeline.encode(
        spark, create_corpus(spark, [(1, "a\ufffd b")]), planted_dir
    )
    assert docs_df.collect() == expected_df.collect()
