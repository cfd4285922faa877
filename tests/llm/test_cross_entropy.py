"""Tests for cross-entropy difference scoring against a pure-Python reference implementation."""

import math
from collections import Counter
from itertools import product
from statistics import mean

import pytest

from feedhouse.llm import count_exchange, queries
from feedhouse.llm.cross_entropy import cross_entropy_difference
from feedhouse.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import (
    assert_same_rows,
    read_input_rows,
    largest_task_share,
    get_physical_plan,
    records,
    collect_sorted_tuples,
)

END = "\n"


def ids(spark, doc_ids):
    return create_literal_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def reference_scores(rows, target_ids, order=2, smoothing=1000.0):
    tokenized_docs = [
        [*(token.decode() for token in (row[1] or "").lower().encode().split()), END]
        for row in rows
    ]
    vocab_size = len(set().union(*tokenized_docs))

    def iter_ngrams(tokens):
        for pos, token in enumerate(tokens):
            yield [
                (length, *tokens[max(pos - length, 0) : pos]) for length in range(order)
            ], token

    def count_ngrams(tokens):
        return Counter(
            key
            for contexts, token in iter_ngrams(tokens)
            for key in product(contexts, (token, None))
        )

    def compute_loss(tokens, model, held_out_counts, scale):
        token_losses = []
        for contexts, token in iter_ngrams(tokens):
            probability = 1 / vocab_size
            for context, prior in zip(contexts, [vocab_size] + [smoothing] * order):
                count, total = (
                    scale * (model[context, key] - held_out_counts[context, key])
                    for key in (token, None)
                )
                probability = (count + prior * probability) / (total + prior)
            token_losses.append(-math.log2(probability))
        return math.fsum(token_losses) / len(token_losses)

    target_mask = [row[0] is not None and row[0] in target_ids for row in rows]
    target = Counter()
    background = Counter()
    total_key = ((0,), None)
    for tokens, in_target in zip(tokenized_docs, target_mask):
        for model in [background, target][: 1 + in_target]:
            model.update(count_ngrams(tokens))
    for row, tokens, in_target in zip(rows, tokenized_docs, target_mask):
        doc_counts = count_ngrams(tokens)
        doc_target_counts = doc_counts if in_target else Counter()
        scale = (target[total_key] - doc_target_counts[total_key] + 1) / (
            background[total_key] - doc_counts[total_key] + 1
        )
        target_loss = compute_loss(tokens, target, doc_target_counts, 1)
        background_loss = compute_loss(tokens, background, doc_counts, scale)
        losses = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        yield {
            "doc_id": row[0],
            "n_tokens": len(tokens),
            "in_target": in_target,
            **losses,
        }


@pytest.mark.parametrize("order", [1, 2, 3])
def test_edge_case_scores_match_reference(spark, odd_documents, order):
    result = cross_entropy_difference(
        odd_documents, ids(spark, [5, 5, 2, None, 99]), order, smoothing=3.0
    )
    assert_same_rows(
        records(result),
        list(reference_scores(EDGE_CASE_ROWS, {5, 2}, order, smoothing=3.0)),
    )


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_scores_match_reference_with_limited_fan_out_and_large_counts(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", fan_out)
    rows = [
        (doc_id, generate_text(doc_id, 200, vocabulary=50) + " again" * 2000)
        for doc_id in range(40)
    ]
    result = cross_entropy_difference(
        create_corpus(spark, rows), ids(spark, range(0, 40, 2))
    )
    assert_same_rows(records(result), list(reference_scores(rows, range(0, 40, 2))))


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_does_not_cause_skew(spark, as_if_large, hot_id):
    rows = [
        (doc_id, generate_text(doc_id, 20, vocabulary=50)) for doc_id in range(200)
    ] + [(hot_id, generate_text("hot", 20))] * 400
    result = cross_entropy_difference(create_corpus(spark, rows), ids(spark, range(50)))
    assert largest_task_share(result) < 0.45
    assert_same_rows(records(result), list(reference_scores(rows, range(50))))


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, vocabulary=3000 if doc_id % 2 else 100))
        for doc_id in range(200)
    ]
    scored_df = cross_entropy_difference(
        create_corpus(spark, rows), ids(spark, range(0, 100, 2))
    ).filter("NOT in_target")
    ranked_ids = [
        doc_id for _, doc_id in collect_sorted_tuples(scored_df, "score", "doc_id")
    ]
    assert sorted(ranked_ids[:50]) == list(range(100, 200, 2))


def test_texts_are_shuffled_once(spark, data_dir):
    result = queries.quality_scores(spark, data_dir)
    result.collect()
    assert (
        get_physical_plan(result)
        .partition("Initial Plan")[0]
        .count("documents.parquet")
        == 1
    )


def test_handles_empty_corpus_and_empty_target(spark, no_documents):
    assert cross_entropy_difference(no_documents, ids(spark, [1])).collect() == []
    scored_df = cross_entropy_difference(
        create_corpus(spark, [(1, "a b c"), (2, "a")]), ids(spark, [])
    )
    assert mean(row.target_loss for row in scored_df.collect()) == pytest.approx(2)


def test_quality_scores_match_reference_on_full_dataset(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]
    high_quality_ids = {
        row["doc_id"]
        for row in read_input_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    assert_same_rows(
        records(queries.quality_scores(spark, data_dir)),
        list(reference_scores(rows, high_quality_ids)),
    )
