"""Tests for fetching the full rows of documents selected by an operator."""

from collections import Counter

from pyspark.sql import functions as F

from feedhouse.llm.documents import fetch_full_rows, identity
from feedhouse.session import stage
from tests.llm.corpora import create_corpus, generate_text
from tests.support import largest_task_share, get_physical_plan, collect_sorted_tuples

ROWS = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(600)]


def fetch_all(spark, rows):
    documents_df = stage(create_corpus(spark, rows))
    selected_df = stage(
        documents_df.select(
            identity("source"), F.monotonically_increasing_id().alias("position")
        )
    )
    return fetch_full_rows(documents_df, selected_df, may_repeat=True)


def test_hot_key_is_distributed_across_tasks(spark, as_if_large):
    rows = ROWS + [(None, "again and again")] * 600
    result = fetch_all(spark, rows)
    assert Counter(collect_sorted_tuples(result, "row.doc_id", "row.text")) == Counter(
        rows
    )
    assert largest_task_share(result) < 0.25


def test_texts_are_shuffled_once_without_hot_keys(spark, as_if_large):
    assert get_physical_plan(fetch_all(spark, ROWS)).count("Exchange") == 2
