"""Tests for triggered runs from request to staging, on full tables against a Python reference and on mock responses."""

from functools import partial

import pytest

from feedhouse.plans import triggered
from feedhouse.plans.feeds import get_feed
from feedhouse.queries import triggered as queries
from feedhouse.sources.http import HttpOptions
from feedhouse.sources.rest import fetch_responses
from feedhouse.warehouse import ledger
from feedhouse.warehouse.tables import get_rejects_table
from tests import brute_force
from tests.scripted_api import BASE_URL, ScriptedApi, make_response
from tests.support import (
    assert_same_rows,
    read_input_rows,
    records,
    collect_sorted_tuples,
)

BOOKS = triggered.to_triggered_feed(get_feed("subject_books"))


@pytest.fixture
def fetched(data_dir):
    return list(
        brute_force.triggered_runs(
            read_input_rows(data_dir, "feed_runs"),
            read_input_rows(data_dir, "feed_responses"),
        )
    )


def test_rest_fan_out_returns_works_for_complete_runs(spark, data_dir, fetched):
    expected = [
        {
            "run_id": run["run_id"],
            "subject": subject,
            "pos": pos,
            "olid": brute_force.get_string_field(work, "key"),
            "record": {**work, "subject": subject},
            "extracted_at": run["started_at"],
        }
        for run, records_by_endpoint in fetched
        if records_by_endpoint and "{subject}" in run["endpoint"]
        for endpoint, works in records_by_endpoint.items()
        for subject in [endpoint.removeprefix("/subjects/").removesuffix(".json")]
        for pos, work in enumerate(works, start=1)
    ]
    assert_same_rows(
        records(queries.rest_fan_out(spark, data_dir)), expected, ["record"]
    )


def test_staged_market_rows_match_reference(spark, data_dir, fetched):
    expected = [
        {**row, "run_id": run["run_id"], "_extracted_at": run["started_at"]}
        for run, records_by_endpoint in fetched
        if records_by_endpoint and run["endpoint"] == "/coins/markets"
        for row in brute_force.loaded_rows(records_by_endpoint) or []
    ]
    assert_same_rows(
        records(queries.fetch_and_stage_markets(spark, data_dir)), expected, ["roi"]
    )


def test_concurrent_jobs_record_every_run(spark, data_dir, fetched):
    def get_expected_outcome(run, records_by_endpoint):
        rows = (
            None
            if records_by_endpoint is None
            else brute_force.loaded_rows(records_by_endpoint)
        )
        result = (
            ("failed", 0, 0)
            if rows is None
            else ("success", sum(map(len, records_by_endpoint.values())), len(rows))
        )
        return (
            run["run_id"],
            run["job_name"],
            *result,
            rows is not None,
            "{subject}" in run["endpoint"],
        )

    actual = queries.run_feeds_concurrently(spark, data_dir).collect()
    outcomes = [
        (*row[:2], *row[3:6], row.error_message is None, row.job_id is None)
        for row in actual
    ]
    assert sorted(outcomes) == sorted(
        get_expected_outcome(run, records_by_endpoint)
        for run, records_by_endpoint in fetched
    )
    job_ids = [row.job_id for row in actual if row.job_id] + [
        row["id"] for row in read_input_rows(data_dir, "etl_jobs")
    ]
    assert len(set(job_ids)) == len(job_ids)


def test_interrupted_job_resumes_without_refetching_or_reloading(
    spark, warehouse, monkeypatch, at_any_size
):
    def make_fetch_fn(responses):
        options = HttpOptions(
            session=ScriptedApi(responses).session,
            sleep=lambda seconds: None,
            workers=2,
        )
        return partial(fetch_responses, options=options)

    def simulate_interrupt(*_):
        raise KeyboardInterrupt

    run_subjects = [(1, ["art", "art", None]), (2, ["art", "gone"]), (3, [])]
    runs_df = spark.createDataFrame(
        run_subjects, "run_id long, fan_out array<string>"
    ).selectExpr(
        "*",
        "'books' AS job_name",
        "'api' AS source_api",
        f"'{BASE_URL}' AS base_url",
        "1 AS page_size",
        f"'{BOOKS.endpoint}' AS endpoint",
        "'next' AS cursor_key",
        "timestamp_seconds(0) AS started_at",
    )
    initial_responses = {
        "/subjects/art.json?limit=50": [
            make_response({"works": [{"key": "w", "title": "T"}] * 2})
        ]
    }
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ledger, "finish_runs", simulate_interrupt)
        triggered.run_feed(warehouse, runs_df, BOOKS, make_fetch_fn(initial_responses))
    assert (
        collect_sorted_tuples(ledger.entries(warehouse), "status") == [("running",)] * 3
    )
    triggered.run_feed(
        warehouse,
        runs_df,
        BOOKS,
        make_fetch_fn({"/subjects/art.json?limit=50": [make_response([])]}),
    )
    assert (
        collect_sorted_tuples(warehouse.table(BOOKS.target).read(), "run_id", "subject")
        == [(1, "art")] * 2
    )
    expected_entries = [(1, "success", 2), (2, "failed", 0), (3, "success", 0)]
    assert (
        collect_sorted_tuples(
            ledger.entries(warehouse), "run_id", "status", "records_loaded"
        )
        == expected_entries
    )
    reasons = collect_sorted_tuples(
        warehouse.table(get_rejects_table(triggered.RUN_PAGES)).read(), "reason"
    )
    assert reasons == [("/subjects/gone.json: the first request ended in status 404",)]
