"""Fetch triggered runs and load them into staging, using the pagination options in each row of a runs table.

A run has ``run_id``, ``job_name``, ``source_api``, ``base_url``, ``endpoint``, ``pagination_type``, ``page_size``,
``results_key``, ``cursor_key`` and ``started_at``, plus an optional ``fan_out`` list for a parameterized
endpoint. Each step processes all runs as a batch, and a failed run does not affect the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import anti_join, lookup_join
from feedhouse.operators.quality import REASON_COLUMN
from feedhouse.operators.ranking import number_rows
from feedhouse.operators.sizing import repartition_if_needed
from feedhouse.plans.feeds import Feed
from feedhouse.plans.ingest import (
    LOAD_ERROR_PREFIX,
    build_failed_outcomes,
    load_pages,
    open_since,
    with_status,
)
from feedhouse.plans.runs import PAGE_OPTIONS, filter_feed_pages
from feedhouse.session import stage, stage_with_metrics
from feedhouse.sources.paging import replay_scans
from feedhouse.warehouse import ledger
from feedhouse.warehouse.loading import quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import RAW_PAGES, with_run_id

# Maps scans to their response log, e.g. :func:`feedhouse.sources.rest.fetch_responses`.
Source = Callable[[DataFrame], DataFrame]

RUN_PAGES = with_run_id(RAW_PAGES)


class LandingResult(NamedTuple):
    """Landed ``pages`` with their pagination options, and ``failures`` with their ``run_id`` and ``reason``."""

    pages: DataFrame
    failures: DataFrame


def make_replay_source(responses: DataFrame) -> Source:
    """Create a source that replays logged responses, joined to scans on ``run_id`` and ``endpoint``."""
    return lambda scans: lookup_join(responses, scans, ["run_id", "endpoint"])


def to_triggered_feed(feed: Feed) -> Feed:
    """Adapt a feed for triggered runs: accept any page structure and store each row's ``run_id`` in the target."""
    target = with_run_id(feed.target)
    return replace(
        feed,
        target=target,
        page_columns=("run_id",),
        any_shape=True,
        numeric_cursors=True,
    )


def _with_options(runs: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the feed's runs. For fan-out runs, the feed's page options override the run's."""
    feed_runs = runs.filter(F.col("endpoint") == feed.endpoint)
    return feed_runs.withColumns(
        {
            name: F.lit(getattr(feed, name))
            for name in PAGE_OPTIONS
            if feed.endpoint_column
        }
    )


def _build_scans(runs: DataFrame, feed: Feed) -> DataFrame:
    if feed.endpoint_column:
        default_values = F.lit(list(feed.fan_out))
        values = (
            F.coalesce("fan_out", default_values)
            if "fan_out" in runs.columns
            else default_values
        )
        exploded = runs.withColumn(
            "value", F.explode(F.array_distinct(F.array_compact(values)))
        )
        runs = exploded.withColumn(
            "endpoint",
            F.replace("endpoint", F.lit(f"{{{feed.endpoint_column}}}"), "value"),
        )
    return runs.select(
        F.monotonically_increasing_id().alias("scan_id"),
        "run_id",
        "source_api",
        "base_url",
        "endpoint",
        *PAGE_OPTIONS,
        "page_size",
        "cursor_key",
        "started_at",
        F.lit(feed.numeric_cursors).alias("numeric_cursors"),
        F.lit(urlencode(feed.query_params, doseq=True)).alias("query"),
    )


def land_runs(
    warehouse: Warehouse, runs: DataFrame, feed: Feed, source: Source
) -> LandingResult:
    """Fetch the feed's runs that have no landed pages yet, and land each run's pages atomically.

    A run fails if any scan fails or any record is not a JSON object. Failed runs are quarantined with the reason.
    """
    table = warehouse.table(RUN_PAGES)
    runs = _with_options(runs, feed)
    scans = stage(
        _build_scans(
            runs if table.is_empty() else anti_join(runs, table.read(), ["run_id"]),
            feed,
        )
    )
    replay = replay_scans(stage(source(scans)), objects_only=True)
    outcomes = replay.outcomes().select("scan_id", "outcome", "reason")
    scan_error = F.when(
        F.isnull("outcome"), "the first request was never answered"
    ).otherwise(F.col("reason"))
    reason = F.min(F.concat("endpoint", F.lit(": "), scan_error)).alias("reason")
    failures = stage(
        scans.join(outcomes, "scan_id", "left")
        .groupBy("run_id")
        .agg(reason)
        .dropna(subset=["reason"])
    )
    quarantine_rejects(
        warehouse, RUN_PAGES, failures.withColumnRenamed("reason", REASON_COLUMN)
    )

    successful_scans = scans.join(failures, "run_id", "left_anti").withColumnRenamed(
        "started_at", "extracted_at"
    )
    requests = lookup_join(
        replay.requests.select("scan_id", "page_no", "response_id"),
        successful_scans,
        ["scan_id"],
    )
    pages = number_rows(
        requests, ["run_id", "endpoint", "page_no"], "id", table.first_unused_key()
    )
    table.append(
        pages.join(
            replay.responses.select("response_id", F.col("body").alias("raw_payload")),
            "response_id",
        )
    )
    landed = repartition_if_needed(filter_feed_pages(table.read(), feed), "id")
    return LandingResult(
        lookup_join(landed, runs.select("run_id", *PAGE_OPTIONS), ["run_id"]), failures
    )


def _open_pending_runs(
    warehouse: Warehouse, runs: DataFrame, feed: Feed
) -> tuple[DataFrame, int | None]:
    """Open new runs in the ledger; return all pending runs with their ``job_id``, and the earliest ``open_since``."""
    entries = ledger.entries(warehouse).filter(F.col("endpoint") == feed.endpoint)
    joined = runs.join(
        entries.select("run_id", F.col("id").alias("job_id"), open_since()),
        "run_id",
        "left",
    )
    pending = joined.filter("job_id IS NULL OR open_since IS NOT NULL")
    with_job_ids = pending.withColumn(
        "job_id", F.coalesce("job_id", ledger.new_job_id("run_id"))
    )
    opened, metrics = stage_with_metrics(with_job_ids, since=F.min("open_since"))
    ledger.start_runs(
        warehouse,
        opened.filter(F.isnull("open_since")).withColumnRenamed(
            "started_at", "extracted_at"
        ),
    )
    return opened, metrics["since"]


def _fetch_and_load(
    warehouse: Warehouse,
    runs: DataFrame,
    feed: Feed,
    source: Source,
    resume_since: int | None,
) -> DataFrame:
    pages, failures = land_runs(warehouse, runs, feed, source)
    jobs = runs.select("run_id", "job_id")
    loaded = load_pages(
        warehouse, lookup_join(pages, jobs, ["run_id"]), feed, resume_since
    )
    outcomes = jobs.join(failures, "run_id", "left").join(loaded, "job_id", "left")
    return with_status(
        [
            outcomes.withColumn(
                "error_message", F.coalesce("reason", "error_message")
            ).drop("reason")
        ]
    )


def run_feed(warehouse: Warehouse, runs: DataFrame, feed: Feed, source: Source) -> None:
    """Fetch, validate and load a feed's runs, recording each run's start and outcome in the ledger.

    Jobs for different feeds can run concurrently. A repeated call processes only unfinished runs.
    """
    opened, resume_since = _open_pending_runs(
        warehouse, _with_options(runs, feed), feed
    )
    try:
        outcomes = _fetch_and_load(warehouse, opened, feed, source, resume_since)
    except Exception as error:
        ledger.finish_runs(
            warehouse,
            with_status([build_failed_outcomes(opened, f"{LOAD_ERROR_PREFIX}{error}")]),
        )
        raise
    ledger.finish_runs(warehouse, outcomes)


def run_feed_unrecorded(
    warehouse: Warehouse, runs: DataFrame, feed: Feed, source: Source
) -> DataFrame:
    """Run a feed like :func:`run_feed`, without the ledger, and return the outcomes. Existing rows are skipped."""
    feed_runs = _with_options(runs, feed).withColumn("job_id", F.col("run_id"))
    resume_since = None if warehouse.table(feed.target).is_empty() else 0
    return _fetch_and_load(warehouse, feed_runs, feed, source, resume_since).drop(
        "job_id"
    )
