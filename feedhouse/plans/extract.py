"""Extract REST API pages into staging so downstream steps read the same data without refetching it."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import urlencode

from pyspark.sql import functions as F

from feedhouse.operators.joins import lookup_join
from feedhouse.operators.quality import REASON_COLUMN
from feedhouse.operators.ranking import number_rows
from feedhouse.plans.feeds import Feed
from feedhouse.session import stage
from feedhouse.sources.http import HttpOptions, Scan
from feedhouse.sources.paging import SCAN_KEYS, ReplayResult, replay_scans
from feedhouse.sources.rest import fetch_responses, create_scans_df
from feedhouse.warehouse.ledger import recorded_run
from feedhouse.warehouse.loading import quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import RAW_PAGES


class ExtractionError(Exception):
    """Raised when one of a feed's scans fails. None of the feed's pages are written."""


def quarantine_failed_scans(warehouse: Warehouse, replay: ReplayResult) -> int:
    """Quarantine failed scans with their failure reasons and return the number newly quarantined."""
    return quarantine_rejects(
        warehouse,
        RAW_PAGES,
        replay.failures().withColumnRenamed("reason", REASON_COLUMN),
    )


def land_pages(
    warehouse: Warehouse,
    replay: ReplayResult,
    source_api: str | None = None,
    extracted_at: datetime | None = None,
) -> int:
    """Atomically append pages from successful scans to ``staging.raw_pages`` and return the page count.

    IDs are assigned in page order, which downstream upserts rely on to pick the latest record. By default, each
    scan is a separate run, with its base URL as ``source_api`` and its first page's timestamp as ``extracted_at``.
    """
    table = warehouse.table(RAW_PAGES)
    pages = number_rows(
        replay.accepted(), [*SCAN_KEYS, "page_no"], "id", table.first_unused_key()
    )
    start_times = replay.requests.filter(F.col("page_no") == 1).select(
        *SCAN_KEYS, F.col("received_at").alias("started_at")
    )
    page_metadata = lookup_join(pages, start_times, SCAN_KEYS).select(
        "id", "response_id", "started_at"
    )
    raw_pages = replay.responses.join(page_metadata, "response_id").select(
        "id",
        F.coalesce(F.lit(source_api), "base_url").alias("source_api"),
        "endpoint",
        F.col("body").alias("raw_payload"),
        F.coalesce(F.lit(extracted_at), "started_at").alias("extracted_at"),
    )
    return table.append(raw_pages)


def extract(
    warehouse: Warehouse,
    feed: Feed,
    base_url: str,
    options: HttpOptions = HttpOptions(),
) -> int:
    """Fetch all of a feed's endpoints in a single run, write the raw pages and return the page count.

    The run is recorded in the ledger as ``extract_<feed>``, with counts of records received and pages written.
    """
    query = urlencode(feed.query_params, doseq=True)
    pagination_args = (
        feed.results_key or "results",
        feed.page_size,
        query,
        feed.cursor_key,
        feed.numeric_cursors,
    )
    scans = [
        Scan(scan_id, feed.pagination_type, base_url, endpoint, *pagination_args)
        for scan_id, endpoint in enumerate(feed.endpoints)
    ]
    workers = min(options.workers, len(scans) * feed.lanes)
    options = replace(
        options,
        rate_limit=min(options.rate_limit, feed.rate_limit),
        workers=workers,
        lanes=feed.lanes,
    )
    with recorded_run(
        warehouse, f"extract_{feed.name}", feed.source_api, feed.endpoint
    ) as run:
        started_at = datetime.now(UTC)
        replay = replay_scans(
            stage(fetch_responses(create_scans_df(warehouse.spark, scans), options)),
            options.max_retries,
        )
        if failure := replay.failures().first():
            raise ExtractionError(
                f"{scans[failure.scan_id].endpoint}: {failure.reason}"
            )
        run.extracted = replay.requests.agg(F.sum("records")).first()[0]
        run.loaded = land_pages(warehouse, replay, feed.source_api, started_at)
    return run.loaded
