"""Load raw pages into staging tables and track every run in the ledger.

A run is the set of a feed's pages with the same ``extracted_at``, and its load is all-or-nothing. The job opens
its runs, loads them and closes them. The ledger tracks which pages have been processed, so the job can be
interrupted at any point and restarted without losing or duplicating rows.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import column
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.merge import incoming_column
from feedhouse.operators.sizing import repartition_if_needed
from feedhouse.plans import runs
from feedhouse.plans.feeds import Feed
from feedhouse.session import run_concurrently, stage, stage_with_metrics
from feedhouse.sources.jdbc import Database
from feedhouse.warehouse import ledger
from feedhouse.warehouse.ledger import FAILED, RUNNING, SUCCESS
from feedhouse.warehouse.loading import merge
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import JOB_PAGES, UNKNOWN_FIELDS

log = logging.getLogger(__name__)

# Marks run failures that were not caused by invalid pages. The next job retries these runs automatically.
LOAD_ERROR_PREFIX = "load error: "
COUNT_COLUMNS = ("records_extracted", "records_loaded")


@dataclass(frozen=True)
class OpenRuns:
    """The runs that are open in the ledger.

    Attributes:
        pages: One row per ``page_id`` in these runs, with ``job_name`` and ``job_id``.
        page_ids: Minimum and maximum page ID, or ``(None, None)`` if no pages are pending.
        interrupted: Start time of each feed's earliest unfinished attempt, if any, in epoch microseconds.
    """

    pages: DataFrame
    page_ids: tuple[int | None, int | None]
    interrupted: Mapping[str, int | None]

    def of(self, feed: Feed) -> DataFrame:
        """Return the ``id`` and ``job_id`` of the given feed's pages."""
        return self.pages.filter(F.col("job_name") == feed.name).select(
            F.col("page_id").alias("id"), "job_id"
        )


def open_since(retry_failed: bool = False) -> Column:
    """Return a ledger entry's start time in epoch microseconds if its run is still pending, otherwise null."""
    open_statuses = [RUNNING, FAILED] if retry_failed else [RUNNING]
    is_open = F.col("status").isin(open_statuses) | F.col("error_message").startswith(
        LOAD_ERROR_PREFIX
    )
    return F.when(is_open, F.unix_micros("started_at")).alias("open_since")


def _select_landed_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    feed_metadata = {
        "job_name": feed.name,
        "source_api": feed.source_api,
        "endpoint": feed.endpoint,
    }
    literals = (F.lit(value).alias(name) for name, value in feed_metadata.items())
    return runs.filter_feed_pages(pages, feed).select(
        F.col("id").alias("page_id"), "extracted_at", *literals
    )


def open_runs(
    warehouse: Warehouse,
    pages: DataFrame,
    feeds: Sequence[Feed],
    retry_failed: bool = False,
) -> OpenRuns:
    """Insert a 'running' ledger entry for each run whose pages are not yet tracked in the ledger.

    Pages are tracked by ID regardless of arrival order. Late-arriving pages of an extraction form a separate run.
    """
    job_pages = warehouse.table(JOB_PAGES)
    feed_filter = F.col("job_name").isin([feed.name for feed in feeds])
    pending = reduce(
        DataFrame.unionByName, (_select_landed_pages(pages, feed) for feed in feeds)
    )
    if job_pages.is_empty():
        pending = pending.withColumns(
            dict.fromkeys(["job_id", "open_since"], F.lit(None).cast("bigint"))
        )
    else:
        entries = ledger.entries(warehouse).filter(feed_filter)
        run_states = stage(
            entries.select(F.col("id").alias("job_id"), open_since(retry_failed))
        )
        in_id_range = F.col("page_id").between(
            *pending.agg(F.min("page_id"), F.max("page_id")).first()
        )
        assigned = lookup_join(
            job_pages.read().filter(feed_filter & in_id_range), run_states, ["job_id"]
        )
        pending = pending.join(assigned, ["job_name", "page_id"], "left").filter(
            "job_id IS NULL OR open_since IS NOT NULL"
        )
    pending, metrics = stage_with_metrics(
        pending.withColumn(
            "job_id",
            F.coalesce("job_id", ledger.new_job_id("job_name", "extracted_at")),
        ),
        first=F.min("page_id"),
        last=F.max("page_id"),
        new=F.count_if(F.isnull("open_since")),
        **{
            f"since {feed.name}": F.min(
                F.when(F.col("job_name") == feed.name, F.col("open_since"))
            )
            for feed in feeds
        },
    )
    if metrics["new"]:
        # Pages count as assigned only once their run is in the ledger, so a crash between these writes is safe.
        new_pages = pending.filter(F.isnull("open_since"))
        job_pages.append(new_pages)
        pages_by_run = new_pages.groupBy(
            "job_id", "job_name", "source_api", "endpoint", "extracted_at"
        )
        ledger.start_runs(
            warehouse, pages_by_run.agg(F.max("page_id").alias("last_page_id"))
        )
    return OpenRuns(
        pending,
        (metrics["first"], metrics["last"]),
        {feed.name: metrics[f"since {feed.name}"] for feed in feeds},
    )


def _validate_and_log_unknown_fields(
    warehouse: Warehouse, records: DataFrame, feed: Feed
) -> DataFrame:
    """Return each run's validation result. Write any unmapped fields to a table and log a warning."""
    is_unknown = ~F.col("name").isin(*feed.record_fields.values())
    usage, metrics = stage_with_metrics(
        runs.compute_field_usage(records, feed),
        total=F.count_if(is_unknown),
        example=F.min(F.when(is_unknown, F.col("name"))),
    )

    def log_unknown_fields() -> None:
        table = warehouse.table(UNKNOWN_FIELDS)
        table.append(usage.filter(is_unknown).withColumn("job_name", F.lit(feed.name)))
        log.warning(
            "%s takes no value from some fields of %s, such as %r; %s lists all %d, run by run",
            feed.target.label,
            feed.endpoint,
            metrics["example"],
            table.name,
            metrics["total"],
        )

    tasks = [
        lambda: stage(runs.validate_runs(records, usage, feed)),
        *([log_unknown_fields] if metrics["total"] else []),
    ]
    return run_concurrently(warehouse.spark, operator.call, tasks)[0]


def _append(
    warehouse: Warehouse,
    database: Database | None,
    feed: Feed,
    df: DataFrame,
    open_since_micros: int | None,
) -> None:
    if open_since_micros is not None:
        existing = (
            database.read(feed.target)
            if database
            else warehouse.table(feed.target).read()
        )
        if "_loaded_at" in existing.columns:
            existing = existing.filter(
                F.col("_loaded_at") >= F.timestamp_micros(F.lit(open_since_micros))
            )
        # A multiset difference is correct whether the previous attempt wrote all, some or none of the rows.
        df = df.exceptAll(existing.select(*map(column, df.columns)))
    if database:
        database.append(feed.target, df)
    else:
        warehouse.table(feed.target).append(df)


def _upsert(
    warehouse: Warehouse, database: Database | None, feed: Feed, latest: DataFrame
) -> None:
    droppable = feed.record_fields if feed.drops_sparse_fields else {}
    preserve_flags = {
        field.name: f"__keeps_{index}" for index, field in enumerate(droppable)
    }
    flags = (
        F.array_contains("dropped", name).alias(preserve_flags[field.name])
        for field, name in droppable.items()
    )
    source = latest.select("row.*", *flags)
    update_columns = latest.schema["row"].dataType.names
    if database:
        database.upsert(
            feed.target, source, feed.conflict_columns, kept_if=preserve_flags
        )
        return
    updates = {name: incoming_column(name) for name in update_columns}
    updates |= {
        name: F.when(incoming_column(flag), column(name)).otherwise(updates[name])
        for name, flag in preserve_flags.items()
    }
    merge(warehouse.table(feed.target), source, feed.conflict_columns, updates)


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    feed: Feed,
    open_since_micros: int | None,
    database: Database | None = None,
) -> DataFrame:
    """Validate pages grouped into runs by ``job_id``, write the valid runs and return every run's outcome.

    Rows written by a previous attempt at or after ``open_since_micros`` (epoch microseconds) are not duplicated.
    """
    records = stage(runs.read_records(pages, feed))
    validation = _validate_and_log_unknown_fields(warehouse, records, feed)
    cleaned = runs.clean_records(records, validation, feed)
    deduped = runs.deduplicate_records(cleaned, feed)
    if feed.conflict_columns:
        _upsert(warehouse, database, feed, runs.get_latest_per_key(cleaned, feed))
    else:
        deduped = stage(deduped)
        _append(warehouse, database, feed, deduped.select("row.*"), open_since_micros)
    return validation.join(
        deduped.groupBy("job_id").agg(F.count("*").alias("records_loaded")),
        "job_id",
        "left",
    ).select(
        "job_id",
        F.col("records").alias("records_extracted"),
        "records_loaded",
        F.col("error").alias("error_message"),
    )


def load_runs(
    warehouse: Warehouse,
    pages: DataFrame,
    feed: Feed,
    pending_runs: OpenRuns,
    database: Database | None = None,
) -> DataFrame:
    """Call :func:`load_pages` on a feed's open runs, skipping files outside the pending page ID range."""
    candidates = runs.filter_feed_pages(pages, feed).filter(
        F.col("id").between(*pending_runs.page_ids)
    )
    pending_pages = repartition_if_needed(candidates, "id").join(
        pending_runs.of(feed), "id"
    )
    return load_pages(
        warehouse, pending_pages, feed, pending_runs.interrupted[feed.name], database
    )


def build_failed_outcomes(job_ids: DataFrame, error: Column | str) -> DataFrame:
    """Build a failed outcome with zero counts and the given error for each ``job_id``."""
    counts = (F.lit(0).alias(name) for name in COUNT_COLUMNS)
    return job_ids.select(
        "job_id", *counts, F.lit(error).alias("error_message")
    ).distinct()


def with_status(outcomes: Sequence[DataFrame]) -> DataFrame:
    """Union the outcomes and add ``status``. Those with an ``error_message`` are marked failed with zero counts."""
    succeeded = F.col("error_message").isNull()
    counts = {
        name: F.when(succeeded, F.zeroifnull(name)).otherwise(0)
        for name in COUNT_COLUMNS
    }
    status = F.when(succeeded, SUCCESS).otherwise(FAILED)
    return reduce(DataFrame.unionByName, outcomes).withColumns(
        {"status": status, **counts}
    )


def ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    *feeds: Feed,
    retry_failed: bool = False,
    database: Database | None = None,
) -> None:
    """Load pages not yet marked as processed in the ledger. ``pages`` has the ``staging.raw_pages`` schema.

    Feeds load concurrently. A run with invalid pages is marked failed without affecting other runs. If a write
    fails, its runs are also marked failed, and the error is re-raised after all feeds have finished.
    ``retry_failed`` retries runs that failed validation, for example after widening a column. If ``database``
    is given, the target tables are in that database and only the ledger is kept in the warehouse.
    """
    if min(
        len({feed.name for feed in feeds}), len({feed.target.label for feed in feeds})
    ) < len(feeds):
        raise ValueError("feeds that load together need different names and targets")
    pending_runs = open_runs(warehouse, pages, feeds, retry_failed)
    if None in pending_runs.page_ids:
        return
    errors = []

    def try_load_feed(feed: Feed) -> DataFrame:
        try:
            return load_runs(warehouse, pages, feed, pending_runs, database)
        except Exception as error:
            errors.append(error)
            return build_failed_outcomes(
                pending_runs.of(feed), f"{LOAD_ERROR_PREFIX}{error}"
            )

    ledger.finish_runs(
        warehouse, with_status(run_concurrently(warehouse.spark, try_load_feed, feeds))
    )
    if errors:
        raise errors[0]
