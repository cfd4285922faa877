"""API-to-staging ingestion jobs that replay ``feed_runs`` against the responses recorded in ``feed_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.plans.feeds import (
    COIN_MARKETS,
    GLOBAL_MARKET,
    SUBJECT_BOOKS,
    TRENDING_COINS,
    Feed,
)
from feedhouse.plans.ingest import COUNT_COLUMNS
from feedhouse.plans.runs import extract_endpoint_parameter, explode_records
from feedhouse.plans.triggered import (
    Source,
    to_triggered_feed,
    land_runs,
    make_replay_source,
    run_feed,
    run_feed_unrecorded,
)
from feedhouse.queries.common import create_scratch_warehouse
from feedhouse.session import run_concurrently
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse import ledger
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import ETL_JOBS


def _runs_and_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Source]:
    runs_df = read_table(spark, data_dir, "feed_runs").withColumnRenamed(
        "subjects", "fan_out"
    )
    return runs_df, make_replay_source(read_table(spark, data_dir, "feed_responses"))


def rest_fan_out(
    spark: SparkSession, data_dir: str, feed: Feed = SUBJECT_BOOKS
) -> DataFrame:
    """Fetch one page per subject, land each run's pages atomically, and tag each book record with its subject."""
    runs_df, source = _runs_and_source(spark, data_dir)
    landing = land_runs(
        Warehouse.scratch(spark), runs_df, to_triggered_feed(feed), source
    )
    subject = extract_endpoint_parameter(feed)
    record = F.col("record")
    return (
        explode_records(landing.pages, to_triggered_feed(feed))
        .filter("pos IS NOT NULL")
        .select(
            "run_id",
            subject.alias(feed.endpoint_column),
            (F.col("pos") + 1).alias("pos"),
            json_values.string(json_values.member(record, "key")).alias("olid"),
            F.to_json(
                json_values.set_object_key(record, feed.endpoint_column, subject)
            ).alias("record"),
            "extracted_at",
        )
    )


def fetch_and_stage_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the market endpoint using each run's options, then clean, validate and append the records."""
    runs_df, source = _runs_and_source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = to_triggered_feed(COIN_MARKETS)
    run_feed(warehouse, runs_df, feed, source)
    data_columns = (
        name for name in COIN_MARKETS.target.columns if name not in ("id", "_loaded_at")
    )
    return warehouse.table(feed.target).read().select("run_id", *data_columns)


def run_feeds_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three coin jobs, which share the ledger, concurrently with the book job and return every run's outcome."""
    runs_df, source = _runs_and_source(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, ETL_JOBS)

    def run_job(feed: Feed) -> DataFrame | None:
        return (run_feed_unrecorded if feed is SUBJECT_BOOKS else run_feed)(
            warehouse, runs_df, to_triggered_feed(feed), source
        )

    *_, book_runs_df = run_concurrently(
        spark, run_job, (COIN_MARKETS, GLOBAL_MARKET, TRENDING_COINS, SUBJECT_BOOKS)
    )
    coin_runs_df = (
        ledger.entries(warehouse)
        .filter("run_id IS NOT NULL")
        .withColumnRenamed("id", "job_id")
    )
    named_book_runs_df = book_runs_df.join(
        runs_df.select("run_id", "job_name"), "run_id"
    )
    counts = (F.col(name).cast("int") for name in COUNT_COLUMNS)
    return coin_runs_df.unionByName(
        named_book_runs_df, allowMissingColumns=True
    ).select("run_id", "job_name", "job_id", "status", *counts, "error_message")
