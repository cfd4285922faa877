"""Queries that backfill each streaming job from a full table in multiple micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedhouse.plans.coin_star import FACT_INPUTS, fold_coin_changes
from feedhouse.queries.common import (
    FACTS_SQL,
    FINISHED_RUNS_SQL,
    MEASURES_SQL,
    PRICE_MEASURES_SQL,
    RUN_SUMMARY_SQL,
    create_scratch_warehouse,
)
from feedhouse.sources.datasets import read_table
from feedhouse.streaming import coins, loads, pages
from feedhouse.streaming.runner import backfill
from feedhouse.warehouse.calendar import extend_calendar
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import DIM_COINS, FACT_COIN_DAILY


def stream_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market pages incrementally as they land, without buffering a full extraction."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        pages.market_pages(read_table(spark, data_dir, "raw_pages")),
        partial(pages.load_pages, warehouse),
    )
    return warehouse.table(pages.MARKET_QUOTES).read().drop("_loaded_at")


def stream_coin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the coin dimension from catalogue rows, handling late-arriving and duplicate records."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COINS)
    backfill(
        read_table(spark, data_dir, "coin_list"),
        partial(coins.maintain_dimension, warehouse),
    )
    fold_coin_changes(warehouse)
    return (
        warehouse.table(DIM_COINS)
        .read()
        .select("coin_id", "id", "symbol", "name", "image_url", "_extracted_at")
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming snapshots into the fact table, deduplicating even those redelivered days later."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COINS)
    extend_calendar(warehouse)
    job = partial(coins.maintain_facts, warehouse)
    backfill(read_table(spark, data_dir, "coin_snapshots").select(*FACT_INPUTS), job)
    return warehouse.table(FACT_COIN_DAILY).read().drop("id", "_loaded_at")


STREAM_FACT_LOAD_SQL = f"SELECT DISTINCT coin_key, date_key, {MEASURES_SQL}, _extracted_at FROM ({FACTS_SQL})"


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each coin's daily price, high, low and volume as snapshots arrive."""
    warehouse = Warehouse.scratch(spark)
    job = partial(coins.maintain_days, warehouse)
    backfill(
        read_table(spark, data_dir, "coin_snapshots").select(
            *coins.DAILY_INPUT_COLUMNS
        ),
        job,
    )
    daily_df = warehouse.read(coins.COIN_DAILY_VIEW.label)
    return daily_df.select(
        "coin_id",
        "full_date",
        "avg_price",
        "max_high",
        "min_low",
        "total_volume",
        "data_points",
    )


STREAM_DAILY_PERFORMANCE_SQL = f"""
    SELECT coin_id, CAST(last_updated AS DATE) AS full_date, {PRICE_MEASURES_SQL}
    FROM coin_snapshots WHERE last_updated IS NOT NULL GROUP BY ALL
"""


def stream_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-source load summary from job completion events, which may revise earlier outcomes."""
    warehouse = Warehouse.scratch(spark)
    job = partial(
        loads.maintain_load_summary, warehouse, read_table(spark, data_dir, "etl_jobs")
    )
    backfill(read_table(spark, data_dir, "job_finishes"), job)
    return warehouse.table(loads.LOAD_SUMMARY).read()


STREAM_LOAD_SUMMARY_SQL = f"WITH runs AS ({FINISHED_RUNS_SQL}) {RUN_SUMMARY_SQL}"
