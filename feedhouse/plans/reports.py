"""Exploratory market and library reports. Each writes its chart datasets and returns summary metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import profiling
from feedhouse.operators.ranking import top_n
from feedhouse.plans import library, market
from feedhouse.session import run_concurrently
from feedhouse.warehouse.views import GLOBAL_MARKET_SUMMARY, LATEST_JOBS, LOAD_SUMMARY


def recent_jobs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest run of each of the most recently started jobs."""
    return top_n(
        LATEST_JOBS.over(runs), [F.desc_nulls_first("started_at"), F.desc("id")], limit
    )


def _write(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    run_concurrently(
        spark, lambda name: builders[name]().write.parquet(f"{folder}/{name}"), builders
    )


def _combine_metrics(*metrics: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def market_report(read: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Write the market report to a new ``folder`` and return its summary metrics. ``read`` loads a table by name."""
    snapshots = read("coin_snapshots")
    coin_list = read("coin_list")
    trending = read("trending_snapshots")
    global_snapshots = read("global_snapshots")
    runs = read("etl_jobs")
    spark = snapshots.sparkSession
    market.latest_snapshots(snapshots).write.parquet(f"{folder}/latest_snapshots")
    latest = spark.read.parquet(f"{folder}/latest_snapshots")
    builders = {
        "numeric_summary": lambda: profiling.describe(
            latest.select(*market.DESCRIBED_MEASURES)
        ),
        "change_box": lambda: profiling.box_plot_summary(
            latest, market.DAILY_CHANGE_COLUMN
        ),
        "histograms": lambda: profiling.histograms(
            latest, market.SIZE_MEASURES, count_name="coins"
        ),
        "correlations": lambda: profiling.correlations(
            latest, market.CORRELATED_MEASURES
        ),
        "top_by_rank": lambda: market.top_by_rank(latest),
        "top_by_volume": lambda: market.top_by_volume(latest),
        "symbol_lengths": lambda: market.symbol_lengths(coin_list),
        "global_market": lambda: GLOBAL_MARKET_SUMMARY.over(global_snapshots),
        "trending_by_rank": lambda: trending.orderBy(
            F.asc_nulls_last("market_cap_rank"), "id"
        ),
        "recent_jobs": lambda: recent_jobs(runs),
        "load_summary": lambda: LOAD_SUMMARY.over(runs),
    }
    _write(spark, folder, builders)
    return _combine_metrics(
        snapshots.agg(F.count("*").alias("snapshot_rows")),
        coin_list.agg(F.count("*").alias("list_rows")),
        global_snapshots.agg(F.count("*").alias("global_rows")),
        trending.agg(F.count("*").alias("trending_rows")),
        latest.agg(F.count("*").alias("market_coins")),
        coin_list.agg(F.count_distinct("coin_id").alias("listed_coins")),
        runs.agg(F.count_distinct("job_name").alias("job_names")),
        market.top_by_rank(latest, 1).select(F.col("coin_id").alias("leading_coin_id")),
    )


def library_report(read: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Write the library report to a new ``folder`` and return its summary metrics. ``read`` loads a table by name."""
    books = read("books")
    builders = {
        "numeric_summary": lambda: profiling.describe(
            books.select(*library.DESCRIBED_MEASURES)
        ),
        "column_profile": lambda: profiling.column_profile(books),
        "by_subject": lambda: profiling.value_counts(books, "subject", "total_books"),
        "by_decade": lambda: library.by_decade(books),
        "top_books": lambda: library.top_books(books),
        "top_authors": lambda: library.top_authors(books),
        "flag_shares": lambda: profiling.flag_shares(
            books, library.AVAILABILITY_FLAGS, "total_books"
        ),
    }
    _write(books.sparkSession, folder, builders)
    return library.summary(books)
