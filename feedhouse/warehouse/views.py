"""Reporting views. Each is defined once and can be published to the catalog or evaluated against DataFrames.

Every sort order ends in a unique tiebreaker column. Spark sends equal sort keys to the same partition, so without
it a date or rank shared by many rows would cause skew and be sorted by a single executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedhouse.model import TableDef
from feedhouse.warehouse import hot_keys
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    BOOKS,
    COIN_CHANGES,
    DIM_COINS,
    DIM_DATE,
    ETL_JOBS,
    FACT_COIN_DAILY,
    GLOBAL_SNAPSHOTS,
    JOB_FINISHES,
    JOB_STARTS,
    TRENDING_SNAPSHOTS,
)


@dataclass(frozen=True)
class View:
    """A Spark SQL query template in which each ``{name}`` placeholder refers to a table in ``tables``."""

    label: str
    tables: tuple[TableDef, ...]
    query: str

    def over(self, *dfs: DataFrame) -> DataFrame:
        """Evaluate the view against the given DataFrames, one per entry in ``tables`` and in the same order."""
        inputs = {table.name: df for table, df in zip(self.tables, dfs, strict=True)}
        return dfs[0].sparkSession.sql(self.query, **inputs)

    def publish(self, warehouse: Warehouse, **sources: str) -> None:
        """Create or replace the view over the warehouse tables. ``sources`` maps table names to SQL overrides."""
        table_refs = {
            table.name: sources.get(table.name) or warehouse.table(table).name
            for table in self.tables
        }
        warehouse.create_view(
            self.label,
            self.query.format(**table_refs),
            [table.label for table in self.tables],
        )


# Use the latest finish event for each run. Record counts are set to 0 if they are null or the run failed.
LEDGER = View(
    ETL_JOBS.label,
    (JOB_STARTS, JOB_FINISHES),
    """
    WITH calls AS (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY called_at DESC, call_id DESC) AS age
        FROM {job_finishes}
    ), finish AS (
        SELECT job_id, status, error_message, called_at,
               if(status = 'failed', 0, coalesce(records_extracted, 0)) AS records_extracted,
               if(status = 'failed', 0, coalesce(records_loaded, 0)) AS records_loaded
        FROM calls WHERE age = 1
    )
    SELECT id, job_name, source_api, endpoint, coalesce(finish.status, run.status) AS status,
           coalesce(finish.records_extracted, run.records_extracted) AS records_extracted,
           coalesce(finish.records_loaded, run.records_loaded) AS records_loaded,
           nvl2(job_id, finish.error_message, run.error_message) AS error_message,
           started_at, coalesce(called_at, finished_at) AS finished_at,
           nvl2(job_id,
                try_cast((unix_micros(called_at) * 1.0 - unix_micros(started_at)) / 1000000 AS DECIMAL(10, 2)),
                duration_seconds) AS duration_seconds,
           run.* EXCEPT (id, job_name, source_api, endpoint, status, records_extracted, records_loaded,
                         error_message, started_at, finished_at, duration_seconds)
    FROM {job_starts} AS run LEFT JOIN finish ON job_id = id
    """,
)

CURRENT_COINS = View(
    "dim.v_current_coins",
    (DIM_COINS, COIN_CHANGES),
    """
    SELECT * FROM {dim_coins} AS coin ANTI JOIN {coin_changes} AS change ON change.coin_id = coin.coin_id
    UNION ALL
    SELECT * EXCEPT (age)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY _extracted_at DESC, _listing_id DESC) AS age
        FROM {coin_changes}
    )
    WHERE age = 1
    """,
)

COIN_STAR = (FACT_COIN_DAILY, DIM_COINS, DIM_DATE)

# Compute the mean from the exact sum, because avg() on a decimal would round to 12 decimal places.
PRICE_MEASURES = (
    "try_divide(CAST(sum(current_price) AS DOUBLE), count(current_price)) AS avg_price",
    "max(high_24h) AS max_high",
    "min(low_24h) AS min_low",
    "sum(CAST(total_volume AS DECIMAL(28, 0))) AS total_volume",
    "count(*) AS data_points",
)

COIN_DAILY_SUMMARY = View(
    "analytics.v_coin_daily_summary",
    COIN_STAR,
    """
    SELECT coin.coin_id, coin.symbol, coin.name, calendar.full_date, calendar.day_of_week,
           fact.current_price, fact.market_cap, fact.market_cap_rank, fact.total_volume,
           fact.high_24h, fact.low_24h, fact.price_change_24h, fact.price_change_percentage_24h
    FROM {fact_coin_daily} AS fact
    JOIN {dim_date} AS calendar USING (date_key)
    JOIN {dim_coins} AS coin ON coin.id = fact.coin_key
    ORDER BY calendar.full_date DESC, fact.market_cap_rank NULLS LAST, fact.id
    """,
)

TOP_COINS_BY_MARKET_CAP = View(
    "analytics.v_top_coins_by_market_cap",
    COIN_STAR,
    """
    SELECT coin.coin_id, coin.symbol, coin.name, fact.current_price, fact.market_cap, fact.market_cap_rank,
           fact.total_volume, fact.price_change_percentage_24h, calendar.full_date
    FROM {fact_coin_daily} AS fact
    JOIN {dim_date} AS calendar USING (date_key)
    JOIN {dim_coins} AS coin ON coin.id = fact.coin_key
    WHERE fact.market_cap_rank <= 10
    ORDER BY fact.market_cap_rank, fact.id
    """,
)

# The "weekly" name is kept for existing dashboards, although the grain is one row per coin per day.
DAILY_PERFORMANCE = View(
    "analytics.v_weekly_performance",
    COIN_STAR,
    f"""
    WITH daily AS (
        SELECT coin_key, date_key, {", ".join(PRICE_MEASURES)} FROM {{fact_coin_daily}} GROUP BY coin_key, date_key
    )
    SELECT coin.coin_id, coin.symbol, coin.name, calendar.year, calendar.month, calendar.day,
           daily.avg_price, daily.max_high, daily.min_low, daily.total_volume, daily.data_points
    FROM daily
    JOIN {{dim_date}} AS calendar USING (date_key)
    JOIN {{dim_coins}} AS coin ON coin.id = daily.coin_key
    ORDER BY date_key DESC, coin.coin_id
    """,
)

BOOKS_BY_SUBJECT = View(
    "analytics.v_books_by_subject",
    (BOOKS,),
    """
    SELECT subject, count(*) AS total_books,
           min(first_publish_year) AS earliest_published, max(first_publish_year) AS latest_published
    FROM {books}
    WHERE subject IS NOT NULL
    GROUP BY subject
    ORDER BY total_books DESC, subject
    """,
)

TRENDING_COINS = View(
    "analytics.v_trending_coins",
    (TRENDING_SNAPSHOTS,),
    """
    SELECT coin_id, name, symbol, market_cap_rank, score, price_btc, _extracted_at
    FROM {trending_snapshots}
    ORDER BY score DESC NULLS FIRST, id
    """,
)

GLOBAL_MARKET_SUMMARY = View(
    "analytics.v_global_market_summary",
    (GLOBAL_SNAPSHOTS,),
    """
    SELECT * EXCEPT (id, _loaded_at)
    FROM {global_snapshots}
    ORDER BY _extracted_at DESC NULLS FIRST, id DESC
    LIMIT 1
    """,
)

LATEST_JOBS = View(
    "metadata.v_latest_jobs",
    (ETL_JOBS,),
    """
    SELECT id, job_name, source_api, endpoint, status, records_extracted, records_loaded, error_message,
           started_at, finished_at, duration_seconds
    FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC NULLS FIRST, id DESC) AS age
        FROM {etl_jobs}
    )
    WHERE age = 1
    """,
)

LOAD_SUMMARY = View(
    "metadata.v_load_summary",
    (ETL_JOBS,),
    """
    SELECT source_api, count(*) AS total_jobs,
           count_if(status = 'success') AS successful_jobs, count_if(status = 'failed') AS failed_jobs,
           sum(records_extracted) AS total_extracted, sum(records_loaded) AS total_loaded,
           max(finished_at) AS last_run
    FROM {etl_jobs}
    WHERE status IN ('success', 'failed')
    GROUP BY source_api
    """,
)

REPORT_VIEWS = (
    COIN_DAILY_SUMMARY,
    TOP_COINS_BY_MARKET_CAP,
    DAILY_PERFORMANCE,
    BOOKS_BY_SUBJECT,
    TRENDING_COINS,
    GLOBAL_MARKET_SUMMARY,
    LATEST_JOBS,
    LOAD_SUMMARY,
)


def publish_views(warehouse: Warehouse, find_hot_coins: bool = True) -> None:
    """Create or replace all reporting views. They reflect later loads without being republished.

    Views that join each fact row to the coin dimension salt the hot keys. ``find_hot_coins`` reruns hot key detection.
    """
    if find_hot_coins:
        hot_keys.detect_hot_keys(warehouse, FACT_COIN_DAILY, "coin_key")
    for view in (LEDGER, CURRENT_COINS):
        view.publish(warehouse)
    base_views = {
        "etl_jobs": warehouse.name(LEDGER.label),
        "dim_coins": warehouse.name(CURRENT_COINS.label),
    }
    facts_sql, coins_sql = hot_keys.build_salted_sql(
        warehouse, FACT_COIN_DAILY, "coin_key", base_views["dim_coins"], "id"
    )
    for view in REPORT_VIEWS:
        needs_salting = view in (COIN_DAILY_SUMMARY, TOP_COINS_BY_MARKET_CAP)
        view.publish(
            warehouse,
            **(
                {"fact_coin_daily": facts_sql, "dim_coins": coins_sql}
                if needs_salting
                else base_views
            ),
        )
