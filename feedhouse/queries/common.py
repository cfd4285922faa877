"""Shared helpers for the query jobs: scratch warehouse setup and DuckDB SQL fragments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from feedhouse.model import TableDef
from feedhouse.plans.lifecycle import import_tables
from feedhouse.warehouse.store import Warehouse

# Cutoff for jobs that load in two batches: rows stored before this time go in the first batch.
FIRST_LOAD_UNTIL = datetime(2026, 1, 1, tzinfo=UTC)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableDef
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given dataset tables."""
    warehouse = Warehouse.scratch(spark)
    import_tables(warehouse, data_dir, tables)
    return warehouse


LOADABLE_SQL = """
    year(last_updated) BETWEEN 2022 AND 2027 AND coalesce(abs(price_change_percentage_24h) < 10000, true)
"""

MEASURES_SQL = """
    current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h,
    CAST(price_change_percentage_24h AS DECIMAL(8, 4)) AS price_change_percentage_24h
"""

FACTS_SQL = f"""
    SELECT coin.id AS coin_key, coin_id, coin.symbol, coin.name, CAST(last_updated AS DATE) AS full_date,
           CAST(strftime(last_updated, '%Y%m%d') AS INTEGER) AS date_key, {MEASURES_SQL},
           snapshot._extracted_at, snapshot._loaded_at
    FROM coin_snapshots AS snapshot JOIN dim_coins AS coin USING (coin_id)
    WHERE {LOADABLE_SQL}
"""

PRICE_MEASURES_SQL = """
    CAST(sum(current_price) AS DOUBLE) / count(current_price) AS avg_price,
    max(high_24h) AS max_high, min(low_24h) AS min_low,
    CAST(sum(total_volume) AS DECIMAL(38, 0)) AS total_volume, count(*) AS data_points
"""

LATEST_SNAPSHOTS_SQL = """
    SELECT * FROM coin_snapshots
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC NULLS FIRST, id DESC) = 1
"""

MERGED_COINS_SQL = """
    WITH listed AS (
        SELECT * FROM coin_list
        WHERE length(coin_id) <= 100 AND length(symbol) <= 20 AND length(name) <= 255
        QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY _extracted_at DESC NULLS LAST, id DESC) = 1
    )
    SELECT coin_id,
           coalesce(coin.id, (SELECT greatest(max(id), 0) FROM dim_coins)
                             + row_number() OVER (PARTITION BY coin.id IS NULL ORDER BY coin_id)) AS id,
           coalesce(listed.symbol, coin.symbol) AS symbol, coalesce(listed.name, coin.name) AS name, image_url,
           if(listed.id IS NULL, coin._extracted_at, listed._extracted_at) AS _extracted_at,
           CASE WHEN coin.id IS NULL THEN 'inserted' WHEN listed.id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM dim_coins AS coin FULL JOIN listed USING (coin_id)
"""

FINISHED_RUNS_SQL = """
    WITH last_call AS (
        SELECT * FROM job_finishes
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY called_at DESC, call_id DESC) = 1
    )
    SELECT run.* FROM etl_jobs AS run ANTI JOIN last_call ON job_id = id
    UNION ALL
    SELECT id, job_name, source_api, endpoint, last_call.status,
           if(last_call.status = 'failed', 0, coalesce(last_call.records_extracted, 0)),
           if(last_call.status = 'failed', 0, coalesce(last_call.records_loaded, 0)),
           last_call.error_message, started_at, called_at,
           TRY_CAST(round((epoch_us(called_at) - epoch_us(started_at)) * 0.000001, 2) AS DECIMAL(10, 2))
    FROM etl_jobs JOIN last_call ON job_id = id
"""

RUN_SUMMARY_SQL = """
    SELECT source_api, count(*) AS total_jobs,
           count(*) FILTER (status = 'success') AS successful_jobs, count(*) FILTER (status = 'failed') AS failed_jobs,
           CAST(sum(records_extracted) AS BIGINT) AS total_extracted,
           CAST(sum(records_loaded) AS BIGINT) AS total_loaded,
           max(finished_at) AS last_run
    FROM runs WHERE status IN ('success', 'failed') GROUP BY source_api
"""
