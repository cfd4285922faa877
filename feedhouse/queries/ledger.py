"""Jobs that update and query the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.plans import reports
from feedhouse.plans.feeds import FEEDS
from feedhouse.plans.ingest import open_runs
from feedhouse.queries.common import (
    FINISHED_RUNS_SQL,
    RUN_SUMMARY_SQL,
    create_scratch_warehouse,
)
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse import views
from feedhouse.warehouse.ledger import entries, finish_runs
from feedhouse.warehouse.tables import ETL_JOBS


def ledger_start_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a ledger run for each landed extraction that has not been loaded yet, and return those runs."""
    warehouse = create_scratch_warehouse(spark, data_dir, ETL_JOBS)
    open_runs(warehouse, read_table(spark, data_dir, "raw_pages"), list(FEEDS.values()))
    runs_df = entries(warehouse).filter(F.col("last_page_id").isNotNull())
    return runs_df.select(
        "endpoint",
        "extracted_at",
        "last_page_id",
        "status",
        "records_extracted",
        "records_loaded",
    )


LEDGER_START_RUNS_SQL = """
    SELECT if(endpoint LIKE '/subjects/%.json', '/subjects/{subject}.json', endpoint) AS endpoint, extracted_at,
           max(id) AS last_page_id, 'running' AS status,
           CAST(0 AS BIGINT) AS records_extracted, CAST(0 AS BIGINT) AS records_loaded
    FROM raw_pages
    WHERE endpoint LIKE '/subjects/%.json'
       OR endpoint IN ('/coins/markets', '/coins/list', '/global', '/search/trending', '/entities')
    GROUP BY 1, 2
"""


def ledger_finish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply job completion events to the ledger, setting each run's status, counts, error, end time and duration."""
    warehouse = create_scratch_warehouse(spark, data_dir, ETL_JOBS)
    finish_runs(warehouse, read_table(spark, data_dir, "job_finishes"))
    count_columns = {
        name: F.col(name).cast("int")
        for name in ("records_extracted", "records_loaded")
    }
    return (
        entries(warehouse)
        .drop("extracted_at", "last_page_id", "run_id")
        .withColumns(count_columns)
    )


LEDGER_FINISH_RUNS_SQL = FINISHED_RUNS_SQL


def latest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each job."""
    return views.LATEST_JOBS.over(read_table(spark, data_dir, "etl_jobs"))


LATEST_JOBS_SQL = "SELECT DISTINCT ON (job_name) * FROM etl_jobs ORDER BY started_at DESC NULLS FIRST, id DESC"


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each of the 20 most recently started jobs."""
    return reports.recent_jobs(read_table(spark, data_dir, "etl_jobs"))


RECENT_JOBS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS FIRST, id DESC) AS INTEGER) AS place, *
    FROM ({LATEST_JOBS_SQL}) QUALIFY place <= 20
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finished runs and their record counts by source."""
    return views.LOAD_SUMMARY.over(read_table(spark, data_dir, "etl_jobs"))


LOAD_SUMMARY_SQL = f"WITH runs AS (FROM etl_jobs) {RUN_SUMMARY_SQL}"
