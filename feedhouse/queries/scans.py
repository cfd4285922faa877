"""Jobs that replay pagination over the HTTP responses recorded in ``api_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.plans.extract import land_pages, quarantine_failed_scans
from feedhouse.sources.datasets import read_table
from feedhouse.sources.paging import endpoint_usage, replay_scans
from feedhouse.warehouse.store import Warehouse


def _read_scan_records(
    spark: SparkSession, data_dir: str, pagination_type: str
) -> DataFrame:
    scans = replay_scans(
        read_table(spark, data_dir, "api_responses").filter(
            F.col("pagination_type") == pagination_type
        )
    )
    quarantine_failed_scans(Warehouse.scratch(spark), scans)
    return scans.records().select("scan_id", "page_no", "pos", "record_id", "record")


def rest_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from unpaginated endpoints, regardless of the response body's structure."""
    return _read_scan_records(spark, data_dir, "none").drop("page_no")


def rest_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from endpoints that use offset/limit pagination."""
    return _read_scan_records(spark, data_dir, "offset")


def rest_page_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from endpoints that use page-number pagination."""
    return _read_scan_records(spark, data_dir, "page")


def rest_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from endpoints that use cursor pagination."""
    return _read_scan_records(spark, data_dir, "cursor")


def rest_link_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from endpoints that use ``Link`` header pagination."""
    return _read_scan_records(spark, data_dir, "link")


def rest_scan_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scans as one extraction, land the pages of successful scans, and return each scan's outcome."""
    scans = replay_scans(read_table(spark, data_dir, "api_responses"))
    warehouse = Warehouse.scratch(spark)
    land_pages(warehouse, scans)
    quarantine_failed_scans(warehouse, scans)
    return scans.outcomes().drop("reason")


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics per endpoint: scans, requests, retries, errors and records extracted."""
    return endpoint_usage(read_table(spark, data_dir, "api_responses"))


EXTRACTION_STATS_SQL = """
    WITH assessed AS (
        SELECT *, coalesce(http_status IN (429, 500, 502, 503, 504), false) AS retried,
               CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
        FROM api_responses
    )
    SELECT base_url, endpoint, count(DISTINCT scan_id) AS scans,
           count(*) FILTER (NOT retried) AS requests_made, count(*) FILTER (retried) AS retries,
           count(*) FILTER (NOT retried AND document IS NULL) AS errors,
           CAST(coalesce(sum(json_array_length(coalesce(
               json_extract(document, '/' || results_key), json_extract(document, '/data'), document
           ))), 0) AS BIGINT) AS records_extracted
    FROM assessed GROUP BY ALL
"""
