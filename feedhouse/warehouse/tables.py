"""Definitions of the warehouse's tables: staging, dimensions, facts and metadata."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from feedhouse.model import Field, TableDef

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 8)
AMOUNT = DecimalType(18, 2)

NOW = "current_timestamp()"
ID = Field("id", BIGINT, required=True)
RUN_ID = Field("run_id", BIGINT)
LOADED_AT = Field("_loaded_at", TIMESTAMP, default=NOW)
STAGING_AUDIT_FIELDS = (Field("_extracted_at", TIMESTAMP, default=NOW), LOADED_AT)
MODEL_AUDIT_FIELDS = (Field("_extracted_at", TIMESTAMP), LOADED_AT)

LAYERS = ("staging", "dim", "fact", "metadata", "analytics")

RAW_PAGES = TableDef(
    "staging",
    "raw_pages",
    (
        ID,
        Field("source_api", TEXT, 255, required=True),
        Field("endpoint", TEXT, 500, required=True),
        Field("raw_payload", TEXT, required=True, holds_json=True),
        Field("extracted_at", TIMESTAMP, default=NOW),
        Field("loaded_at", TIMESTAMP, default=NOW),
    ),
    is_log=True,
)

COIN_SNAPSHOTS = TableDef(
    "staging",
    "coin_snapshots",
    (
        ID,
        Field("coin_id", TEXT, 100, required=True),
        Field("symbol", TEXT, 20, required=True),
        Field("name", TEXT, 255, required=True),
        Field("image", TEXT),
        Field("current_price", PRICE),
        Field("market_cap", BIGINT),
        Field("market_cap_rank", INT),
        Field("fully_diluted_valuation", BIGINT),
        Field("total_volume", BIGINT),
        Field("high_24h", PRICE),
        Field("low_24h", PRICE),
        Field("price_change_24h", PRICE),
        Field("price_change_percentage_24h", DecimalType(10, 4)),
        Field("market_cap_change_24h", AMOUNT),
        Field("market_cap_change_percentage_24h", DecimalType(10, 4)),
        Field("circulating_supply", AMOUNT),
        Field("total_supply", AMOUNT),
        Field("max_supply", AMOUNT),
        Field("ath", PRICE),
        Field("ath_change_percentage", DecimalType(12, 4)),
        Field("ath_date", TIMESTAMP),
        Field("atl", PRICE),
        Field("atl_change_percentage", DecimalType(12, 4)),
        Field("atl_date", TIMESTAMP),
        Field("roi", TEXT, holds_json=True),
        Field("last_updated", TIMESTAMP),
        *STAGING_AUDIT_FIELDS,
    ),
)

COIN_LIST = TableDef(
    "staging",
    "coin_list",
    (
        ID,
        Field("coin_id", TEXT, 200, required=True),
        Field("symbol", TEXT, 100, required=True),
        Field("name", TEXT, 500, required=True),
        *STAGING_AUDIT_FIELDS,
    ),
)

GLOBAL_SNAPSHOTS = TableDef(
    "staging",
    "global_snapshots",
    (
        ID,
        Field("active_cryptocurrencies", INT),
        Field("markets", INT),
        Field("total_market_cap_usd", AMOUNT),
        Field("total_volume_usd", AMOUNT),
        Field("bitcoin_dominance_pct", DecimalType(8, 4)),
        Field("ethereum_dominance_pct", DecimalType(8, 4)),
        Field("market_cap_change_pct_24h", DecimalType(10, 4)),
        Field("updated_at", TIMESTAMP),
        *STAGING_AUDIT_FIELDS,
    ),
)

TRENDING_SNAPSHOTS = TableDef(
    "staging",
    "trending_snapshots",
    (
        ID,
        Field("coin_id", TEXT, 200, required=True),
        Field("name", TEXT, 500, required=True),
        Field("symbol", TEXT, 100, required=True),
        Field("market_cap_rank", INT),
        Field("thumb", TEXT, 500),
        Field("small", TEXT, 500),
        Field("large", TEXT, 500),
        Field("slug", TEXT, 200),
        Field("score", INT),
        Field("price_btc", PRICE),
        Field("data", TEXT, holds_json=True),
        *STAGING_AUDIT_FIELDS,
    ),
)

BOOKS = TableDef(
    "staging",
    "books",
    (
        ID,
        Field("olid", TEXT, 100, required=True),
        Field("title", TEXT, 1000, required=True),
        Field("edition_count", INT),
        Field("cover_id", BIGINT),
        Field("cover_edition_key", TEXT, 100),
        Field("subject", TEXT, 100),
        Field("ia_collection", TEXT, holds_json=True),
        Field("printdisabled", BOOLEAN),
        Field("lending_edition", TEXT, 100),
        Field("lending_identifier", TEXT, 100),
        Field("authors", TEXT, holds_json=True),
        Field("first_publish_year", INT),
        Field("ia", TEXT, 100),
        Field("public_scan", BOOLEAN),
        Field("has_fulltext", BOOLEAN),
        Field("availability", TEXT, holds_json=True),
        Field("cover_url", TEXT),
        *STAGING_AUDIT_FIELDS,
    ),
)

DIM_COINS = TableDef(
    "dim",
    "dim_coins",
    (
        ID,
        Field("coin_id", TEXT, 100, required=True),
        Field("symbol", TEXT, 20, required=True),
        Field("name", TEXT, 255, required=True),
        Field("image_url", TEXT),
        # ID of the coin_list row that last updated this coin, used to detect stale, late-arriving rows.
        Field("_listing_id", BIGINT),
        *MODEL_AUDIT_FIELDS,
    ),
    natural_key=("coin_id",),
)

DIM_CATEGORIES = TableDef(
    "dim",
    "dim_categories",
    (
        ID,
        Field("external_id", TEXT, 255, required=True),
        Field("name", TEXT, 500, required=True),
        Field("parent_category_id", BIGINT, parent="dim.dim_categories"),
        Field("level", INT, default="1"),
        *MODEL_AUDIT_FIELDS,
    ),
    natural_key=("external_id",),
)

DIM_ENTITIES = TableDef(
    "dim",
    "dim_entities",
    (
        ID,
        Field("external_id", TEXT, 255, required=True),
        Field("name", TEXT, 500, required=True),
        Field("description", TEXT),
        Field("category", TEXT),
        Field("status", TEXT, default="'active'"),
        Field("created_at", TIMESTAMP, default=NOW),
        Field("updated_at", TIMESTAMP, default=NOW),
        # Change feed sequence number of the record that last updated this entity.
        Field("_record_no", BIGINT),
        *MODEL_AUDIT_FIELDS,
    ),
    natural_key=("external_id",),
)

DIM_DATE = TableDef(
    "dim",
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True),
        Field("month", INT, required=True),
        Field("month_name", TEXT, 20),
        Field("day", INT, required=True),
        Field("day_of_week", TEXT, 20),
        Field("is_weekend", BOOLEAN),
        Field("is_holiday", BOOLEAN, default="false"),
    ),
    primary_key="date_key",
)

FACT_COIN_DAILY = TableDef(
    "fact",
    "fact_coin_daily",
    (
        ID,
        Field("coin_key", BIGINT, required=True, parent=DIM_COINS.label),
        Field("date_key", INT, required=True, parent=DIM_DATE.label),
        Field("current_price", PRICE),
        Field("market_cap", BIGINT),
        Field("market_cap_rank", INT),
        Field("total_volume", BIGINT),
        Field("high_24h", PRICE),
        Field("low_24h", PRICE),
        Field("price_change_24h", PRICE),
        Field("price_change_percentage_24h", DecimalType(8, 4)),
        *MODEL_AUDIT_FIELDS,
    ),
    monthly_by="date_key",
)

FACT_EVENTS = TableDef(
    "fact",
    "fact_events",
    (
        ID,
        Field("entity_key", BIGINT, required=True, parent=DIM_ENTITIES.label),
        Field("date_key", INT, required=True, parent=DIM_DATE.label),
        Field("event_type", TEXT, 100, required=True),
        Field("metric_value", DecimalType(15, 4)),
        Field("metric_count", INT, default="1"),
        Field("source", TEXT, 255),
        # Change feed sequence number of the event's source record, used to detect redelivered records.
        Field("_record_no", BIGINT),
        *MODEL_AUDIT_FIELDS,
    ),
    monthly_by="date_key",
)

# The job ledger as exposed to readers: a view over the two log tables below.
ETL_JOBS = TableDef(
    "metadata",
    "etl_jobs",
    (
        ID,
        Field("job_name", TEXT, 255, required=True),
        Field("source_api", TEXT, 255),
        Field("endpoint", TEXT, 500),
        Field("status", TEXT, 50, required=True, default="'running'"),
        Field("records_extracted", BIGINT, default="0"),
        Field("records_loaded", BIGINT, default="0"),
        Field("error_message", TEXT),
        Field("started_at", TIMESTAMP, default=NOW),
        Field("finished_at", TIMESTAMP),
        Field("duration_seconds", DecimalType(10, 2)),
        # These link a job run to either an extraction (with its maximum page ID) or a triggered run.
        Field("extracted_at", TIMESTAMP),
        Field("last_page_id", BIGINT),
        RUN_ID,
    ),
)

JOB_STARTS = replace(ETL_JOBS, name="job_starts", is_log=True)

JOB_FINISHES = TableDef(
    "metadata",
    "job_finishes",
    (
        Field("call_id", BIGINT),
        Field("job_id", BIGINT),
        Field("status", TEXT, required=True),
        Field("records_extracted", BIGINT),
        Field("records_loaded", BIGINT),
        Field("error_message", TEXT),
        Field("called_at", TIMESTAMP, required=True, default=NOW),
    ),
    primary_key=None,
    is_log=True,
)

STANDARD_TABLES = (
    RAW_PAGES,
    COIN_SNAPSHOTS,
    COIN_LIST,
    GLOBAL_SNAPSHOTS,
    TRENDING_SNAPSHOTS,
    BOOKS,
    DIM_COINS,
    DIM_CATEGORIES,
    DIM_ENTITIES,
    DIM_DATE,
    FACT_COIN_DAILY,
    FACT_EVENTS,
    ETL_JOBS,
)

# The tables below are created by the first job that needs them.

# Maps each ingest run to the raw pages it covers.
JOB_PAGES = TableDef(
    "metadata",
    "job_pages",
    (Field("job_name", TEXT), Field("job_id", BIGINT), Field("page_id", BIGINT)),
    primary_key=None,
    is_log=True,
)

# Schema drift per run: each source field missing from the target schema, and how many records populated it.
UNKNOWN_FIELDS = TableDef(
    "metadata",
    "unknown_fields",
    (
        Field("job_name", TEXT),
        Field("job_id", BIGINT),
        Field("name", TEXT),
        Field("present", BIGINT),
    ),
    primary_key=None,
    is_log=True,
)

# New coin versions that a stream has not yet compacted into the dimension table.
COIN_CHANGES = TableDef(
    "dim",
    "coin_changes",
    (replace(ID, parent=DIM_COINS.label), *DIM_COINS.fields[1:]),
    primary_key=None,
    is_log=True,
)

ENTITIES = TableDef(
    "staging",
    "entities",
    (
        ID,
        Field("external_id", TEXT, required=True),
        Field("name", TEXT),
        Field("description", TEXT),
        Field("category", TEXT),
        Field("status", TEXT),
        Field("address_city", TEXT),
        Field("created_at", TIMESTAMP),
        Field("updated_at", TIMESTAMP),
        *STAGING_AUDIT_FIELDS,
    ),
)


def get_backing_table(table: TableDef) -> TableDef:
    """Return the physical table to write to: ``JOB_STARTS`` for the ``ETL_JOBS`` view, otherwise ``table`` itself."""
    return JOB_STARTS if table == ETL_JOBS else table


def with_run_id(table: TableDef) -> TableDef:
    """Return a ``<name>_by_run`` definition with a ``run_id`` column for the triggered run that loaded each row."""
    return replace(table, name=f"{table.name}_by_run", fields=(*table.fields, RUN_ID))


def get_rejects_table(target: TableDef) -> TableDef:
    """Return the definition of the quarantine table for rows rejected from ``target``."""
    fields = (
        Field("reason", TEXT, required=True),
        Field("record", TEXT, required=True, holds_json=True),
        Field("digest", TEXT, required=True),
        Field("rejected_at", TIMESTAMP, default=NOW),
    )
    return TableDef(
        target.layer, f"{target.name}_rejects", fields, primary_key=None, is_log=True
    )
