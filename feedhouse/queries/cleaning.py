"""Clean, reshape and validate the raw change feed in ``entity_records``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from feedhouse.functions.columns import column
from feedhouse.model import Field, TableDef
from feedhouse.operators import cleaning, nested, quality
from feedhouse.operators.profiling import column_ranges
from feedhouse.session import create_literal_df, stage
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse.loading import quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import BIGINT, INT, PRICE, TEXT, TIMESTAMP

EXTRACTED_AT = datetime(2026, 2, 1, tzinfo=UTC)

ENTITY_OFFERS = TableDef(
    "staging",
    "entity_offers",
    (
        Field("record_no", BIGINT),
        Field("external_id", TEXT),
        Field("name", TEXT),
        Field("status", TEXT, default="'active'"),
        Field("price", PRICE),
        Field("quantity", INT),
        Field("rating", INT),
        Field("metric_count", INT, default="1"),
        Field("image_url", TEXT),
    ),
    primary_key=None,
)

# Maps each table to its expected columns and its non-nullable columns.
EXPECTATIONS = {
    "entity_records": (
        ["external_id", "name", "email", "country"],
        ["record_no", "external_id", "name", "rating", "email", "phone"],
    ),
    "coin_snapshots": (
        ["coin_id", "current_price", "last_updated"],
        ["coin_id", "current_price", "last_updated"],
    ),
    "coin_list": (["coin_id", "symbol", "name"], ["coin_id", "symbol", "name"]),
}

_WITHOUT_NAN_SQL = """
    SELECT * REPLACE (
        if(isnan(seen_at), NULL, seen_at) AS seen_at, if(isnan(rating), NULL, rating) AS rating,
        if(isnan(legacy_score), NULL, legacy_score) AS legacy_score
    )
    FROM entity_records
"""


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_records")


def _converted_cells(
    original: DataFrame,
    converted: DataFrame,
    build_cell: Callable[[StructField], list[Column]],
    cell_schema: str,
) -> DataFrame:
    """Unpivot the columns whose data type changed into one row per record and column."""
    changed_fields = [
        field
        for field in converted.schema
        if field.dataType != original.schema[field.name].dataType
    ]
    cells = F.array(
        *(
            F.struct(F.lit(field.name), *build_cell(field)).cast(cell_schema)
            for field in changed_fields
        )
    )
    return converted.select("record_no", F.inline(cells.cast(f"array<{cell_schema}>")))


def clean_records(
    spark: SparkSession, data_dir: str, extracted_at: datetime = EXTRACTED_AT
) -> DataFrame:
    """Run the full cleaning pipeline, write the result and profile its columns."""
    return column_ranges(
        stage(
            cleaning.clean(_read_entities(spark, data_dir), extracted_at=extracted_at)
        )
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, threshold: float = cleaning.NULL_THRESHOLD
) -> DataFrame:
    """Write the table without its sparse columns, and report whether each column was kept."""
    records = _read_entities(spark, data_dir)
    sparsity = cleaning.measure_sparsity(records, threshold)
    stage(cleaning.select_retained_columns(records, sparsity))
    return create_literal_df(
        spark,
        sparsity,
        "column_name string, total_rows bigint, missing bigint, kept boolean",
    )


DROP_SPARSE_COLUMNS_SQL = f"""
    WITH present AS (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({_WITHOUT_NAN_SQL}))
    SELECT column_name, total_rows, total_rows - filled AS missing, missing * 100 <= total_rows * 95 AS kept
    FROM (UNPIVOT present ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled)
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ''; boolean and nested columns are unchanged."""
    return cleaning.fill_nulls(_read_entities(spark, data_dir)).select(
        "record_no",
        "external_id",
        "name",
        "status",
        "created_at",
        "price",
        "updated_at",
        "volume",
        "rating",
        "legacy_score",
        "verified",
        F.col("address.city").alias("address_city"),
        F.array_size("tags").alias("tag_count"),
    )


FILL_NULLS_SQL = f"""
    SELECT record_no, coalesce(external_id, '') AS external_id, coalesce(name, '') AS name,
           coalesce(status, '') AS status, coalesce(created_at, '') AS created_at, coalesce(price, '') AS price,
           coalesce(updated_at, 0) AS updated_at, coalesce(volume, 0) AS volume,
           coalesce(rating, 0) AS rating, coalesce(legacy_score, 0) AS legacy_score,
           verified, address.city AS address_city, CAST(len(tags) AS INTEGER) AS tag_count
    FROM ({_WITHOUT_NAN_SQL})
"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all columns, serializing nested values as JSON strings."""
    return cleaning.drop_duplicate_rows(_read_entities(spark, data_dir)).select(
        "record_no",
        "external_id",
        "name",
        "description",
        "status",
        "updated_at",
        "verified",
        "address",
        "tags",
        "activity",
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string columns inferred to be timestamps or numbers, and return the converted values."""

    def build_cell(field: StructField) -> list[Column]:
        value, null = column(field.name), F.lit(None)
        time_value, number_value = (
            (value, null) if field.dataType == TIMESTAMP else (null, value)
        )
        return [F.lit(field.dataType.simpleString()), time_value, number_value]

    records = _read_entities(spark, data_dir)
    cell_schema = "struct<column_name string, inferred_type string, time_value timestamp, number_value double>"
    return _converted_cells(
        records, cleaning.cast_inferred_types(records), build_cell, cell_schema
    )


def detect_epoch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric columns containing epoch seconds to timestamps, and return the converted values."""
    records = _read_entities(spark, data_dir)
    converted = cleaning.convert_epoch_columns(records, skip=["record_no"])
    cell_schema = "struct<column_name string, time_value timestamp>"
    return _converted_cells(
        records, converted, lambda field: [column(field.name)], cell_schema
    )


DETECT_EPOCH_COLUMNS_SQL = f"""
    WITH cells AS (
        SELECT record_no, unnest(['updated_at', 'seen_at', 'volume', 'rating', 'legacy_score']) AS column_name,
               unnest([updated_at, seen_at, volume, rating, legacy_score]) AS seconds
        FROM ({_WITHOUT_NAN_SQL})
    ), detected AS (
        SELECT * FROM cells QUALIFY bool_and(seconds > 1e9 AND seconds < 1e11) OVER (PARTITION BY column_name)
    )
    SELECT record_no, column_name, to_timestamp(floor(seconds)) AS time_value FROM detected
"""


def stamp_extraction(
    spark: SparkSession, data_dir: str, extracted_at: datetime = EXTRACTED_AT
) -> DataFrame:
    """Rename the source key to ``entity_id`` and add the batch's extraction timestamp to every record."""
    renamed = cleaning.rename_columns(
        _read_entities(spark, data_dir), {"external_id": "entity_id"}
    )
    return cleaning.add_extraction_timestamp(renamed, extracted_at).select(
        "record_no", "entity_id", "name", "_extracted_at"
    )


STAMP_EXTRACTION_SQL = """
    SELECT record_no, external_id AS entity_id, name, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS _extracted_at
    FROM entity_records
"""


def encode_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize nested columns as JSON strings for loading into a flat staging table."""
    encoded = nested.encode_nested(_read_entities(spark, data_dir))
    return encoded.select(
        "record_no", "external_id", "name", "verified", "address", "tags", "activity"
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested objects of any depth into parent_child columns."""
    return nested.flatten(_read_entities(spark, data_dir)).select(
        "record_no",
        "external_id",
        "address_city",
        "address_zip",
        "address_geo_lat",
        "address_geo_lon",
        F.array_size("tags").alias("tag_count"),
        "activity",
    )


def normalize_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's ``activity`` array into a child table with one row per element."""
    return nested.normalize_array(
        _read_entities(spark, data_dir), "external_id", "activity"
    )


NORMALIZE_ARRAY_SQL = """
    SELECT external_id, event.event_type, event.occurred_at,
           event.metric.amount AS metric_amount, event.metric.units AS metric_units
    FROM (SELECT external_id, unnest(if(len(activity) > 0, activity, [NULL])) AS event FROM entity_records)
"""


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform records to the target table's schema and defaults, and quarantine the rejected ones."""
    accepted, rejected = quality.conform_to_schema(
        _read_entities(spark, data_dir), ENTITY_OFFERS
    )
    quarantine_rejects(Warehouse.scratch(spark), ENTITY_OFFERS, rejected)
    return accepted


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's missing columns and required columns that contain nulls."""

    def validate_table(table: str) -> DataFrame:
        errors = quality.validate_schema(
            read_table(spark, data_dir, table), *EXPECTATIONS[table]
        )
        return errors.select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(validate_table, EXPECTATIONS))


VALIDATE_SCHEMA_SQL = f"""
    WITH nulls AS (
        SELECT 'entity_records' AS table_name, count(*) - count(COLUMNS(*))
        FROM (SELECT record_no, external_id, name, rating FROM ({_WITHOUT_NAN_SQL}))
        UNION ALL BY NAME
        SELECT 'coin_snapshots' AS table_name, count(*) - count(COLUMNS(*))
        FROM (SELECT coin_id, current_price, last_updated FROM coin_snapshots)
        UNION ALL BY NAME
        SELECT 'coin_list' AS table_name, count(*) - count(COLUMNS(*))
        FROM (SELECT coin_id, symbol, name FROM coin_list)
    )
    SELECT table_name, 'null_values' AS kind, column_names, error_count
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_names VALUE error_count)
    WHERE error_count > 0
    UNION ALL SELECT 'entity_records', 'missing_columns', 'country,email', 2
"""
