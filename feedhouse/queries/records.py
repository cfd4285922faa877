"""Jobs that explore the semi-structured JSON records in ``raw_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.operators import records
from feedhouse.session import scratch_folder, stage
from feedhouse.sources.datasets import read_table

_FIELDS_SQL = """
    WITH elements AS (
        SELECT endpoint, unnest(json_extract(if(json_valid(raw_payload), raw_payload, NULL), '$[*]')) AS record
        FROM raw_pages
    ), objects AS (
        SELECT endpoint, record, count(*) OVER (PARTITION BY endpoint) AS records
        FROM elements WHERE json_type(record) = 'OBJECT'
    )
    SELECT endpoint, records, unnest(json_keys(record)) AS key, unnest(json_type(record, '$.*')) AS type FROM objects
"""


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per endpoint with a schema inferred from all its records, and report the inferred columns."""
    parsed_df = stage(
        records.parse_array_records(read_table(spark, data_dir, "raw_pages"))
    )
    columns_df = records.discover_columns(parsed_df)
    records.write_endpoint_tables(
        parsed_df, columns_df, scratch_folder(spark, "endpoints")
    )
    return columns_df.select("endpoint", "column_name", "kind", "records", "non_null")


RECORDS_TO_TABLE_SQL = f"""
    WITH kinds AS (
        SELECT *, CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS found
        FROM ({_FIELDS_SQL})
    )
    SELECT endpoint, key AS column_name,
           CASE count(DISTINCT found) WHEN 0 THEN 'null' WHEN 1 THEN min(found) ELSE 'mixed' END AS kind,
           records, count(found) AS non_null
    FROM kinds GROUP BY endpoint, key, records
"""


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each endpoint's field names to standardized column names and flag collisions."""
    return records.find_name_collisions(read_table(spark, data_dir, "raw_pages"))


STANDARDIZE_NAMES_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY endpoint, standard_name) > 1 AS collides
    FROM (
        SELECT DISTINCT endpoint, key AS original_name,
               trim(regexp_replace(lower(key), '[^a-z0-9]+', '_', 'g'), '_') AS standard_name
        FROM ({_FIELDS_SQL})
    )
"""


def descend_record_path(
    spark: SparkSession, data_dir: str, path: str = "batch.entries"
) -> DataFrame:
    """Extract the records at a dot-separated path from each page of the ``/entities`` endpoint."""
    pages_df = read_table(spark, data_dir, "raw_pages").filter(
        F.col("endpoint") == "/entities"
    )
    json_tree = F.col("record.tree")
    return records.extract_records_at_path(pages_df, "results", path).select(
        "page_id",
        "pos",
        json_values.is_object(json_tree).alias("is_object"),
        json_values.string(json_values.member(json_tree, "External ID")).alias(
            "external_id"
        ),
        F.col("record.text").alias("record"),
    )
