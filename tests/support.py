"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

PAGE_SCHEMA = "id bigint, endpoint string, raw_payload string, extracted_at timestamp"


def at(iso_string):
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def to_dicts(table):
    """Convert an Arrow table to a list of dicts, avoiding Arrow's per-timestamp time zone lookup."""

    def column_to_list(column):
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            ts and ts.replace(tzinfo=UTC)
            for ts in column.cast(pa.timestamp("us")).to_pylist()
        ]

    return [
        dict(zip(table.column_names, row))
        for row in zip(*map(column_to_list, table.columns))
    ]


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return to_dicts(df.toArrow())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)),
        key=lambda row: [_sort_key(value) for value in row],
    )


def create_table_df(spark, table_def, rows):
    """Create a DataFrame with the table's full schema from partial rows, filling omitted columns with null."""
    return spark.createDataFrame(
        [[row.get(name) for name in table_def.columns] for row in rows],
        table_def.schema,
    )


def page(page_id, endpoint, payload, extracted_at):
    """Build a raw page record, serializing non-string payloads as JSON."""
    raw_payload = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "id": page_id,
        "endpoint": endpoint,
        "raw_payload": raw_payload,
        "extracted_at": extracted_at and at(extracted_at),
    }


def read_input_rows(data_dir, table_name):
    """Read a dataset table as a list of dicts without using Spark."""
    return to_dicts(pq.read_table(Path(data_dir, f"{table_name}.parquet")))


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return (1, float(f"{value:.7g}")) if math.isfinite(value) else (2, str(value))
    if isinstance(value, (dict, list)):
        return 3, json.dumps(value, sort_keys=True, default=str)
    if isinstance(value, (int, Decimal)):
        return 1, value
    return (0, 0) if value is None else (4, str(value))


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected, json_columns=()):
    """Assert that two lists of dicts match, ignoring row order. ``json_columns`` of ``actual`` are parsed first."""
    parsed = [
        {**row, **{name: row[name] and json.loads(row[name]) for name in json_columns}}
        for row in actual
    ]
    assert len(parsed) == len(expected)
    columns = sorted(parsed[0]) if parsed else []
    float_columns = {
        name for row in parsed for name in columns if isinstance(row[name], float)
    }
    sort_columns = sorted(columns, key=float_columns.__contains__)

    def row_sort_key(row):
        return [_sort_key(row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(parsed, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert sorted(expected_row) == columns
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def largest_task_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(df.select(F.spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    """Return a DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
