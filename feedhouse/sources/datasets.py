"""Read datasets stored as a directory with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse import files
from feedhouse.session import prepare


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the dataset."""
    return files.exists(spark, table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the dataset."""
    return prepare(spark).read.parquet(table_path(data_dir, table))
