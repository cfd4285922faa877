"""Run caller-supplied SQL statements."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run Spark SQL with ``:name`` parameters, which are bound as values and never interpolated into the SQL.

    The statement can reference each DataFrame in ``tables`` as ``IDENTIFIER(:name)``.
    """
    temp_views = {name: f"input_{uuid.uuid4().hex}" for name in tables or {}}
    for name, view_name in temp_views.items():
        tables[name].createTempView(view_name)
    try:
        return spark.sql(statement, args={**(parameters or {}), **temp_views})
    finally:
        for view_name in temp_views.values():
            spark.catalog.dropTempView(view_name)
