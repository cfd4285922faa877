"""Broadcast and repartitioning decisions based on the Spark optimizer's size estimate for a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Below this size, processing in a single task is faster than shuffling.
_MIN_REPARTITION_BYTES = 1 << 20


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's automatic broadcast join threshold."""
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key before expensive parsing, unless the input is tiny or has a split for every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        _MIN_REPARTITION_BYTES
        < _estimated_bytes(df)
        < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df.repartition(cores, key) if has_few_splits else df
