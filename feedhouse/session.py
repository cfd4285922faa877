"""Spark session setup, shared scratch storage, and lineage truncation through checkpoints or Parquet staging."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from feedhouse import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_JOBS = 4

# JSON allows duplicate object keys. Without this setting, Spark treats such documents as malformed.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_stages: ContextVar[list[str]] = ContextVar("temporary_stages")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's preferred settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("feedhouse").config(
        map={**PREFERRED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files on job completion instead of at garbage collection, unless configured otherwise."""
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and give downstream joins accurate size statistics.

    A :func:`checkpoint` inherits its source plan's size estimate, and estimates multiply with every join.
    """
    path = scratch_folder(rows.sparkSession, "stage")
    _temporary_stages.get([]).append(path)
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with :func:`stage` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged_df, observation.get


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged within the block, so long-running jobs do not leak storage."""
    staged_paths: list[str] = []
    token = _temporary_stages.set(staged_paths)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for path in staged_paths:
            files.delete_owned_directory(spark, path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so Spark knows its size and does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
