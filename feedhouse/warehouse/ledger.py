"""The run ledger: one row per job run, which starts as 'running' and finishes with its outcome.

Starts and finishes are written to separate append-only logs, and IDs are generated randomly. Any number of jobs can
therefore write to the same ledger concurrently without rewriting any of its files.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import JOB_FINISHES, JOB_STARTS
from feedhouse.warehouse.views import LEDGER

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# Random bits per ID. The next higher bit is always set to avoid collisions with an imported ledger's sequential IDs.
_ID_BITS = 62


def entries(warehouse: Warehouse) -> DataFrame:
    """Return the current state of every run, as shown by the ``metadata.etl_jobs`` view."""
    return LEDGER.over(
        *(warehouse.table(log_table).read() for log_table in LEDGER.tables)
    )


def new_job_id(*run_key: Column | str) -> Column:
    """Generate a job ID column that is the same for all rows of a run but differs on each call."""
    salted_hash = F.xxhash64(F.lit(secrets.token_hex()), *run_key)
    return F.shiftrightunsigned(salted_hash, 64 - _ID_BITS) + (1 << _ID_BITS)


def start_runs(warehouse: Warehouse, runs_df: DataFrame) -> None:
    """Start a run with zero counts for each row. Rows need ``job_id`` and ``job_name``; other columns are optional."""
    warehouse.table(JOB_STARTS).append(runs_df.withColumnRenamed("job_id", "id"))


def finish_runs(warehouse: Warehouse, calls_df: DataFrame) -> None:
    """Record finish calls with ``job_id``, ``status``, counts and error. Calls for unknown runs have no effect."""
    warehouse.table(JOB_FINISHES).append(calls_df)


def start_run(
    warehouse: Warehouse,
    job_name: str,
    source_api: str | None = None,
    endpoint: str | None = None,
) -> int:
    """Start a single run with zero counts and return its ID."""
    job_id = secrets.randbits(_ID_BITS) + (1 << _ID_BITS)
    run_df = _create_single_row_df(
        warehouse,
        job_id=job_id,
        job_name=job_name,
        source_api=source_api,
        endpoint=endpoint,
    )
    start_runs(warehouse, run_df)
    return job_id


def finish_run(
    warehouse: Warehouse,
    job_id: int,
    status: str,
    extracted: int = 0,
    loaded: int = 0,
    error: str | None = None,
) -> None:
    """Mark a single run as finished at the current time."""
    counts = {"records_extracted": extracted, "records_loaded": loaded}
    finish_runs(
        warehouse,
        _create_single_row_df(
            warehouse, job_id=job_id, status=status, error_message=error, **counts
        ),
    )


def _create_single_row_df(warehouse: Warehouse, **values: object) -> DataFrame:
    return warehouse.spark.range(0, 1, 1, 1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


@dataclass
class RunCounts:
    """Record counts that a job reports inside :func:`recorded_run`."""

    job_id: int
    extracted: int = 0
    loaded: int = 0


@contextmanager
def recorded_run(
    warehouse: Warehouse,
    job_name: str,
    source_api: str | None = None,
    endpoint: str | None = None,
) -> Iterator[RunCounts]:
    """Record the enclosed block as a run: a success with the counts it sets, or a failure with the error it raises."""
    run = RunCounts(start_run(warehouse, job_name, source_api, endpoint))
    try:
        yield run
    except Exception as error:
        finish_run(
            warehouse, run.job_id, FAILED, error=f"{type(error).__name__}: {error}"
        )
        raise
    finish_run(warehouse, run.job_id, SUCCESS, run.extracted, run.loaded)
