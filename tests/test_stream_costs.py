"""Tests that single-row micro-batches need little I/O regardless of state size and that scratch data is cleaned up."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from feedhouse.operators.quality import with_defaults
from feedhouse.session import scratch_folder, stage
from feedhouse.streaming import coins, loads
from feedhouse.streaming.runner import backfill
from feedhouse.warehouse import tables

STATE_ROWS = 400_000
HASH_EXPR = "md5(CAST(id AS STRING))"


def generate_rows(spark, table_def, range_args, *column_exprs):
    return with_defaults(
        spark.range(*range_args).selectExpr("id", *column_exprs), table_def.fields
    )


def measure_io_bytes(spark, action):
    """Return the total file system bytes read and written by an action, excluding shuffle I/O."""

    def get_total_io_bytes():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)

    bytes_before = get_total_io_bytes()
    action()
    return get_total_io_bytes() - bytes_before


@pytest.fixture
def small_row_groups(spark):
    """Shrink Parquet row groups to match their relative size in large tables, and disable vectored I/O."""
    settings = {
        "parquet.block.size": 1 << 17,
        "parquet.hadoop.vectored.io.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_single_snapshot_updates_daily_aggregates_with_minimal_io(
    spark, warehouse, small_row_groups
):
    def measure_batch_io(batch_id, *range_args):
        snapshots_df = generate_rows(
            spark,
            tables.COIN_SNAPSHOTS,
            range_args,
            f"{HASH_EXPR} AS coin_id",
            "now() AS last_updated",
        )
        return measure_io_bytes(
            spark,
            lambda: coins.append_daily_aggregates(warehouse, snapshots_df, batch_id),
        )

    assert measure_batch_io(0, STATE_ROWS) > 100 * measure_batch_io(1, 1)


def test_single_finish_call_needs_minimal_ledger_io(spark, warehouse, small_row_groups):
    def measure_batch_io(batch_id, *range_args):
        outcome_exprs = ("'success' AS status", "hash(id) AS records_loaded")
        calls_df = generate_rows(
            spark, loads.FINISH_CALLS, range_args, "id AS job_id", *outcome_exprs
        )
        return measure_io_bytes(
            spark,
            lambda: loads.process_finish_calls(warehouse, runs_df, calls_df, batch_id),
        )

    runs_df = stage(
        generate_rows(
            spark,
            tables.ETL_JOBS,
            [STATE_ROWS],
            "'api' AS source_api",
            "hash(id) AS records_loaded",
        )
    )
    assert measure_batch_io(0, STATE_ROWS) > 20 * measure_batch_io(1, 5000, 5001)
    assert warehouse.table(loads.LOAD_SUMMARY).read().first().total_jobs == STATE_ROWS


def test_staged_data_and_old_versions_are_cleaned_up(spark, warehouse):
    scratch_dir = Path(urlsplit(scratch_folder(spark, "probe")).path).parent
    staged_before = set(scratch_dir.glob("stage-*"))
    runs_df = generate_rows(spark, tables.ETL_JOBS, [50])
    calls_df = generate_rows(
        spark, loads.FINISH_CALLS, [50], "id AS job_id", "'success' AS status"
    ).coalesce(1)
    backfill(
        calls_df,
        lambda stream_df: loads.maintain_load_summary(warehouse, runs_df, stream_df),
        batches=5,
    )
    summary_table = warehouse.table(loads.LOAD_SUMMARY)
    assert summary_table.read().first().total_jobs == 50
    assert (
        set(scratch_dir.glob("stage-*")) == staged_before
        and len(summary_table.superseded_folders()) <= 2
    )
