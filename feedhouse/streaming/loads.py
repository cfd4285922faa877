"""Incrementally update the load summary from finish calls, including calls that revise an earlier outcome.

A revised run can lower a source's latest finish time, which a running aggregate cannot retract. Partial aggregates
are therefore stored per source and run ID range, and each batch recomputes only the ranges that its calls affect.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.model import Field, TableDef
from feedhouse.session import stage, stage_with_metrics
from feedhouse.streaming.runner import COMPACT_EVERY, start
from feedhouse.warehouse import views
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import BIGINT, JOB_FINISHES, TEXT, TIMESTAMP

# IDs in a range differ only in their trailing bits. This yields under 100,000 ranges for sequential or random IDs.
LEADING_BITS, MIN_TRAILING_BITS = 12, 10

FINISH_CALLS = replace(JOB_FINISHES, name="finish_calls")

_SUM_COLUMNS = (
    "total_jobs",
    "successful_jobs",
    "failed_jobs",
    "total_extracted",
    "total_loaded",
)
LOAD_SUMMARY = TableDef(
    "metadata",
    "load_summary",
    (
        Field("source_api", TEXT),
        *(Field(name, BIGINT) for name in _SUM_COLUMNS),
        Field("last_run", TIMESTAMP),
    ),
    primary_key=None,
)
RANGE_TOTALS = replace(
    LOAD_SUMMARY,
    name="load_summary_parts",
    fields=(Field("ids", BIGINT), *LOAD_SUMMARY.fields),
)


def _trailing_bits(id_col: str) -> str:
    return f"greatest(length(bin({id_col})) - {LEADING_BITS}, {MIN_TRAILING_BITS})"


def _range_start(id_col: str) -> Column:
    """Return the lower bound of the range that contains the ID."""
    return F.expr(f"{id_col} & shiftleft(-1L, {_trailing_bits(id_col)})").alias("ids")


def _range_totals(runs: DataFrame, calls: DataFrame) -> DataFrame:
    ledger_df = views.LEDGER.over(runs, calls).withColumn(
        "source_api", F.struct(_range_start("id"), "source_api")
    )
    return views.LOAD_SUMMARY.over(ledger_df).select(
        "source_api.*", *_SUM_COLUMNS, "last_run"
    )


def _write_summary(warehouse: Warehouse, totals_df: DataFrame) -> None:
    partials_table = warehouse.table(RANGE_TOTALS)
    partials_table.replace(totals_df)
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    summary_df = (
        partials_table.read()
        .groupBy("source_api")
        .agg(*sum_exprs, F.max("last_run").alias("last_run"))
    )
    warehouse.table(LOAD_SUMMARY).replace(summary_df)


def process_finish_calls(
    warehouse: Warehouse, runs: DataFrame, calls: DataFrame, batch_id: int
) -> None:
    """Idempotently append a batch of finish calls and recompute the summary for the affected ID ranges of ``runs``."""
    calls_table = warehouse.table(FINISH_CALLS)
    batch_name = f"batch-{batch_id}"
    valid_calls_df = stage(calls.filter("job_id IS NOT NULL"))
    if not calls_table.has_batch(batch_name):
        if batch_id and batch_id % COMPACT_EVERY == 0:
            calls_table.replace(calls_table.read().orderBy("job_id", "call_id"))
        calls_table.append(valid_calls_df, batch_name)
    ranges_df = valid_calls_df.select(_range_start("job_id")).distinct()
    range_end = F.expr(f"ids + (shiftleft(1L, {_trailing_bits('ids')}) - 1)")
    affected_ranges_df, bounds = stage_with_metrics(
        ranges_df, first=F.min("ids"), last=F.max(range_end)
    )

    def filter_to_affected_ranges(df: DataFrame, id_col: str) -> DataFrame:
        in_range_df = df.filter(F.col(id_col).between(bounds["first"], bounds["last"]))
        return (
            in_range_df.select("*", _range_start(id_col))
            .join(affected_ranges_df, "ids", "left_semi")
            .drop("ids")
        )

    recomputed_df = _range_totals(
        filter_to_affected_ranges(runs, "id"),
        filter_to_affected_ranges(calls_table.read(), "job_id"),
    )
    _write_summary(
        warehouse,
        warehouse.table(RANGE_TOTALS)
        .read()
        .join(affected_ranges_df, "ids", "left_anti")
        .unionByName(recomputed_df),
    )


def maintain_load_summary(
    warehouse: Warehouse, runs: DataFrame, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``metadata.load_summary`` from a stream of finish calls for the static ledger rows in ``runs``."""
    if warehouse.table(LOAD_SUMMARY).is_empty():
        _write_summary(
            warehouse, _range_totals(runs, warehouse.table(FINISH_CALLS).read())
        )
    return start(
        warehouse,
        "load_summary",
        calls,
        lambda *batch_args: process_finish_calls(warehouse, runs, *batch_args),
        every,
    )
