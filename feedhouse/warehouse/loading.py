"""Table load strategies: bulk insert, insert if absent, upsert and validated load."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import column
from feedhouse.functions.json_values import encode
from feedhouse.model import TableDef
from feedhouse.operators.joins import anti_join
from feedhouse.operators.merge import (
    deduplicate_by_key,
    overwrite,
    find_duplicate_keys,
    update_matches,
)
from feedhouse.operators.quality import (
    REASON_COLUMN,
    check_constraints,
    conform_to_schema,
    with_defaults,
)
from feedhouse.operators.ranking import Order
from feedhouse.session import stage, stage_with_metrics
from feedhouse.warehouse.store import Table, Warehouse
from feedhouse.warehouse.tables import get_rejects_table

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "replace", "fail")


class TableExistsError(Exception):
    """Raised when a write in 'fail' mode targets an existing table."""


class ConstraintError(ValueError):
    """Raised when rows violate the target table's constraints. Nothing is written."""


def bulk_insert(
    warehouse: Warehouse, target: TableDef, df: DataFrame, mode: str = "append"
) -> int:
    """Write rows without validation and return the row count. Empty input is a no-op in every mode.

    Mode 'append' adds to the table, 'replace' overwrites it and 'fail' raises if it already exists.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; choose from {WRITE_MODES}")
    if df.isEmpty():
        return 0
    if mode == "fail" and warehouse.exists(target.label):
        raise TableExistsError(target.label)
    table = warehouse.table(target)
    return table.replace(df) if mode == "replace" else table.append(df)


def _get_date_keys(df: DataFrame, table: Table) -> list[int]:
    """Collect the distinct yyyyMMdd date keys in ``df`` for a partitioned table (at most one per calendar day)."""
    return [
        date_key
        for (date_key,) in df.select(table.definition.monthly_by).distinct().collect()
    ]


def _get_month_keys(days: Sequence[int]) -> set[int]:
    return {date_key // 100 for date_key in days}


def _read_match_candidates(
    table: Table, df: DataFrame, keys: Sequence[str], days: Sequence[int] | None
) -> DataFrame:
    """Read the existing rows, pruned to the dates in ``df`` if the date column is part of the join key."""
    if table.definition.monthly_by not in keys:
        return table.read()
    days = _get_date_keys(df, table) if days is None else days
    return table.read(_get_month_keys(days)).filter(
        column(table.definition.monthly_by).isin(days)
    )


def insert_absent(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    first_by: Order = (),
    nulls_match: bool = False,
    within: Column | None = None,
    days: Sequence[int] | None = None,
) -> int:
    """Append rows whose key is not yet in the table and return their count. Existing files are not rewritten.

    Args:
        first_by: Sort order for deduplication, keeping the first row per key. By default duplicates are kept.
        nulls_match: Whether to compare keys with null-safe equality.
        within: A predicate that prunes the table scan. It must hold for every existing row with a matching key.
        days: For a partitioned table, the date keys in ``df`` if already known, which avoids an extra pass.
    """
    if first_by:
        df = deduplicate_by_key(df, keys, first_by)
    if table.is_empty():
        return table.append(df)
    existing_df = _read_match_candidates(table, df, keys, days).filter(
        F.lit(True) if within is None else within
    )
    from_partial_write = table.left_unfinished()
    if (
        from_partial_write is None
        or first_by
        or table.definition.primary_key in df.columns
    ):
        return table.append(anti_join(df, existing_df, keys, nulls_match))
    # An interrupted load may have written only some of a key's rows, so match those row by row instead of by key.
    input_fields = [
        field for field in table.definition.fields if field.name in df.columns
    ]
    pending_df = with_defaults(
        anti_join(df, existing_df.filter(~from_partial_write), keys, nulls_match),
        input_fields,
    )
    return table.append(
        pending_df.exceptAll(
            with_defaults(existing_df.filter(from_partial_write), input_fields)
        )
    )


def merge(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Column],
    condition: Column | None = None,
) -> None:
    """Update matched rows and insert unmatched ones, like SQL MERGE. ``source_df`` must have one row per key.

    ``updates`` and ``condition`` reference the source row through :func:`feedhouse.operators.merge.incoming_column`.
    If the table is partitioned by a key column, only the month partitions present in the source are rewritten.
    """
    source_df, metrics = stage_with_metrics(source_df, rows=F.count("*"))
    if metrics["rows"]:
        _merge_staged(table, source_df, keys, updates, condition)


def _merge_staged(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Column],
    condition: Column | None = None,
) -> None:
    months = (
        _get_month_keys(_get_date_keys(source_df, table))
        if table.definition.monthly_by in keys
        else None
    )
    existing_df = table.read(months)
    inserts_df = table.complete(anti_join(source_df, existing_df, keys))
    merged_df = update_matches(
        existing_df, source_df, keys, updates, condition
    ).unionByName(inserts_df)
    table.replace(merged_df, only_their_months=months is not None)


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    update_columns: Sequence[str] | None = None,
    winner_by: Order = (),
) -> int:
    """Insert new keys, update existing ones and return the input row count. Nulls overwrite existing values.

    Args:
        keys: The conflict columns, cast to the table's types. A row with a null in its key is always inserted.
        update_columns: The columns to overwrite on a match. Defaults to every non-key column in the input.
        winner_by: Sort order for deduplication, keeping the first row per key. If omitted, duplicate keys raise.
    """
    input_fields = [
        field for field in table.definition.fields if field.name in df.columns
    ]
    typed_df = df.withColumns(
        {key: column(key).cast(table.definition.field(key).data_type) for key in keys}
    )
    deduplicated_df = (
        deduplicate_by_key(typed_df, keys, winner_by) if winner_by else typed_df
    )
    source_df, metrics = stage_with_metrics(
        with_defaults(deduplicated_df, input_fields), rows=F.count("*")
    )
    if not winner_by and (
        duplicate_key := find_duplicate_keys(source_df, keys).first()
    ):
        raise ConstraintError(
            f"keys repeat, such as {duplicate_key.asDict()}, and no order says which row wins"
        )
    # Count separately: duplicates are dropped before a shuffle, where a retried task would be observed twice.
    input_count = df.count() if winner_by else metrics["rows"]
    if update_columns is None:
        update_columns = [name for name in source_df.columns if name not in keys]
    if input_count:
        _merge_staged(table, source_df, keys, overwrite(update_columns))
    log.info("%d rows were submitted to %s", input_count, table.name)
    return input_count


def _parent_keys(
    warehouse: Warehouse, target: TableDef, df: DataFrame
) -> dict[str, DataFrame]:
    """Map each foreign key column to its valid parent keys, including incoming keys for a self-referencing table."""

    def read_primary_keys(label: str) -> DataFrame:
        parent_df = warehouse.read(label)
        keys_df = parent_df.select(parent_df[0])
        if label == target.label and target.primary_key in df.columns:
            return keys_df.union(df.select(target.primary_key)).distinct()
        return keys_df

    return {
        field.name: read_primary_keys(field.parent)
        for field in target.fields
        if field.parent
    }


def _has_unique_key_conflict(
    table: Table, df: DataFrame, key: Sequence[str], conflict_columns: Sequence[str]
) -> bool:
    """Return whether an incoming unique key value collides with an existing row that the load will not update."""
    if not set(key) <= set(df.columns) or set(key) == set(conflict_columns):
        return False
    unmatched_df = (
        anti_join(table.read(), df, conflict_columns)
        if conflict_columns
        else table.read()
    )
    return not unmatched_df.join(
        df.select(*key).distinct(), list(key), "left_semi"
    ).isEmpty()


def validate_and_load(
    warehouse: Warehouse,
    target: TableDef,
    df: DataFrame,
    conflict_columns: Sequence[str] = (),
) -> int:
    """Conform rows to the schema, check all constraints, then upsert (or append if there are no conflict columns).

    As in a relational database, either all rows are loaded or :class:`ConstraintError` is raised and none are.
    """
    table = warehouse.table(target)
    accepted_df, rejected_df = conform_to_schema(df, target)
    if first_reject := rejected_df.select(REASON_COLUMN).first():
        raise ConstraintError(
            f"rows for {target.label} break {first_reject[REASON_COLUMN]}"
        )
    accepted_df = stage(accepted_df)
    report_df = check_constraints(
        accepted_df, target, _parent_keys(warehouse, target, accepted_df)
    )
    violations = {
        f"{row.column_name}_{row.kind}"
        for row in report_df.filter(F.col("violations") > 0).collect()
    }
    conflicts = (
        key
        for key in target.unique_keys
        if _has_unique_key_conflict(table, accepted_df, key, conflict_columns)
    )
    violations |= {f"{'_'.join(key)}_unique" for key in conflicts}
    if violations:
        raise ConstraintError(
            f"rows for {target.label} break {', '.join(sorted(violations))}"
        )
    if not conflict_columns:
        return table.append(accepted_df)
    update_columns = [
        name
        for name in df.columns
        if name in target.columns and name not in conflict_columns
    ]
    return upsert(table, accepted_df, conflict_columns, update_columns)


def quarantine_rejects(
    warehouse: Warehouse, target: TableDef, rejected_df: DataFrame
) -> int:
    """Write rejected rows to ``<target>_rejects`` as JSON, along with the rejection reason.

    Rows already quarantined by an earlier load are skipped. Returns the number of rows inserted.
    """
    record = encode(
        F.struct(
            *(column(name) for name in rejected_df.columns if name != REASON_COLUMN)
        )
    )
    entries_df = rejected_df.select(
        F.col(REASON_COLUMN).alias("reason"), record.alias("record")
    )
    table = warehouse.table(get_rejects_table(target))
    inserted = insert_absent(
        table,
        entries_df.withColumn("digest", F.sha2(F.concat("reason", "record"), 256)),
        ["digest"],
    )
    if inserted:
        log.warning(
            "%d rows were set aside in %s with their reasons", inserted, table.name
        )
    return inserted
