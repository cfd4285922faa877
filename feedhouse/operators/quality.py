"""Schema enforcement and constraint validation against a table definition. Parquet enforces no constraints."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from feedhouse.functions.columns import column, is_missing
from feedhouse.functions.parsing import cast_value
from feedhouse.model import Field, TableDef
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.merge import has_non_null_key

log = logging.getLogger(__name__)

REASON_COLUMN = "_reason"


class ValidationResult(NamedTuple):
    """Accepted rows ready to load, and rejected rows with their original values and a ``_reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


class RowRule(NamedTuple):
    """A row-level validation rule, evaluated independently of other rows."""

    column_name: str
    kind: str
    broken: Column


def _build_field_rules(source: StructField, target: Field) -> Iterator[RowRule]:
    typed_value = cast_value(column(source.name), source.dataType, target.data_type)
    if target.required:
        yield RowRule(target.name, "not_null", is_missing(source))
    if source.dataType != target.data_type:
        yield RowRule(
            target.name, "precision", ~is_missing(source) & typed_value.isNull()
        )
    if target.max_length is not None:
        yield RowRule(target.name, "length", F.length(typed_value) > target.max_length)


def build_row_rules(df: DataFrame, target: TableDef) -> list[RowRule]:
    """Build the target's row-level rules for the columns present in ``df``.

    The rule kinds are 'not_null', 'length' and 'precision'. A value violates 'precision' if it cannot be cast
    to the target type, because it is either malformed or out of range.
    """
    common_fields = [field for field in target.fields if field.name in df.columns]
    return [
        rule
        for field in common_fields
        for rule in _build_field_rules(df.schema[field.name], field)
    ]


def screen(
    df: DataFrame, target: TableDef, parent_keys: Mapping[str, DataFrame] | None = None
) -> ValidationResult:
    """Reject rows that violate a rule and cast the rest to the target's types. Extra columns are preserved.

    ``parent_keys`` maps each foreign key column to a single-column DataFrame of its distinct allowed values. The
    rejection reason lists the violated rules, e.g. 'symbol_length, date_key_foreign_key'.
    """
    rules = build_row_rules(df, target)
    flagged_df = df
    for name, keys_df in (parent_keys or {}).items():
        flagged_df = lookup_join(
            flagged_df,
            keys_df.toDF(name).withColumn(f"__known_{name}", F.lit(True)),
            [name],
            "left",
        )
        rules.append(
            RowRule(
                name,
                "foreign_key",
                column(name).isNotNull() & column(f"__known_{name}").isNull(),
            )
        )
    is_invalid = reduce(
        or_, (rule.broken.eqNullSafe(True) for rule in rules), F.lit(False)
    )
    return ValidationResult(
        cast_to_target_types(
            flagged_df.filter(~is_invalid).select(*map(column, df.columns)), target
        ),
        flagged_df.filter(is_invalid).select(
            *map(column, df.columns), _reason(rules).alias(REASON_COLUMN)
        ),
    )


def _reason(rules: Sequence[RowRule]) -> Column:
    return F.concat_ws(
        ", ",
        *(F.when(rule.broken, f"{rule.column_name}_{rule.kind}") for rule in rules),
    )


def with_rejection_reasons(
    df: DataFrame, target: TableDef, extra_rules: Sequence[RowRule] = ()
) -> DataFrame:
    """Add ``_reason`` as in :func:`screen`, null for valid rows, so that all rows can be written in one pass."""
    return df.withColumn(
        REASON_COLUMN,
        F.nullif(_reason([*build_row_rules(df, target), *extra_rules]), F.lit("")),
    )


def cast_to_target_types(df: DataFrame, target: TableDef) -> DataFrame:
    """Cast columns to their types in the target. Values that cannot be cast become null."""
    target_types = {field.name: field.data_type for field in target.fields}
    typed_columns = (
        cast_value(
            column(field.name),
            field.dataType,
            target_types.get(field.name, field.dataType),
        ).alias(field.name)
        for field in df.schema
    )
    return df.select(*typed_columns)


def with_defaults(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select exactly the given fields, filling missing columns with their defaults. Existing nulls are preserved."""
    existing_columns = set(df.columns)

    def get_column_or_default(field: Field) -> Column:
        return (
            column(field.name)
            if field.name in existing_columns
            else F.expr(field.default or "NULL")
        )

    return df.select(
        *(
            get_column_or_default(field).cast(field.data_type).alias(field.name)
            for field in fields
        )
    )


def conform_to_schema(df: DataFrame, target: TableDef) -> ValidationResult:
    """Run :func:`screen` and project accepted rows to the target schema, omitting a primary key yet to be generated.

    Logs a warning for dropped columns. Raises ``ValueError`` if ``df`` shares no column with the target.
    """
    dropped_columns = [name for name in df.columns if name not in target.columns]
    if len(dropped_columns) == len(df.columns):
        raise ValueError(f"none of the columns {df.columns} is in {target.label}")
    if dropped_columns:
        log.warning(
            "%s has no columns %s; they are dropped", target.label, dropped_columns
        )
    fields = [
        field
        for field in target.fields
        if field.name != target.primary_key or field.name in df.columns
    ]
    missing_required = [
        field
        for field in fields
        if field.required and not field.default and field.name not in df.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.data_type) for field in missing_required
    }
    accepted_df, rejected_df = screen(df.withColumns(null_columns), target)
    return ValidationResult(with_defaults(accepted_df, fields), rejected_df)


def validate_schema(
    df: DataFrame, expected: Collection[str], required: Collection[str] = ()
) -> DataFrame:
    """Return one row per error with ``kind``, ``column_names`` and ``error_count``, or no rows for a valid table.

    Missing expected columns are reported together as one 'missing_columns' error. Each required column that is
    present and contains nulls or NaNs produces a 'null_values' error.
    """

    def build_error(kind: str, names: str, count: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(names).alias("column_names"),
            count.cast("bigint").alias("error_count"),
        )

    missing_columns = sorted(set(expected) - set(df.columns))
    required_fields = [field for field in df.schema if field.name in required]
    errors = [
        build_error(
            "missing_columns", ",".join(missing_columns), F.lit(len(missing_columns))
        ),
        *(
            build_error("null_values", field.name, F.count_if(is_missing(field)))
            for field in required_fields
        ),
    ]
    return (
        df.agg(F.array(*errors).alias("errors"))
        .select(F.inline("errors"))
        .filter(F.col("error_count") > 0)
    )


def _violation_struct(
    column_name: str, kind: str, checked_count: Column, violation_count: Column
) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"),
        F.lit(kind).alias("kind"),
        F.coalesce(checked_count, F.lit(0)).alias("checked"),
        F.coalesce(violation_count, F.lit(0)).alias("violations"),
    )


def _aggregate_violations(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    results = F.array(*checks).cast(
        "array<struct<column_name string, kind string, checked long, violations long>>"
    )
    return df.agg(results.alias("findings")).select(F.inline("findings"))


def _count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(column, key)).agg(F.count("*").alias("__rows"))


def _count_key_violations(
    counts_df: DataFrame, key: Sequence[str], kind: str, is_violation: Column
) -> DataFrame:
    violation_count = F.sum(
        F.when(has_non_null_key(key) & is_violation, F.col("__rows"))
    )
    return _aggregate_violations(
        counts_df,
        [_violation_struct("_".join(key), kind, F.sum("__rows"), violation_count)],
    )


def check_constraints(
    df: DataFrame, target: TableDef, parent_keys: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count the rows that violate each target constraint, as ``column_name, kind, checked, violations``.

    Covers the row-level rules plus 'unique' and 'foreign_key', which are checked after aggregating by key.
    See :func:`screen` for ``parent_keys``.
    """
    rules = build_row_rules(df, target)
    row_checks = [
        _violation_struct(
            rule.column_name, rule.kind, F.count("*"), F.count_if(rule.broken)
        )
        for rule in rules
    ]
    reports = [_aggregate_violations(df, row_checks)]
    for key in target.unique_keys:
        if set(key) <= set(df.columns):
            reports.append(
                _count_key_violations(
                    _count_rows_per_key(df, key), key, "unique", F.col("__rows") > 1
                )
            )
    for name, keys_df in (parent_keys or {}).items():
        joined_df = _count_rows_per_key(df, [name]).join(
            keys_df.toDF(name).withColumn("__known", F.lit(True)), name, "left"
        )
        reports.append(
            _count_key_violations(
                joined_df, [name], "foreign_key", F.col("__known").isNull()
            )
        )
    return reduce(DataFrame.unionByName, reports)
