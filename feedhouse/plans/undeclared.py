"""Load an endpoint that has no table definition by inferring the schema from its records."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import standard_name
from feedhouse.model import TableDef
from feedhouse.operators.cleaning import clean, convert_epoch_columns
from feedhouse.operators.quality import REASON_COLUMN
from feedhouse.operators.records import (
    parse_array_records,
    discover_columns,
    infer_endpoint_schemas,
    build_records_table,
)
from feedhouse.session import stage
from feedhouse.warehouse.loading import bulk_insert, quarantine_rejects
from feedhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def column_names(keys: Iterable[str], renames: Mapping[str, str]) -> list[str]:
    """Return a unique standardized name per key. Duplicate or empty names get a numeric suffix and log a warning."""
    names: list[str] = []
    for key in keys:
        base_name = standard_name(renames.get(key, key))
        candidates = chain(
            [base_name], (f"{base_name or 'field'}_{suffix}" for suffix in count(2))
        )
        names.append(next(name for name in candidates if name and name not in names))
        if names[-1] != base_name:
            log.warning(
                "field %r has no standard name of its own and becomes %s; rename it to choose",
                key,
                names[-1],
            )
    return names


def load_with_inferred_schema(
    warehouse: Warehouse,
    pages: DataFrame,
    endpoint: str,
    table_name: str,
    results_key: str | None = None,
    non_epoch_columns: Collection[str] = (),
    extracted_at: datetime | None = None,
    renames: Mapping[str, str] | None = None,
) -> TableDef | None:
    """Clean an endpoint's landed records, load them into a new table ``layer.name`` and return its definition.

    Malformed pages are quarantined, and no table is created if no fields are found. Use the definition as a starting
    point for a :class:`feedhouse.plans.feeds.Feed`, so that column types no longer depend on each batch's values.

    Args:
        results_key: Key of the records array in each page; by default, pages are top-level arrays.
        non_epoch_columns: Standardized names of columns to keep numeric even if all values look like epoch seconds.
        renames: Column name overrides by key, e.g. for keys whose standardized names would collide.
    """
    pages = pages.filter(F.col("endpoint") == endpoint)
    records = stage(parse_array_records(pages, results_key))
    malformed = pages.join(
        stage(records.filter("fields IS NULL").select("id")), "id", "left_semi"
    )
    reason = F.lit("the page holds no JSON array of records")
    quarantine_rejects(
        warehouse,
        TableDef.like(table_name, pages.schema),
        malformed.withColumn(REASON_COLUMN, reason),
    )
    inferred = infer_endpoint_schemas(discover_columns(records)).first()
    if not inferred:
        return None
    table = build_records_table(records, inferred.schema).toDF(
        *column_names((key for key, _ in inferred.schema), renames or {})
    )
    rows = convert_epoch_columns(
        clean(stage(table), extracted_at=extracted_at), skip=non_epoch_columns
    )
    definition = TableDef.like(table_name, rows.schema)
    bulk_insert(warehouse, definition, rows, "fail")
    return definition
