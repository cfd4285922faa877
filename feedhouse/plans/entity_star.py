"""Generic star schema for entities, events and categories, populated from a raw change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.dates import date_key, from_epoch_seconds, utc_day
from feedhouse.functions.parsing import parse_time
from feedhouse.operators import hierarchy
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.merge import incoming_column, overwrite
from feedhouse.operators.quality import screen
from feedhouse.operators.ranking import first_per_key
from feedhouse.session import checkpoint
from feedhouse.warehouse.calendar import extend_calendar
from feedhouse.warehouse.loading import insert_absent, merge, quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import DIM_DATE, DIM_ENTITIES, FACT_EVENTS


def _deduplicate_changes(records: DataFrame) -> DataFrame:
    """Deduplicate change records by ``record_no`` and map them to the dimension's schema."""
    return first_per_key(records, ["record_no"], ["record_no"]).select(
        F.col("record_no").alias("_record_no"),
        "external_id",
        "name",
        "description",
        "category",
        F.coalesce("status", F.expr(DIM_ENTITIES.field("status").default)).alias(
            "status"
        ),
        parse_time(F.col("created_at")).alias("created_at"),
        from_epoch_seconds(F.col("updated_at")).alias("updated_at"),
        "activity",
    )


def _extract_events(changes: DataFrame, entities: DataFrame) -> DataFrame:
    entity_keys = entities.select("external_id", F.col("id").alias("entity_key"))
    joined = lookup_join(
        changes.select("_record_no", "external_id", "activity"),
        entity_keys,
        ["external_id"],
    )
    return joined.select(
        "_record_no", "entity_key", F.posexplode("activity").alias("pos", "event")
    ).select(
        "_record_no",
        "pos",
        "entity_key",
        "event.event_type",
        date_key(utc_day("event.occurred_at")).alias("date_key"),
        F.col("event.metric.amount").alias("metric_value"),
        F.coalesce(
            "event.metric.units", F.expr(FACT_EVENTS.field("metric_count").default)
        ).alias("metric_count"),
    )


def load_entities(warehouse: Warehouse, records: DataFrame) -> int:
    """Load a full or partial change feed and return the number of events inserted.

    Each entity is upserted from its change with the highest ``record_no``, and every change produces one fact
    per ``activity`` element. Changes and events that fail validation are quarantined. Reloading the same
    changes is idempotent.
    """
    extend_calendar(warehouse)
    dimension = warehouse.table(DIM_ENTITIES)
    changes = screen(checkpoint(_deduplicate_changes(records)), DIM_ENTITIES)
    quarantine_rejects(warehouse, DIM_ENTITIES, changes.rejected)
    latest_changes = first_per_key(
        changes.accepted.drop("activity"), ["external_id"], [F.desc("_record_no")]
    )
    is_newer = F.col("_record_no").isNull() | (
        incoming_column("_record_no") > F.col("_record_no")
    )
    updates = {**overwrite(latest_changes.columns), "_loaded_at": F.current_timestamp()}
    merge(dimension, latest_changes, ["external_id"], updates, is_newer)

    date_keys = warehouse.table(DIM_DATE).read().select("date_key")
    events = screen(
        _extract_events(changes.accepted, dimension.read()),
        FACT_EVENTS,
        {"date_key": date_keys},
    )
    quarantine_rejects(warehouse, FACT_EVENTS, events.rejected)
    return insert_absent(
        warehouse.table(FACT_EVENTS), events.accepted, ["date_key", "_record_no"]
    )


def category_levels(categories: DataFrame) -> DataFrame:
    """Return each category's 1-based ``level`` and ``root_id``. Both are null if its branch has no root."""
    return categories.select("id", "external_id").join(
        hierarchy.compute_levels(categories, "id", "parent_category_id"), "id"
    )


def category_rollup(categories: DataFrame, records: DataFrame) -> DataFrame:
    """Return each category's subtree size and current entity counts, both direct and including descendants."""
    latest = first_per_key(
        records.filter(F.col("external_id").isNotNull()),
        ["external_id"],
        [F.desc("record_no")],
    )
    entity_counts = latest.groupBy(F.col("category").alias("external_id")).agg(
        F.count("*").alias("members")
    )
    direct_counts = checkpoint(
        categories.join(entity_counts, "external_id", "left").select(
            "id",
            "parent_category_id",
            F.coalesce("members", F.lit(0)).alias("direct_entities"),
        )
    )
    measures = {
        "categories": F.lit(1).cast("bigint"),
        "total_entities": F.col("direct_entities"),
    }
    sums = hierarchy.compute_subtree_sums(
        direct_counts.withColumns(measures), "id", "parent_category_id", list(measures)
    )
    return direct_counts.join(sums, "id").select(
        "id", "categories", "direct_entities", "total_entities"
    )
