"""Streaming jobs that maintain the coin dimension, the fact table and the daily performance aggregates.

Rows can arrive days late and must still be included, so a watermark could never expire streaming state. These jobs
are therefore stateless. Each micro-batch reads only the affected part of the stored tables and appends its changes.
Views merge the appended rows on read, and the rows are compacted periodically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from feedhouse.functions.dates import date_key, utc_day
from feedhouse.model import Field, TableDef
from feedhouse.operators.ranking import number_rows
from feedhouse.plans import coin_star
from feedhouse.plans.coin_star import FACT_IDENTITY, FACT_INPUTS, MEASURES, RECENCY
from feedhouse.session import stage, stage_with_metrics
from feedhouse.streaming.runner import COMPACT_EVERY, start
from feedhouse.warehouse.loading import insert_absent
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    BIGINT,
    COIN_CHANGES,
    DATE,
    DIM_COINS,
    FACT_COIN_DAILY,
    INT,
    PRICE,
    TEXT,
)
from feedhouse.warehouse.views import CURRENT_COINS, PRICE_MEASURES, View

# Spark cannot prune columns through foreachBatch, so each job selects its input columns up front.
DAILY_INPUT_COLUMNS = (
    "coin_id",
    "current_price",
    "high_24h",
    "low_24h",
    "total_volume",
    "last_updated",
)

# There may be several partial aggregates per coin and day, which are merged on read.
DAILY_PARTIAL_AGGREGATES = TableDef(
    "analytics",
    "coin_day_parts",
    (
        Field("coin_id", TEXT, required=True),
        Field("date_key", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("price_sum", DecimalType(38, 8)),
        Field("prices", BIGINT, required=True),
        Field("max_high", PRICE),
        Field("min_low", PRICE),
        Field("total_volume", DecimalType(38, 0)),
        Field("data_points", BIGINT, required=True),
    ),
    primary_key=None,
    is_log=True,
)

COIN_DAILY_VIEW = View(
    "analytics.coin_days",
    (DAILY_PARTIAL_AGGREGATES,),
    """
    SELECT coin_id, date_key, full_date, try_divide(CAST(sum(price_sum) AS DOUBLE), sum(prices)) AS avg_price,
           max(max_high) AS max_high, min(min_low) AS min_low, sum(total_volume) AS total_volume,
           sum(data_points) AS data_points, sum(price_sum) AS price_sum, sum(prices) AS prices
    FROM {coin_day_parts}
    GROUP BY coin_id, date_key, full_date
    """,
)


def add_coin_changes(warehouse: Warehouse, listing: DataFrame, batch_id: int) -> None:
    """Append a version for each coin that is new or has a more recent row, assigning surrogate keys to new coins."""
    if batch_id % COMPACT_EVERY == 0:
        coin_star.fold_coin_changes(warehouse)
    incoming_df, bounds = stage_with_metrics(
        coin_star.newest_listings(warehouse, listing),
        first=F.min("coin_id"),
        last=F.max("coin_id"),
    )
    in_range_df = coin_star.current_coins(warehouse).filter(
        F.col("coin_id").between(bounds["first"], bounds["last"])
    )
    existing_df = in_range_df.select(
        "coin_id", "id", "image_url", F.struct(*RECENCY).alias("was")
    )
    joined_df = incoming_df.join(
        existing_df.join(incoming_df, "coin_id", "left_semi"), "coin_id", "left"
    )
    is_newer = F.isnull("was._listing_id") | (F.struct(*RECENCY) > F.col("was"))
    changes_df, metrics = stage_with_metrics(
        joined_df.filter(is_newer), new=F.count_if(F.isnull("id"))
    )
    if metrics["new"]:
        start_key = warehouse.table(DIM_COINS).reserve_keys(metrics["new"])
        new_coins_df = number_rows(
            changes_df.filter("id IS NULL"), ["coin_id"], "id", start_key
        )
        changes_df = changes_df.filter("id IS NOT NULL").unionByName(new_coins_df)
    warehouse.table(COIN_CHANGES).append(changes_df)


def maintain_dimension(
    warehouse: Warehouse, listing: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps ``dim.v_current_coins`` up to date, tolerating late and duplicate rows."""
    CURRENT_COINS.publish(warehouse)
    return start(
        warehouse,
        "dim_coins",
        listing,
        lambda *batch_args: add_coin_changes(warehouse, *batch_args),
        every,
    )


def load_fact_batch(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Insert new facts, deduplicating on all identity and measure columns, and quarantine rejected snapshots."""
    dedup_columns = [*FACT_IDENTITY, *MEASURES]
    validated_batch = coin_star.screen_facts(warehouse, snapshots)
    facts_df = stage(validated_batch.facts.select(*dedup_columns).distinct())
    insert_absent(
        warehouse.table(FACT_COIN_DAILY),
        facts_df,
        dedup_columns,
        nulls_match=True,
        days=validated_batch.days,
    )


def maintain_facts(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream snapshots into ``fact.fact_coin_daily``, dropping duplicates no matter how late they arrive."""
    input_df = snapshots.select(*FACT_INPUTS)
    return start(
        warehouse,
        "fact_coin_daily",
        input_df,
        lambda batch_df, _: load_fact_batch(warehouse, batch_df),
        every,
    )


def append_daily_aggregates(
    warehouse: Warehouse, snapshots: DataFrame, batch_id: int
) -> None:
    """Append a batch's partial aggregates per coin and day, unless the batch was already written."""
    partials_table = warehouse.table(DAILY_PARTIAL_AGGREGATES)
    batch_name = f"batch-{batch_id}"
    if partials_table.has_batch(batch_name):
        return
    # Compaction discards batch names, so run it before the append, when no earlier batch can be replayed.
    if batch_id and batch_id % COMPACT_EVERY == 0:
        partials_table.replace(
            COIN_DAILY_VIEW.over(partials_table.read()).orderBy("date_key", "coin_id")
        )
    price_aggs = (
        F.sum("current_price").alias("price_sum"),
        F.count("current_price").alias("prices"),
    )
    daily_groups = snapshots.filter("last_updated IS NOT NULL").groupBy(
        "coin_id", utc_day("last_updated").alias("full_date")
    )
    partials_table.append(
        daily_groups.agg(*map(F.expr, PRICE_MEASURES), *price_aggs).withColumn(
            "date_key", date_key("full_date")
        ),
        batch_name,
    )


def maintain_days(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each coin's daily price, high, low and volume in ``analytics.coin_days``."""
    COIN_DAILY_VIEW.publish(warehouse)
    input_df = snapshots.select(*DAILY_INPUT_COLUMNS)
    return start(
        warehouse,
        "coin_days",
        input_df,
        lambda *batch_args: append_daily_aggregates(warehouse, *batch_args),
        every,
    )
