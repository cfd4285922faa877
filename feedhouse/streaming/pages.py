"""Load each market page independently as it lands, without waiting for the rest of its run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.functions import json_values
from feedhouse.functions.parsing import parse_text
from feedhouse.model import Field, TableDef
from feedhouse.operators.quality import REASON_COLUMN
from feedhouse.operators.sizing import repartition_if_needed
from feedhouse.plans.feeds import COIN_MARKETS
from feedhouse.plans.runs import filter_feed_pages
from feedhouse.session import stage_with_metrics
from feedhouse.streaming.runner import start
from feedhouse.warehouse.loading import insert_absent, quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    BIGINT,
    COIN_SNAPSHOTS,
    INT,
    MODEL_AUDIT_FIELDS,
    TEXT,
)

PAGE_COLUMNS = ("id", "endpoint", "raw_payload", "extracted_at")

_QUOTE_FIELDS = tuple(
    Field(name, COIN_SNAPSHOTS.field(name).data_type)
    for name in (
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "total_volume",
        "last_updated",
    )
)

MARKET_QUOTES = TableDef(
    "staging",
    "market_quotes",
    (
        Field("page_id", BIGINT, required=True),
        Field("pos", INT, required=True),
        Field("coin_id", TEXT),
        *_QUOTE_FIELDS,
        *MODEL_AUDIT_FIELDS,
    ),
    primary_key=None,
)


def _parse_quotes(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per JSON object. A page that is not a JSON array yields one ``unreadable`` row."""
    record = F.col("record")

    def parse_field(field: Field) -> Column:
        return parse_text(F.col("texts")[field.name], field.data_type).alias(field.name)

    records = F.coalesce(
        json_values.parse(F.col("raw_payload"), "array<variant>"), F.array(F.lit(None))
    )
    raw_fields = record.try_cast(
        f"struct<{', '.join(f'{field.name} string' for field in _QUOTE_FIELDS)}>"
    )
    return (
        repartition_if_needed(pages, "id")
        .select("id", "extracted_at", F.posexplode(records).alias("pos", "record"))
        .filter(record.isNull() | json_values.is_object(record))
        .withColumn("texts", raw_fields)
        .select(
            F.col("id").alias("page_id"),
            (F.col("pos") + 1).alias("pos"),
            json_values.string(json_values.member(record, "id")).alias("coin_id"),
            *map(parse_field, _QUOTE_FIELDS),
            F.col("extracted_at").alias("_extracted_at"),
            record.isNull().alias("unreadable"),
        )
    )


def load_page_batch(warehouse: Warehouse, pages: DataFrame) -> None:
    """Insert quotes that are not yet loaded and quarantine malformed pages. Values that cannot be cast become null."""
    quotes_df, metrics = stage_with_metrics(
        _parse_quotes(pages),
        first=F.min("page_id"),
        last=F.max("page_id"),
        unreadable=F.count_if("unreadable"),
    )
    if metrics["unreadable"]:
        malformed_df = pages.join(
            quotes_df.filter("unreadable").select(F.col("page_id").alias("id")),
            "id",
            "left_semi",
        )
        quarantine_rejects(
            warehouse,
            MARKET_QUOTES,
            malformed_df.withColumn(REASON_COLUMN, F.lit("the page is no JSON array")),
        )
    in_page_range = F.col("page_id").between(metrics["first"], metrics["last"])
    insert_absent(
        warehouse.table(MARKET_QUOTES),
        quotes_df.filter("NOT unreadable"),
        ["page_id", "pos"],
        within=in_page_range,
    )


def market_pages(pages: DataFrame) -> DataFrame:
    """Filter landed pages to the coin markets feed and select the columns that :func:`load_pages` needs."""
    return filter_feed_pages(pages, COIN_MARKETS).select(*PAGE_COLUMNS)


def load_pages(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load ``staging.market_quotes`` from a stream of landed pages."""
    input_df = market_pages(pages)
    return start(
        warehouse,
        "market_quotes",
        input_df,
        lambda batch_df, _: load_page_batch(warehouse, batch_df),
        every,
    )
