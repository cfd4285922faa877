"""Warehouse setup and the daily job that loads raw pages through to the fact table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.model import TableDef
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.profiling import row_counts
from feedhouse.plans import coin_star, feeds
from feedhouse.plans.ingest import ingest
from feedhouse.session import run_concurrently, create_literal_df
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse import ledger
from feedhouse.warehouse.bookmarks import FILE, Bookmark
from feedhouse.warehouse.calendar import extend_calendar
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    COIN_LIST,
    COIN_SNAPSHOTS,
    DIM_COINS,
    ETL_JOBS,
    LAYERS,
    RAW_PAGES,
    STANDARD_TABLES,
    get_backing_table,
)
from feedhouse.warehouse.views import LEDGER

PENDING_SNAPSHOTS = TableDef(
    "staging",
    "waiting_snapshots",
    (FILE, *map(COIN_SNAPSHOTS.field, coin_star.FACT_INPUTS)),
    primary_key=None,
)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing layers, standard tables and calendar dates. Idempotent."""
    for layer in LAYERS:
        warehouse.create_layer(layer)
    for table in STANDARD_TABLES:
        warehouse.table(get_backing_table(table))
    LEDGER.publish(warehouse)
    extend_calendar(warehouse)


def import_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[TableDef]
) -> None:
    """Overwrite warehouse tables with the dataset tables of the same name, without transformation or validation."""

    def import_table(table: TableDef) -> int:
        return warehouse.table(get_backing_table(table)).replace(
            read_table(warehouse.spark, data_dir, table.name)
        )

    run_concurrently(warehouse.spark, import_table, tables)


def get_table_inventory(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return whether each ``layer.name`` table is currently ``present``, and its ``row_count`` (null if missing)."""
    table_names = list(table_names)
    existing_tables = {
        name: warehouse.read(name) for name in table_names if warehouse.exists(name)
    }
    counts = dict(row_counts(existing_tables).collect()) if existing_tables else {}
    rows = [
        (*name.split("."), name in counts, counts.get(name)) for name in table_names
    ]
    return create_literal_df(
        warehouse.spark,
        rows,
        "layer string, name string, present boolean, row_count bigint",
    )


def read_current_rows(warehouse: Warehouse, table: TableDef) -> DataFrame:
    """Read the current state of a standard table, merging in any associated log tables."""
    readers = {ETL_JOBS: ledger.entries, DIM_COINS: coin_star.current_coins}
    return (
        readers[table](warehouse) if table in readers else warehouse.table(table).read()
    )


def load_new_facts(warehouse: Warehouse) -> int:
    """Load newly staged snapshots and retry those whose coin was missing from the dimension."""
    bookmark = Bookmark(warehouse, COIN_SNAPSHOTS, "refresh")
    pending_table = warehouse.table(PENDING_SNAPSHOTS)
    backlog = lookup_join(
        pending_table.read(), bookmark.old_files, ["file"], "left_semi"
    )
    snapshots = backlog.unionByName(bookmark.new_rows.select(*backlog.columns))
    fact_batch = coin_star.screen_facts(
        warehouse, snapshots, "file", "id", "last_updated"
    )
    inserted_count = coin_star.store_facts(warehouse, fact_batch)
    # Order matters: a crash after any of the three writes only causes the next call to reprocess the same rows.
    pending_table.replace(fact_batch.unlisted())
    bookmark.advance()
    return inserted_count


def daily_refresh(
    warehouse: Warehouse, pages: DataFrame | None = None, since: datetime | None = None
) -> int:
    """Ingest coin list and market pages (by default, those new since the last call) and refresh the star schema.

    Processing is incremental. With ``since``, all snapshots staged at or after that time are processed instead,
    even if already read, as is needed after extending the calendar. Returns the number of facts inserted.
    """
    bookmark = Bookmark(warehouse, RAW_PAGES, "refresh") if pages is None else None
    ingest(
        warehouse,
        bookmark.new_rows if bookmark else pages,
        feeds.COIN_LIST,
        feeds.COIN_MARKETS,
    )
    if bookmark:
        bookmark.advance()
    coin_star.refresh_dimensions(warehouse, warehouse.table(COIN_LIST).read())
    if since is None:
        return load_new_facts(warehouse)
    return coin_star.load_facts(
        warehouse,
        warehouse.table(COIN_SNAPSHOTS).read().filter(F.col("_loaded_at") >= since),
    )
