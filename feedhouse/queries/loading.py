"""Jobs that write, merge and manage warehouse tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.model import TableDef
from feedhouse.operators.cleaning import drop_reloaded_rows
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.profiling import row_counts
from feedhouse.operators.quality import screen
from feedhouse.operators.ranking import first_per_key
from feedhouse.plans.lifecycle import create_tables, import_tables, get_table_inventory
from feedhouse.queries.common import FIRST_LOAD_UNTIL, create_scratch_warehouse
from feedhouse.session import run_concurrently, create_literal_df, stage
from feedhouse.sources.datasets import has_table, read_table
from feedhouse.sources.statements import run_sql
from feedhouse.warehouse import hot_keys
from feedhouse.warehouse.loading import (
    TableExistsError,
    bulk_insert,
    insert_absent,
    validate_and_load,
    quarantine_rejects,
    upsert,
)
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    BOOKS,
    COIN_LIST,
    COIN_SNAPSHOTS,
    DIM_COINS,
    STANDARD_TABLES,
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, import the dataset, rerun the idempotent setup, and return the table inventory."""
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    import_tables(
        warehouse,
        data_dir,
        [table for table in STANDARD_TABLES if has_table(spark, data_dir, table.name)],
    )
    create_tables(Warehouse(spark, warehouse.root, warehouse.prefix))
    labels = [*(table.label for table in STANDARD_TABLES), "staging.missing_table"]
    return get_table_inventory(warehouse, labels).withColumnRenamed(
        "name", "table_name"
    )


_IMPORTED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, true AS present, count(*) AS row_count FROM {table}"
    for layer, tables in {
        "staging": [
            "raw_pages",
            "coin_snapshots",
            "coin_list",
            "global_snapshots",
            "trending_snapshots",
            "books",
        ],
        "dim": ["dim_coins", "dim_categories"],
        "metadata": ["etl_jobs"],
    }.items()
    for table in tables
)

CREATE_WAREHOUSE_SQL = f"""
    {_IMPORTED_COUNTS_SQL}
    UNION ALL VALUES ('dim', 'dim_date', true, 2191), ('dim', 'dim_entities', true, 0),
        ('fact', 'fact_coin_daily', true, 0), ('fact', 'fact_events', true, 0),
        ('staging', 'missing_table', false, NULL)
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table present in the dataset."""
    table_names = [
        table.name
        for table in STANDARD_TABLES
        if has_table(spark, data_dir, table.name)
    ]
    return row_counts({name: read_table(spark, data_dir, name) for name in table_names})


TABLE_ROW_COUNTS_SQL = f"SELECT table_name, row_count FROM ({_IMPORTED_COUNTS_SQL})"


def sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select snapshots with a parameterized query. Parameters are bound as values, even if they contain quotes."""
    statement = """
        SELECT id, coin_id, name, current_price, total_volume, last_updated
        FROM IDENTIFIER(:snapshots)
        WHERE last_updated >= :from_time AND last_updated < :to_time
          AND total_volume >= :min_volume AND name <> :skip_name
    """
    parameters = {
        "from_time": datetime(2025, 12, 25, tzinfo=UTC),
        "to_time": datetime(2026, 1, 8, tzinfo=UTC),
        "min_volume": 1_000_000,
        "skip_name": "x' OR '1'='1",
    }
    return run_sql(
        spark,
        statement,
        parameters,
        {"snapshots": read_table(spark, data_dir, "coin_snapshots")},
    )


SQL_SCAN_SQL = """
    SELECT id, coin_id, name, current_price, total_volume, last_updated FROM coin_snapshots
    WHERE last_updated >= '2025-12-25 00:00:00+00' AND last_updated < '2026-01-08 00:00:00+00'
      AND total_volume >= 1000000 AND name <> 'x'' OR ''1''=''1'
"""


def bulk_insert_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books to one table using each write mode, and report the outcome of each write."""
    books_df = read_table(spark, data_dir, "books")
    writes = [
        ("append", books_df),
        ("append", books_df),
        ("fail", books_df),
        ("replace", books_df.filter("has_fulltext")),
        ("replace", books_df.filter(F.lit(False))),
    ]
    warehouse = Warehouse.scratch(spark)
    results = []
    for step, (mode, df) in enumerate(writes, start=1):
        try:
            rows_written = bulk_insert(warehouse, BOOKS, df, mode)
            outcome = "written" if rows_written else "empty"
        except TableExistsError:
            rows_written, outcome = 0, "refused"
        row_count = (
            warehouse.read(BOOKS.label).count() if warehouse.exists(BOOKS.label) else 0
        )
        results.append((step, mode, outcome, rows_written, row_count))
    return create_literal_df(
        spark,
        results,
        "step int, write_mode string, outcome string, rows_written long, table_rows long",
    )


BULK_INSERT_MODES_SQL = """
    WITH sizes AS (SELECT count(*) AS n, count(*) FILTER (has_fulltext) AS readable FROM books), steps AS (
        SELECT unnest([1, 2, 3, 4, 5]) AS step,
               unnest(['append', 'append', 'fail', 'replace', 'replace']) AS write_mode,
               unnest([n, n, n, readable, 0]) AS offered,
               if(readable > 0, readable, 2 * n) AS left_over,
               unnest([n, 2 * n, 2 * n, left_over, left_over]) AS table_rows
        FROM sizes
    )
    SELECT step, write_mode,
           CASE WHEN offered = 0 THEN 'empty' WHEN step = 3 THEN 'refused' ELSE 'written' END AS outcome,
           if(step = 3, 0, offered) AS rows_written, table_rows
    FROM steps
"""


def upsert_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into the coin dimension, updating only ``image_url`` and ``_extracted_at`` on a match."""
    dimension = create_scratch_warehouse(spark, data_dir, DIM_COINS).table(DIM_COINS)
    stored_id = F.when(F.col("id") < dimension.first_unused_key(), F.col("id")).alias(
        "stored_id"
    )
    source_df = read_table(spark, data_dir, "coin_snapshots").select(
        F.col("id").alias("snapshot_id"),
        F.col("image").alias("image_url"),
        "coin_id",
        "symbol",
        "name",
        "_extracted_at",
    )
    upsert(
        dimension,
        source_df,
        ["coin_id"],
        ["image_url", "_extracted_at"],
        winner_by=[F.desc("snapshot_id")],
    )
    return dimension.read().select(
        "coin_id", stored_id, "symbol", "name", "image_url", "_extracted_at"
    )


UPSERT_CHOSEN_COLUMNS_SQL = """
    SELECT coin_id, coin.id AS stored_id, coalesce(coin.symbol, offered.symbol) AS symbol,
           coalesce(coin.name, offered.name) AS name, if(offered.id IS NULL, image_url, image) AS image_url,
           if(offered.id IS NULL, coin._extracted_at, offered._extracted_at) AS _extracted_at
    FROM dim_coins AS coin
    FULL JOIN (FROM coin_snapshots QUALIFY id = max(id) OVER (PARTITION BY coin_id)) AS offered USING (coin_id)
"""


def upsert_composite_key(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert books on ``(olid, subject)`` in two batches: rows loaded before ``cutoff``, then the rest."""
    books_df = read_table(spark, data_dir, "books")
    is_before_cutoff = F.coalesce(F.col("_loaded_at") < cutoff, F.lit(False))
    target = Warehouse.scratch(spark).table(BOOKS)
    for batch_df in (
        books_df.filter(is_before_cutoff),
        books_df.filter(~is_before_cutoff),
    ):
        upsert(target, batch_df, ["olid", "subject"], winner_by=[F.desc("id")])
    return target.read().select(
        "id",
        "olid",
        "subject",
        "title",
        "edition_count",
        "first_publish_year",
        "has_fulltext",
        "_extracted_at",
    )


UPSERT_COMPOSITE_KEY_SQL = """
    SELECT id, olid, subject, title, edition_count, first_publish_year, has_fulltext, _extracted_at FROM books
    QUALIFY subject IS NULL OR row_number() OVER (
        PARTITION BY olid, subject ORDER BY coalesce(_loaded_at < '2026-01-01 00:00:00+00', false), id DESC
    ) = 1
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert coins that appear in the snapshots but not in the dimension, leaving existing rows unchanged."""
    dimension = create_scratch_warehouse(spark, data_dir, DIM_COINS).table(DIM_COINS)
    is_inserted = (F.col("id") >= dimension.first_unused_key()).alias("inserted")
    source_df = read_table(spark, data_dir, "coin_snapshots").select(
        F.col("id").alias("snapshot_id"), "coin_id", "symbol", "name", "_extracted_at"
    )
    insert_absent(dimension, source_df, ["coin_id"], first_by=["snapshot_id"])
    return dimension.read().select(
        "coin_id", "id", "symbol", "name", "_extracted_at", is_inserted
    )


INSERT_IF_ABSENT_SQL = """
    SELECT coin_id, id, symbol, name, _extracted_at, false AS inserted FROM dim_coins
    UNION ALL
    SELECT coin_id, (SELECT greatest(max(id), 0) FROM dim_coins) + row_number() OVER (ORDER BY coin_id),
           symbol, name, _extracted_at, true
    FROM (FROM coin_snapshots QUALIFY id = min(id) OVER (PARTITION BY coin_id)) ANTI JOIN dim_coins USING (coin_id)
"""


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each trending coin's latest name and image URL into the dimension, enforcing all its constraints."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COINS)
    latest_df = first_per_key(
        read_table(spark, data_dir, "trending_snapshots"), ["coin_id"], [F.desc("id")]
    )
    valid_df, rejected_df = screen(
        latest_df.drop("id", "_loaded_at").withColumnRenamed("large", "image_url"),
        DIM_COINS,
    )
    quarantine_rejects(warehouse, DIM_COINS, rejected_df)
    validate_and_load(warehouse, DIM_COINS, valid_df, ["coin_id"])
    return (
        warehouse.table(DIM_COINS)
        .read()
        .select("coin_id", "symbol", "name", "image_url", "_extracted_at")
    )


LOAD_TABLE_SQL = """
    WITH offered AS (
        SELECT coin_id, symbol, name, large AS image_url, _extracted_at
        FROM (FROM trending_snapshots QUALIFY id = max(id) OVER (PARTITION BY coin_id))
        WHERE length(coin_id) <= 100 AND length(symbol) <= 20 AND length(name) <= 255
    )
    FROM offered
    UNION ALL SELECT coin_id, symbol, name, image_url, _extracted_at FROM dim_coins ANTI JOIN offered USING (coin_id)
"""


def deduplicate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots to a new table, removing duplicates caused by retried loads."""
    deduped_df = stage(
        drop_reloaded_rows(read_table(spark, data_dir, "coin_snapshots"))
    )
    return deduped_df.select(
        "id",
        "coin_id",
        "current_price",
        "last_updated",
        "_extracted_at",
        "_loaded_at",
        "copies",
    )


DEDUPLICATE_STAGING_SQL = """
    SELECT first_id AS id, coin_id, current_price, last_updated, _extracted_at, first_load AS _loaded_at, copies
    FROM (
        SELECT * EXCLUDE (id, _loaded_at), min(id) AS first_id, first(_loaded_at ORDER BY id) AS first_load,
               count(*) AS copies
        FROM coin_snapshots GROUP BY ALL
    )
"""

_DIMENSION = replace(DIM_COINS, name="dimension")
_LISTING = replace(COIN_LIST, name="listing")
_FACTS = TableDef(
    "fact",
    "facts",
    tuple(
        replace(field, parent=_DIMENSION.label) if field.name == "coin_id" else field
        for field in COIN_SNAPSHOTS.fields
    ),
)
_SUMMARY = "analytics.summary"


def truncate_and_drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate, reload and drop a dimension with cascade, and report the table inventory after each stage."""
    coins_df = read_table(spark, data_dir, "dim_coins")
    snapshots_df = read_table(spark, data_dir, "coin_snapshots")
    table_dfs = {
        _DIMENSION: coins_df,
        _FACTS: lookup_join(
            snapshots_df, coins_df.select("coin_id"), ["coin_id"], "left_semi"
        ),
        _LISTING: read_table(spark, data_dir, "coin_list"),
    }
    warehouse = Warehouse.scratch(spark)
    results = []

    def load_tables(*tables: TableDef) -> None:
        run_concurrently(
            spark, lambda table: warehouse.table(table).append(table_dfs[table]), tables
        )

    def record_inventory() -> None:
        inventory_df = get_table_inventory(
            warehouse, [*(table.label for table in table_dfs), _SUMMARY]
        )
        stage_number = F.lit(len(results) + 1).alias("stage")
        results.append(
            inventory_df.select(
                stage_number, F.col("name").alias("object_name"), "present", "row_count"
            )
        )

    load_tables(*table_dfs)
    hot_keys.detect_hot_keys(warehouse, _FACTS, "coin_id")
    fact_sql, dim_sql = hot_keys.build_salted_sql(
        warehouse, _FACTS, "coin_id", warehouse.name(_DIMENSION.label), "coin_id"
    )
    join_sql = f"{fact_sql} AS fact JOIN {dim_sql} AS coin USING (coin_id)"
    summary_sql = f"SELECT coin_id.key AS coin_id, coin.name, fact.current_price, fact.last_updated FROM {join_sql}"
    warehouse.create_view(_SUMMARY, summary_sql, [_FACTS.label, _DIMENSION.label])
    record_inventory()
    warehouse.truncate(_DIMENSION, cascade=True)
    record_inventory()
    load_tables(_DIMENSION, _FACTS)
    for _ in range(2):
        warehouse.drop(_DIMENSION, cascade=True)
        record_inventory()
    return reduce(DataFrame.unionByName, results)


TRUNCATE_AND_DROP_TABLES_SQL = """
    WITH sizes AS (
        SELECT (SELECT count(*) FROM dim_coins) AS coins, (SELECT count(*) FROM coin_list) AS listed,
               (SELECT count(*) FROM coin_snapshots SEMI JOIN dim_coins USING (coin_id)) AS facts
    ), stages AS (
        SELECT unnest([1, 2, 3, 4]) AS stage, unnest([
            [coins, facts, listed, facts], [0, 0, listed, 0], [NULL, facts, listed, NULL], [NULL, facts, listed, NULL]
        ]) AS counts
        FROM sizes
    )
    SELECT stage, object_name, row_count IS NOT NULL AS present, row_count
    FROM (
        SELECT stage, unnest(['dimension', 'facts', 'listing', 'summary']) AS object_name, unnest(counts) AS row_count
        FROM stages
    )
"""
