"""Jobs that load and maintain the coin tables in a relational database. Each job runs in a new schema."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import files
from feedhouse.model import TableDef
from feedhouse.operators.quality import screen
from feedhouse.operators.ranking import first_per_key
from feedhouse.plans.feeds import get_feed
from feedhouse.plans.ingest import ingest
from feedhouse.session import is_local, create_literal_df, scratch_folder
from feedhouse.sources.datasets import read_table
from feedhouse.sources.jdbc import Database
from feedhouse.warehouse.loading import quarantine_rejects
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import COIN_LIST, COIN_SNAPSHOTS, DIM_COINS

JDBC_URL_SETTING = "spark.feedhouse.jdbc.url"


def _get_database(spark: SparkSession) -> Database:
    """Return the configured database, or a new embedded Derby database, which only a local session can reach."""
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return Database(spark, url)
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that every executor can reach"
        )
    db_dir = urlsplit(
        files.make_directory(spark, scratch_folder(spark, "database"))
    ).path
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    spark.sparkContext.setSystemProperty("derby.storage.pageCacheSize", "8000")
    return Database(spark, f"jdbc:derby:{db_dir}/data;create=true")


def _create_schema(database: Database) -> str:
    schema = f"load_{uuid.uuid4().hex:.12}"
    database.execute(f"CREATE SCHEMA {schema}")
    return schema


def _read_valid_rows(warehouse: Warehouse, data_dir: str, table: TableDef) -> DataFrame:
    """Return a dataset table's valid rows and quarantine the rest, which the database would reject."""
    valid_df, rejected_df = screen(
        read_table(warehouse.spark, data_dir, table.name), table
    )
    quarantine_rejects(warehouse, table, rejected_df)
    return valid_df


def relational_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append full coin and snapshot rows to a database, upsert each coin's latest image URL, and read both back.

    Returns one row per stored coin, with its snapshot count and all columns of its latest snapshot.
    """
    database = _get_database(spark)
    warehouse = Warehouse.scratch(spark)
    schema = _create_schema(database)
    coins = replace(DIM_COINS, layer=schema)
    snapshots = replace(COIN_SNAPSHOTS, layer=schema)
    table_dfs = {
        table: _read_valid_rows(warehouse, data_dir, table)
        for table in (coins, snapshots)
    }
    for table, df in table_dfs.items():
        database.create(table)
        database.append(table, df)
    latest_df = first_per_key(
        table_dfs[snapshots], ["coin_id"], [F.desc("id")]
    ).withColumnRenamed("image", "image_url")
    database.upsert(
        coins,
        latest_df.select("coin_id", "symbol", "name", "image_url"),
        ["coin_id"],
        ["image_url"],
    )

    latest_row = F.max_by(
        F.struct(*(name for name in snapshots.columns if name != "coin_id")), "id"
    )
    quotes_df = (
        database.read(snapshots)
        .groupBy("coin_id")
        .agg(F.count("*").alias("quotes"), latest_row.alias("last"))
    )
    coins_df = database.read(coins).selectExpr(
        "coin_id", "symbol AS listed_symbol", "name AS listed_name", "image_url"
    )
    return (
        coins_df.join(quotes_df, "coin_id", "left")
        .fillna(0, ["quotes"])
        .select(*coins_df.columns, "quotes", "last.*")
    )


_LENGTH_CHECK_SQL = (
    "length(coin_id) <= 100 AND length(symbol) <= 20 AND length(name) <= 255"
)

RELATIONAL_DATABASE_LOAD_SQL = f"""
    WITH quoted AS (
        SELECT *, count(*) OVER coin AS quotes FROM coin_snapshots WHERE {_LENGTH_CHECK_SQL}
        WINDOW coin AS (PARTITION BY coin_id) QUALIFY id = max(id) OVER coin
    )
    SELECT coin_id, coalesce(coin.symbol, quoted.symbol) AS listed_symbol,
           coalesce(coin.name, quoted.name) AS listed_name, if(quoted.id IS NULL, image_url, image) AS image_url,
           coalesce(quotes, 0) AS quotes, quoted.* EXCLUDE (coin_id, quotes)
    FROM (FROM dim_coins WHERE {_LENGTH_CHECK_SQL}) AS coin FULL JOIN quoted USING (coin_id)
"""


def ingest_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed market pages into a database table seeded with each coin's latest staged snapshot.

    The target definition is looked up by table name. ``stored_id`` is null for newly inserted coins.
    """
    database = _get_database(spark)
    warehouse = Warehouse.scratch(spark)
    table = replace(
        COIN_SNAPSHOTS, layer=_create_schema(database), natural_key=("coin_id",)
    )
    snapshots_df = _read_valid_rows(warehouse, data_dir, table)
    database.create(table)
    database.append(table, first_per_key(snapshots_df, ["coin_id"], [F.desc("id")]))

    target = database.definition(table.label)
    feed = get_feed(
        "coin_markets", target=target, conflict_columns=["coin_id"], nested_text=False
    )
    ingest(warehouse, read_table(spark, data_dir, "raw_pages"), feed, database=database)
    stored_id = F.when(
        F.col("id") <= snapshots_df.agg(F.max("id")).first()[0], F.col("id")
    ).alias("stored_id")
    data_columns = (
        name for name in target.columns if name not in ("id", "coin_id", "_loaded_at")
    )
    return database.read(target).select("coin_id", stored_id, *data_columns)


# Appending '.' keeps trailing spaces significant in databases that ignore them in string comparisons.
_PURGE_SQL = """
    DELETE FROM {table} WHERE "_extracted_at" < :cutoff OR "name" || '.' = CAST(:bad_name AS VARCHAR(500)) || '.'
"""
_PURGE_PARAMETERS = {
    "cutoff": datetime(2026, 1, 1, tzinfo=UTC),
    "bad_name": "x' OR '1'='1",
}


def database_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, purge, truncate, reload and drop the coin list table, reporting its state after each step."""
    database = _get_database(spark)
    table = replace(COIN_LIST, layer=_create_schema(database))
    coin_list_df = _read_valid_rows(Warehouse.scratch(spark), data_dir, table)
    operations = {
        "create": lambda: database.create(table),
        "append": lambda: database.append(table, coin_list_df),
        "delete": lambda: database.execute(
            _PURGE_SQL.format(table=table.label), parameters=_PURGE_PARAMETERS
        ),
        "truncate": lambda: database.truncate(table.label),
        "drop": lambda: database.drop(table.label),
    }
    results = []
    for step, name in enumerate(
        ("create", "append", "create", "delete", "truncate", "append", "drop", "drop"),
        1,
    ):
        rows_affected = operations[name]()
        exists = database.exists(table.label)
        results.append(
            (
                step,
                name,
                rows_affected,
                exists,
                database.row_count(table.label) if exists else None,
            )
        )
    result_schema = "step int, operation string, rows_affected bigint, present boolean, row_count bigint"
    return create_literal_df(spark, results, result_schema)


DATABASE_TABLE_UPKEEP_SQL = """
    WITH sizes AS (
        SELECT count(*) AS fitting,
               count(*) FILTER (_extracted_at < '2026-01-01 00:00:00+00' OR name = 'x'' OR ''1''=''1') AS purged
        FROM coin_list WHERE length(coin_id) <= 200 AND length(symbol) <= 100 AND length(name) <= 500
    )
    SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS step,
           unnest(['create', 'append', 'create', 'delete', 'truncate', 'append', 'drop', 'drop']) AS operation,
           unnest([NULL, fitting, NULL, purged, NULL, fitting, NULL, NULL]) AS rows_affected,
           unnest([true, true, true, true, true, true, false, false]) AS present,
           unnest([0, fitting, fitting, fitting - purged, 0, fitting, NULL, NULL]) AS row_count
    FROM sizes
"""
