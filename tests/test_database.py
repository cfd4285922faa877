"""Tests for JDBC loads using Spark's embedded Derby database, which runs inside the JVM and opens no port."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from feedhouse.model import Field, TableDef
from feedhouse.plans.feeds import Feed
from feedhouse.plans.ingest import ingest
from feedhouse.sources.jdbc import Database
from feedhouse.warehouse.tables import ID, INT, MODEL_AUDIT_FIELDS, NOW, TEXT, TIMESTAMP
from tests.support import PAGE_SCHEMA, page, collect_sorted_tuples

ITEMS = TableDef(
    "shop",
    "items",
    (ID, Field("code", TEXT, 5), Field("name", TEXT), Field("stock", INT)),
    natural_key=("code",),
)
STOCK = [(1, "a", "axle", 1), (50, "b", None, 2)]


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ITEMS.schema)


@pytest.fixture
def database(spark, tmp_path, items):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        spark, f"jdbc:derby:memory:{tmp_path};create=true", connections=3
    )
    database.execute("CREATE SCHEMA shop")
    database.create(ITEMS)
    assert database.append(ITEMS, items(*STOCK)) == 2
    return database


def test_reads_table_in_parallel(database):
    stored_df = database.read(ITEMS)
    assert stored_df.rdd.getNumPartitions() == 3
    assert collect_sorted_tuples(stored_df) == STOCK


@pytest.mark.parametrize("as_derby", [True, False], ids=["update", "standard merge"])
def test_upserts_on_natural_key(database, items, monkeypatch, as_derby):
    monkeypatch.setattr(database, "_is_derby", as_derby)
    assert (
        database.upsert(
            ITEMS, items((7, "a", None, 9), (8, "c", "cog", 9)), ["code"], ["name"]
        )
        == 2
    )
    assert collect_sorted_tuples(database.read(ITEMS)) == [
        (1, "a", None, 1),
        (8, "c", "cog", 9),
        (50, "b", None, 2),
    ]
    with pytest.raises(ValueError, match="keys repeat"):
        database.upsert(ITEMS, items((7, "x", None, 9), (7, "y", None, 9)))


def test_failed_load_rolls_back_and_drops_staging_table(database, items):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(
            ITEMS, items((2, "c", "fine", 1), (3, "c", "same code", 1)), replace=True
        )
    assert database.append(ITEMS, items(), replace=True) == 0
    assert collect_sorted_tuples(database.read(ITEMS)) == STOCK
    assert collect_sorted_tuples(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("ITEMS",)]


def test_task_retry_does_not_duplicate_target_rows(database, items, monkeypatch):
    original_write, uploads = database._write, []

    def write_first_upload_twice(df, table_name):
        original_write(df, table_name)
        if not uploads:
            uploads.append(original_write(df, table_name))

    monkeypatch.setattr(database, "_write", write_first_upload_twice)
    assert database.append(ITEMS, items((2, "c", "cog", 1))) == 1
    assert database.read(ITEMS).count() == 3


def test_keys_match_exactly_and_length_limits_count_code_points(database, items):
    source_df = items(
        (0, "a ", "padded", 1), (0, "A", "upper", 1), (0, "😀" * 5, "", 1)
    )
    database.upsert(ITEMS, source_df.drop("id"), ["code"])
    assert collect_sorted_tuples(database.read(ITEMS), "code", "name")[:3] == [
        ("A", "upper"),
        ("a", "axle"),
        ("a ", "padded"),
    ]
    assert collect_sorted_tuples(database.read(ITEMS), "id") == [
        (1,),
        (50,),
        (51,),
        (52,),
        (53,),
    ]


def test_create_and_drop_are_idempotent(database):
    database.create(ITEMS)
    assert database.row_count(ITEMS.label) == 2 and not database.exists("shop.item_")
    assert database.definition(ITEMS.label) == replace(ITEMS, natural_key=())
    database.truncate(ITEMS.label)
    assert database.row_count(ITEMS.label) == 0
    for _ in range(2):
        database.drop(ITEMS.label)
    assert not database.exists(ITEMS.label)


def test_user_created_table_definition_matches_ddl(database):
    database.execute(
        "CREATE TABLE shop.own (code VARCHAR(7) NOT NULL, seen TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
    )
    fields = (
        Field("CODE", TEXT, 7, required=True),
        Field("SEEN", TIMESTAMP, default=NOW),
    )
    assert database.definition("shop.own") == TableDef(
        "shop", "own", fields, primary_key=None
    )


def test_parameter_binding_prevents_sql_injection(database):
    statement = """UPDATE shop.items SET "name" = :name WHERE "stock" = :n AND "code" <> ':n' AND "id" > :n -- :none"""
    assert database.execute(statement, parameters={"name": "x' OR '1'='1", "n": 2}) == 1
    assert collect_sorted_tuples(database.read(ITEMS), "name") == [
        ("axle",),
        ("x' OR '1'='1",),
    ]


@pytest.mark.parametrize(
    ("conflict_columns", "expected"),
    [
        (["code"], [("a", "axle", 2), ("b", None, 3)]),
        ([], [("a", None, 2), ("a", "axle", 1), ("b", None, 3)]),
    ],
)
def test_feed_loads_table_using_introspected_schema(
    spark, warehouse, database, conflict_columns, expected
):
    database.create(
        replace(
            ITEMS,
            name="parts",
            fields=(*ITEMS.fields, *MODEL_AUDIT_FIELDS),
            natural_key=(),
        )
    )
    target = database.definition("shop.parts")
    feed = Feed(
        "parts",
        "api",
        "/parts",
        target,
        results_key=None,
        conflict_columns=conflict_columns,
    )
    runs = [{"code": "a", "name": "axle", "stock": 1}], [
        {"code": "a", "stock": 2},
        {"code": "b", "stock": 3},
    ]
    pages = [
        page(day, "/parts", run, f"2026-01-0{day}")
        for day, run in enumerate([*runs, [{"code": "too long"}]], 1)
    ]
    for landed_pages in (pages[:1], pages):
        ingest(
            warehouse,
            spark.createDataFrame(landed_pages, PAGE_SCHEMA),
            feed,
            database=database,
        )
    assert (
        collect_sorted_tuples(database.read(target), "code", "name", "stock")
        == expected
    )
