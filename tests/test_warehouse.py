"""Tests for warehouse tables: writes, upserts, failure recovery, cascades and the job ledger."""

from decimal import Decimal
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedhouse.model import Field, TableDef
from feedhouse.operators.quality import REASON_COLUMN
from feedhouse.session import run_concurrently
from feedhouse.sources.statements import run_sql
from feedhouse.warehouse import ledger
from feedhouse.warehouse.loading import (
    ConstraintError,
    TableExistsError,
    bulk_insert,
    insert_absent,
    validate_and_load,
    quarantine_rejects,
    upsert,
)
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import (
    BIGINT,
    ETL_JOBS,
    ID,
    INT,
    TEXT,
    get_rejects_table,
)
from feedhouse.warehouse.views import LEDGER
from tests.support import at, records, create_table_df, collect_sorted_tuples

ITEMS = TableDef(
    "dim",
    "items",
    (ID, Field("code", TEXT, 5), Field("name", TEXT), Field("stock", INT, default="1")),
    natural_key=("code",),
)
SALES = TableDef(
    "fact",
    "sales",
    (
        ID,
        Field("item_key", BIGINT, parent=ITEMS.label),
        Field("date_key", INT),
        Field("units", INT),
    ),
    monthly_by="date_key",
)


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "code string, name string")


@pytest.fixture
def sales(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "item_key long, date_key int, units int"
    )


@pytest.fixture
def stocked(warehouse, items):
    table = warehouse.table(ITEMS)
    table.append(items(("b", "bolt"), ("a", "axle")))
    return table


def _reopen_warehouse(warehouse):
    """Reopen the warehouse with an empty catalog, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.prefix}again_")


def _append_without_commit(table, df):
    """Append rows, then simulate a crash before the write is recorded as complete."""
    original_insert = DataFrameWriter.insertInto

    def insert_then_crash(writer, table_name):
        original_insert(writer, table_name)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "insertInto", insert_then_crash)
        table.append(df)


def test_append_assigns_ids_in_natural_key_order_and_fills_defaults(stocked):
    assert collect_sorted_tuples(stocked.read()) == [
        (1, "a", "axle", 1),
        (2, "b", "bolt", 1),
    ]


def test_surrogate_keys_are_unique_across_loads(warehouse, sales):
    table = warehouse.table(SALES)
    for _ in range(2):
        assert table.append(sales(*[(1, 20260101, 1)] * 20)) == 20
    assert len(set(collect_sorted_tuples(table.read(), "id"))) == 40


def test_write_modes(warehouse, items):
    assert bulk_insert(warehouse, ITEMS, items(), "replace") == 0
    assert not warehouse.exists(ITEMS.label)
    assert bulk_insert(warehouse, ITEMS, items(("a", "axle")), "fail") == 1
    with pytest.raises(TableExistsError):
        bulk_insert(warehouse, ITEMS, items(("b", "bolt")), "fail")
    with pytest.raises(TableExistsError):
        bulk_insert(_reopen_warehouse(warehouse), ITEMS, items(("b", "bolt")), "fail")
    assert bulk_insert(warehouse, ITEMS, items(("c", "cog")), "replace") == 1
    assert bulk_insert(warehouse, ITEMS, items(), "replace") == 0
    assert collect_sorted_tuples(warehouse.read(ITEMS.label), "code") == [("c",)]
    with pytest.raises(ValueError, match="unknown write mode"):
        bulk_insert(warehouse, ITEMS, items(), "overwrite")


def test_table_can_be_defined_from_dataframe_schema(spark, warehouse):
    df = spark.createDataFrame(
        [(1, ([2],))], "`Unit Price` int, `a.b` struct<`c d` array<int>>"
    )
    bulk_insert(warehouse, TableDef.like("staging.export", df.schema), df)
    assert records(warehouse.read("staging.export")) == [
        {"Unit Price": 1, "a.b": {"c d": [2]}}
    ]


def test_upsert_overwrites_with_nulls_preserves_ids_and_is_idempotent(
    stocked, items, at_any_size
):
    for _ in range(2):
        assert upsert(stocked, items(("a", None), ("A", "anchor")), ["code"]) == 2
        assert collect_sorted_tuples(stocked.read()) == [
            (1, "a", None, 1),
            (2, "b", "bolt", 1),
            (3, "A", "anchor", 1),
        ]


def test_upsert_updates_only_specified_columns(spark, stocked):
    source_df = spark.createDataFrame(
        [(1, "x", 9), (7, "new", 9)], "id long, name string, stock int"
    )
    upsert(stocked, source_df, update_columns=["stock"])
    assert collect_sorted_tuples(stocked.read()) == [
        (1, "a", "axle", 9),
        (2, "b", "bolt", 1),
        (7, None, "new", 9),
    ]


def test_duplicate_keys_require_ordering_and_null_keys_never_match(stocked, items):
    source_df = items(("a", "first"), ("a", "second"), (None, "loose"), (None, "loose"))
    with pytest.raises(ConstraintError, match="'code': 'a'"):
        upsert(stocked, source_df, ["code"])
    assert upsert(stocked, source_df, ["code"], winner_by=[F.desc("name")]) == 4
    assert collect_sorted_tuples(stocked.read(), "id", "name") == [
        (1, "second"),
        (2, "bolt"),
        (3, "loose"),
        (4, "loose"),
    ]


def test_upsert_detects_duplicate_keys_after_cast_to_target_type(spark, stocked):
    source_df = spark.createDataFrame(
        [("7", "plain"), ("07", "padded")], "id string, name string"
    )
    with pytest.raises(ConstraintError, match="'id': 7"):
        upsert(stocked, source_df)
    assert upsert(stocked, source_df, winner_by=["name"]) == 2
    assert collect_sorted_tuples(stocked.read(), "id", "name") == [
        (1, "axle"),
        (2, "bolt"),
        (7, "padded"),
    ]


def test_upsert_evaluates_source_once(spark, stocked):
    call_count = spark.sparkContext.accumulator(0)
    name_udf = F.udf(
        lambda number: call_count.add(1) or f"item {number}"
    ).asNondeterministic()
    assert (
        upsert(
            stocked,
            spark.range(1, 4)
            .select("id", name_udf("id").alias("name"))
            .filter("name != ''"),
        )
        == 3
    )
    assert call_count.value == 3


def test_empty_upsert_writes_nothing(stocked, items):
    assert upsert(stocked, items(), ["code"]) == 0
    assert stocked.superseded_folders() == []


def test_insert_absent_adds_rows_without_rewriting_existing_files(stocked, items):
    existing_files = set(stocked.read().inputFiles())
    source_df = items(("a", "other"), ("c", "cam"), ("c", "cog"))
    assert [
        insert_absent(stocked, source_df, ["code"], first_by=["name"]) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_tuples(stocked.read(), "id", "name") == [
        (1, "axle"),
        (2, "bolt"),
        (3, "cam"),
    ]
    assert existing_files <= set(stocked.read().inputFiles())


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, stocked, items, write):
    rows_before = collect_sorted_tuples(stocked.read())
    failing_df = spark.range(100).withColumn(
        "name", F.when(F.col("id") < 99, "fine").otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        getattr(stocked, write)(failing_df)
    assert (
        collect_sorted_tuples(stocked.read())
        == collect_sorted_tuples(_reopen_warehouse(warehouse).table(ITEMS).read())
        == rows_before
    )
    assert stocked.replace(items(("z", "zip"))) == 1


def test_upsert_rewrites_only_affected_month_partitions(warehouse, sales):
    table = warehouse.table(SALES)
    table.append(sales((1, 20251231, 1), (1, 20260101, 1), (2, 20260102, 1)))
    december_files = collect_sorted_tuples(
        table.read([202512]).select(F.input_file_name())
    )
    for units in (5, 6):
        upsert(
            table,
            sales((1, 20260101, units), (1, 20260201, units)),
            ["item_key", "date_key"],
        )
    table.append(sales((3, 20260103, 7), (3, 20260301, 7)))
    expected = [
        (20251231, 1),
        (20260101, 6),
        (20260102, 1),
        (20260103, 7),
        (20260201, 6),
        (20260301, 7),
    ]
    for table_handle in (table, _reopen_warehouse(warehouse).table(SALES)):
        assert (
            collect_sorted_tuples(table_handle.read(), "date_key", "units") == expected
        )
    assert (
        collect_sorted_tuples(table.read([202512]).select(F.input_file_name()))
        == december_files
    )
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "v00000001-months"
    ]


def test_stale_catalog_entry_is_refreshed(warehouse, stocked, items):
    _reopen_warehouse(warehouse).table(ITEMS).replace(items(("z", "zip")))
    assert collect_sorted_tuples(
        Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
        .table(ITEMS)
        .read(),
        "code",
    ) == [("z",)]


def test_surrogate_keys_stay_unique_after_crash_before_commit(warehouse, sales):
    _append_without_commit(warehouse.table(SALES), sales((1, 20260101, 1)))
    table = _reopen_warehouse(warehouse).table(SALES)
    table.append(sales((1, 20260101, 1)))
    assert len(set(collect_sorted_tuples(table.read(), "id"))) == 2


def test_partition_missing_from_catalog_is_not_loaded_twice(spark, warehouse, sales):
    table = warehouse.table(SALES)
    source_df = sales((1, 20260101, 1))
    _append_without_commit(table, source_df)
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (month_key = 202601)")
    insert_absent(table, source_df, ["item_key", "date_key"])
    assert table.read().count() == 1


def test_orphaned_task_output_is_not_committed_by_next_append(spark, stocked, items):
    orphaned_task_dir = (
        f"{stocked.folder.current()[0]}/_temporary/0/task_0_0000_m_000000"
    )
    create_table_df(spark, ITEMS, [{"id": 3, "code": "c"}]).write.parquet(
        orphaned_task_dir
    )
    stocked.append(items(("c", "cog")))
    assert collect_sorted_tuples(stocked.read(), "id", "code") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_insert_absent_completes_partially_loaded_key(warehouse, sales):
    table = warehouse.table(SALES)
    committed_row = (1, 20260101, 1)
    duplicate_row = (2, 20260101, 1)
    table.append(sales(committed_row))
    for _ in range(2):
        _append_without_commit(table, sales(duplicate_row))
    source_df = sales(
        committed_row, committed_row, duplicate_row, duplicate_row, duplicate_row
    )
    assert [
        insert_absent(table, source_df, ["item_key", "date_key"]) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_tuples(table.read(), "item_key") == [(1,), (2,), (2,), (2,)]
    assert len(set(collect_sorted_tuples(table.read(), "id"))) == 4


def test_catalog_entry_of_another_warehouse_is_not_overwritten(
    spark, tmp_path, warehouse, stocked
):
    with pytest.raises(ValueError, match="use another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(ITEMS)
    assert stocked.read().count() == 2


def test_root_path_supports_special_characters(spark, tmp_path, warehouse, sales):
    table = Warehouse(
        spark, str(tmp_path / "Zoë's token store"), warehouse.prefix
    ).table(SALES)
    table.append(sales((1, 20260101, 1)))
    upsert(table, sales((1, 20260101, 2)), ["item_key", "date_key"])
    assert collect_sorted_tuples(table.read(), "units") == [(2,)]


def test_validate_and_load_is_atomic(warehouse, stocked, items, sales):
    invalid_loads = {
        "code_length": (ITEMS, items(("c", "fine"), ("too long", "x"))),
        "code_unique": (ITEMS, items(("a", "taken"))),
        "item_key_foreign_key": (SALES, sales((1, 20260101, 1), (9, 20260101, 1))),
    }
    for rule, (target, df) in invalid_loads.items():
        with pytest.raises(ConstraintError, match=rule):
            validate_and_load(warehouse, target, df)
    assert validate_and_load(warehouse, SALES, sales((2, 20260101, 1))) == 1
    assert (
        validate_and_load(warehouse, ITEMS, items(("a", "arm"), ("c", "cog")), ["code"])
        == 2
    )
    assert collect_sorted_tuples(stocked.read(), "id", "name") == [
        (1, "arm"),
        (2, "bolt"),
        (3, "cog"),
    ]


def test_self_referencing_foreign_key_resolves_within_same_load(spark, warehouse):
    tree_def = TableDef("dim", "tree", (ID, Field("parent", BIGINT, parent="dim.tree")))
    assert (
        validate_and_load(
            warehouse,
            tree_def,
            spark.createDataFrame([(1, None), (2, 1)], tree_def.schema),
        )
        == 2
    )


def test_rejected_rows_are_quarantined_once_per_target(warehouse, items):
    rejected_df = items(("toolong", None)).withColumn(
        REASON_COLUMN, F.lit("code_length")
    )
    assert [
        quarantine_rejects(warehouse, target, rejected_df)
        for target in (ITEMS, ITEMS, SALES)
    ] == [1, 0, 1]
    quarantined_rows = collect_sorted_tuples(
        warehouse.table(get_rejects_table(ITEMS)).read(), "reason", "record"
    )
    assert quarantined_rows == [("code_length", '{"code":"toolong","name":null}')]


def test_truncate_cascades_only_when_requested(warehouse, stocked, sales):
    warehouse.table(SALES).append(sales((1, 20260101, 1)))
    with pytest.raises(ValueError, match="fact.sales"):
        warehouse.truncate(ITEMS)
    assert stocked.read().count() == 2
    warehouse.truncate(ITEMS, cascade=True)
    assert stocked.read().isEmpty() and warehouse.table(SALES).read().isEmpty()


def test_drop_cascades_to_views_but_not_referencing_tables(warehouse, stocked, sales):
    warehouse.table(SALES).append(sales((1, 20260101, 1)))
    warehouse.create_view(
        "analytics.names", f"SELECT name FROM {stocked.name}", [ITEMS.label]
    )
    warehouse.create_view(
        "analytics.again",
        f"SELECT * FROM {warehouse.name('analytics.names')}",
        ["analytics.names"],
    )
    with pytest.raises(ValueError, match="analytics.again"):
        warehouse.drop(ITEMS)
    for _ in range(2):
        warehouse.drop(ITEMS, cascade=True)
    assert not any(
        map(warehouse.exists, [ITEMS.label, "analytics.names", "analytics.again"])
    )
    assert not _reopen_warehouse(warehouse).exists(ITEMS.label)
    assert warehouse.table(SALES).read().count() == 1
    assert warehouse.table(ITEMS).read().isEmpty()


def test_sql_parameters_prevent_injection(spark, items):
    tables = {"items": items(("a", "axle"), ("q", "x' OR '1'='1"))}
    result_df = run_sql(
        spark,
        "SELECT code FROM IDENTIFIER(:items) WHERE name = :name",
        {"name": "x' OR '1'='1"},
        tables,
    )
    assert collect_sorted_tuples(result_df) == [("q",)]


def test_reopened_warehouse_resolves_table_definition_by_name(spark, warehouse):
    nested_def = TableDef.like(
        "staging.nested",
        spark.sql("SELECT array(named_struct('a b', 1.5)) AS `c.d`").schema,
    )
    for table_def in (ITEMS, SALES, nested_def):
        warehouse.table(table_def)
        assert _reopen_warehouse(warehouse).definition(table_def.label) == table_def
    warehouse.drop(nested_def)
    assert _reopen_warehouse(warehouse).definitions() == [ITEMS, SALES]
    with pytest.raises(ValueError, match="no table staging.nested"):
        warehouse.definition(nested_def.label)


def test_surrogate_key_range_stays_small_with_many_partitions(spark, warehouse):
    table = warehouse.table(SALES)
    table.append(spark.range(128, numPartitions=64).selectExpr("20260101 AS date_key"))
    assert (
        len(set(collect_sorted_tuples(table.read(), "id"))) == 128
        and table.first_unused_key() < 2**21
    )


def test_recorded_run_tracks_running_success_and_failed_statuses(warehouse):
    def collect_entries():
        entries_df = ledger.entries(warehouse)
        return collect_sorted_tuples(
            entries_df,
            "job_name",
            "status",
            "records_extracted",
            "records_loaded",
            "error_message",
        )

    with ledger.recorded_run(warehouse, "good", "api", "/path") as run:
        assert collect_entries() == [("good", "running", 0, 0, None)]
        run.extracted, run.loaded = 2**33, 4
    with pytest.raises(OSError), ledger.recorded_run(warehouse, "bad") as run:
        run.extracted = 9
        raise OSError("no route")
    ledger.finish_run(warehouse, 99, ledger.SUCCESS)
    assert collect_entries() == [
        ("bad", "failed", 0, 0, "OSError: no route"),
        ("good", "success", 2**33, 4, None),
    ]


def test_concurrent_jobs_keep_separate_ledger_entries(warehouse):
    barrier = Barrier(3, timeout=120)
    files_while_running = set()

    def run_job(job_index):
        job_warehouse = Warehouse(
            warehouse.spark, warehouse.root, f"{warehouse.prefix}job{job_index}_"
        )
        barrier.wait()
        with ledger.recorded_run(job_warehouse, f"job {job_index}") as run:
            run.loaded = job_index
            barrier.wait()
            files_while_running.update(ledger.entries(job_warehouse).inputFiles())
            barrier.wait()
        return run.job_id, "success", job_index

    expected = run_concurrently(warehouse.spark, run_job, range(3))
    LEDGER.publish(warehouse)
    assert collect_sorted_tuples(
        warehouse.read(ETL_JOBS.label), "id", "status", "records_loaded"
    ) == sorted(expected)
    assert files_while_running < set(ledger.entries(warehouse).inputFiles())


def test_latest_finish_call_determines_run_outcome(spark):
    start = at("2026-01-01")
    run_rows = [
        {"id": 1, "started_at": start},
        {"id": 2},
        {"id": 3, "started_at": at("1970-01-01")},
    ]
    runs_df = create_table_df(spark, ETL_JOBS, run_rows)
    end = at("2026-01-01T00:00:01.005")
    calls_df = spark.createDataFrame(
        [
            (1, 1, "failed", 5, 5, "x", end),
            (2, 1, "success", 7, None, None, end),
            (3, 1, "failed", 5, 5, "x", start),
        ]
        + [
            (4, 2, "failed", 5, 5, "x", end),
            (5, 3, "success", 1, 1, None, end),
            (6, None, "failed", 0, 0, "x", end),
        ],
        "call_id long, job_id long, status string, records_extracted int, records_loaded int, error_message string, "
        "called_at timestamp",
    )
    finished_runs_df = LEDGER.over(runs_df, calls_df)
    assert collect_sorted_tuples(
        finished_runs_df,
        "id",
        "status",
        "records_extracted",
        "records_loaded",
        "duration_seconds",
    ) == [
        (1, "success", 7, 0, Decimal("1.01")),
        (2, "failed", 0, 0, None),
        (3, "success", 1, 1, None),
    ]
