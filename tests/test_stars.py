"""Tests for batch and streaming loads of dimensions, facts and views, using handwritten rows."""

import math
from datetime import date
from decimal import Decimal

import pytest
from feedhouse.plans.entity_star import load_entities
from feedhouse.streaming import coins, loads, pages, runner
from feedhouse.warehouse import tables
from tests.support import at, collect_sorted_tuples

NEW_YEAR = at("2026-01-01")


def make_coin_list_row(row_id, coin_id, name="Name", day="2026-01-01", symbol="s"):
    return {
        "id": row_id,
        "coin_id": coin_id,
        "symbol": symbol,
        "name": name,
        "_extracted_at": day and at(day),
    }


def snapshot(
    row_id, coin_id="a", last_updated=NEW_YEAR, price=1, change_pct=0, **overrides
):
    measures = {
        "current_price": price and Decimal(price),
        "price_change_percentage_24h": Decimal(change_pct),
    }
    return {
        "id": row_id,
        "coin_id": coin_id,
        "last_updated": last_updated,
        **measures,
        **overrides,
    }


def _get_reject_reasons(warehouse, target):
    return [
        reason
        for (reason,) in collect_sorted_tuples(
            warehouse.table(tables.get_rejects_table(target)).read(), "reason"
        )
    ]


def test_change_feed_load_is_order_independent_and_idempotent(spark, warehouse):
    schema = (
        "record_no long, external_id string, name string, status string, "
        "activity array<struct<event_type string, occurred_at timestamp, metric struct<amount double, units int>>>, "
        "description string, category string, created_at string, updated_at long"
    )
    sale = ("sale", NEW_YEAR, (0.00005, 2))
    invalid_events = [
        None,
        ("sale", at("2021-12-31"), None),
        ("sale", NEW_YEAR, (1e11, 1)),
    ]
    old_record = (
        1,
        "e",
        "Old",
        "closed",
        [sale, sale, *invalid_events],
        None,
        None,
        None,
        None,
    )
    new_record = (
        2,
        "e",
        "New",
        None,
        [("view", NEW_YEAR, (math.nan, None))],
        None,
        None,
        None,
        None,
    )
    null_name_record = (3, "e", None, None, [sale], None, None, None, None)
    for changes, expected_count in (
        ([new_record, new_record, null_name_record], 1),
        ([old_record], 2),
        ([old_record, new_record], 0),
    ):
        assert (
            load_entities(warehouse, spark.createDataFrame(changes, schema))
            == expected_count
        )
        assert collect_sorted_tuples(
            warehouse.table(tables.DIM_ENTITIES).read(), "id", "name", "status"
        ) == [(1, "New", "active")]
    events = collect_sorted_tuples(
        warehouse.table(tables.FACT_EVENTS).read(),
        "event_type",
        "metric_value",
        "metric_count",
    )
    assert events == [("sale", Decimal("0.0001"), 2)] * 2 + [("view", None, 1)]
    assert _get_reject_reasons(warehouse, tables.DIM_ENTITIES) == ["name_not_null"]
    expected_reasons = [
        "date_key_foreign_key",
        "date_key_not_null, event_type_not_null",
        "metric_value_precision",
    ]
    assert _get_reject_reasons(warehouse, tables.FACT_EVENTS) == expected_reasons


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_delivers_each_row_once_across_micro_batches(
    spark, warehouse, tmp_path, files
):
    def start_query(stream_df):
        return runner.start(
            warehouse,
            "probe",
            stream_df,
            lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
            None,
        )

    batches = []
    spark.range(60, numPartitions=files).write.parquet(str(tmp_path / "table"))
    runner.backfill(spark.read.parquet(str(tmp_path / "table")), start_query)
    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == [
        (i,) for i in range(60)
    ]
