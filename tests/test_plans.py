"""Tests for result ordering and physical plans, which row comparisons do not cover."""

import re

import pytest

from feedhouse.queries import (
    books,
    cleaning,
    ledger,
    loading,
    market,
    records,
    scans,
    statistics,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (
            market.coin_daily_summary,
            lambda row: (
                -row.full_date.toordinal(),
                row.market_cap_rank is None,
                row.market_cap_rank,
            ),
        ),
        (market.top_coins_by_market_cap, lambda row: row.market_cap_rank),
        (market.coin_daily_performance, lambda row: (-row.year, -row.month, -row.day)),
        (market.trending_coins, lambda row: row.place),
        (market.symbol_length_counts, lambda row: row.symbol_length),
        (books.books_by_subject, lambda row: -row.total_books),
        (books.books_by_decade, lambda row: row.decade),
    ],
)
def test_results_are_sorted(spark, data_dir, as_if_large, job, key):
    sort_keys = [key(row) for row in job(spark, data_dir).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "job",
    [
        market.coin_daily_summary,
        market.coin_weekly_performance,
        market.global_market_metrics,
        market.ordered_coin_listing,
        market.trending_with_daily_prices,
        statistics.approx_snapshot_quartiles,
        books.author_catalogue,
        cleaning.drop_duplicate_rows,
        ledger.latest_jobs,
        records.descend_record_path,
        scans.rest_cursor,
    ],
)
def test_large_tables_stay_distributed_and_in_the_jvm(
    spark, data_dir, as_if_large, job
):
    plan = get_physical_plan(job(spark, data_dir))
    assert not re.findall(
        "SinglePartition|Broadcast|Cartesian|Python|Pandas|Arrow", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir, configure, at_any_size):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    assert "LessThanOrEqual(market_cap_rank,10)" in get_physical_plan(
        market.top_coins_by_market_cap(spark, data_dir)
    )
    assert "GreaterThanOrEqual(total_volume,1000000)" in get_physical_plan(
        loading.sql_scan(spark, data_dir)
    )
    assert "EqualTo(endpoint,/global)" in get_physical_plan(
        market.global_market_metrics(spark, data_dir)
    )
    columns = "id:bigint,coin_id:string,name:string,total_volume:bigint,last_updated:timestamp"
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        market.top_by_volume(spark, data_dir)
    )
