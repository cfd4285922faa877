"""Tests for the market and library reports using handwritten input rows."""

from datetime import date
from decimal import Decimal

from feedhouse.operators.sketches import approx_quantiles
from feedhouse.plans import library, market, reports
from feedhouse.warehouse.tables import BOOKS, COIN_SNAPSHOTS
from tests.support import PAGE_SCHEMA, at, page, create_table_df, collect_sorted_tuples


def test_rankings_treat_undated_snapshots_as_latest_and_sort_nulls_last(spark):
    snapshots = [
        {
            "id": 1,
            "coin_id": "a",
            "symbol": "ß",
            "market_cap_rank": 0,
            "price_change_percentage_24h": Decimal(0),
        },
        {
            "id": 2,
            "coin_id": "a",
            "market_cap_rank": 9,
            "last_updated": at("2026-01-01"),
        },
        {"id": 3, "coin_id": "B", "symbol": "b"},
    ]
    ranked_df = market.top_by_rank(
        market.latest_snapshots(create_table_df(spark, COIN_SNAPSHOTS, snapshots))
    )
    assert collect_sorted_tuples(ranked_df, "place", "symbol", "direction") == [
        (1, "SS", "up"),
        (2, "B", "down"),
    ]


def test_missing_currency_is_zero_but_missing_map_or_wrong_type_is_null(spark):
    payloads = [
        {
            "data": {
                "total_market_cap": {"btc": 2.5},
                "market_cap_percentage": {},
                "markets": 3.0,
            }
        },
        {
            "total_market_cap": {"usd": "5", "btc": None},
            "market_cap_percentage": [1],
            "markets": 3.5,
        },
        {"data": None},
        [],
    ]
    pages = [
        page(page_id, "/global", payload, None)
        for page_id, payload in enumerate(payloads)
    ]
    metrics_df = market.global_metrics(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert collect_sorted_tuples(
        metrics_df,
        "page_id",
        "market_cap_usd",
        "market_cap_btc",
        "btc_dominance",
        "markets",
    ) == [
        (0, 0.0, 2.5, None, 3),
        (1, None, None, None, None),
    ]


def test_approx_quantiles_skips_all_null_groups(spark):
    df = spark.createDataFrame(
        [(1, 0, None), (1, None, None), (2, None, None)], "day int, price int, cap int"
    )
    assert collect_sorted_tuples(approx_quantiles(df, "day", ["price", "cap"])) == [
        (1, "price", pct, 1, 0) for pct in (25, 50, 75)
    ]


def test_catalogue_uses_latest_authors_and_all_subjects_per_work(spark):
    authors_json = '["no object", {"key": "x"}, {"key": "x"}]'
    books = [
        {
            "id": 1,
            "olid": "w",
            "subject": "art",
            "authors": authors_json,
            "_extracted_at": at("2026-01-01"),
        },
        {
            "id": 2,
            "olid": "w",
            "subject": "law",
            "authors": '[{"key": "former"}]',
            "first_publish_year": 1800,
        },
        {"id": 3, "olid": "v", "authors": '[{"key": "x"}]', "first_publish_year": 1950},
    ]
    assert collect_sorted_tuples(
        library.author_catalogue(create_table_df(spark, BOOKS, books))
    ) == [("x", 2, 1, 2, 1950, 1950)]


def test_library_report_writes_tables_and_returns_summary(spark, tmp_path):
    books = [
        {
            "id": 1,
            "subject": "",
            "authors": "[{}]",
            "first_publish_year": 7,
            "has_fulltext": True,
        },
        {"id": 2, "first_publish_year": -5},
    ]
    summary_df = reports.library_report(
        {"books": create_table_df(spark, BOOKS, books)}.get, str(tmp_path)
    )
    assert collect_sorted_tuples(summary_df) == [
        (2, 1, 1, 1, 100.0, 0, None, 7, 7, 7.0)
    ]
    assert len(list(tmp_path.iterdir())) == 7
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "by_decade"))) == [
        (0, 1)
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "top_authors"))) == [
        (1, "Unknown", 1)
    ]
