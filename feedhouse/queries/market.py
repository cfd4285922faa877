"""Reports on the coin market."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.ranking import number_rows, rank_rows
from feedhouse.plans import market, reports
from feedhouse.plans.coin_star import Star
from feedhouse.queries.common import (
    FACTS_SQL,
    LATEST_SNAPSHOTS_SQL,
    MEASURES_SQL,
    PRICE_MEASURES_SQL,
)
from feedhouse.session import scratch_folder
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse import views


def _build_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.staged(
        read_table(spark, data_dir, "coin_snapshots"),
        read_table(spark, data_dir, "dim_coins"),
    )


def coin_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all market facts with their coin and date attributes, ordered by date descending, then by rank."""
    return views.COIN_DAILY_SUMMARY.over(*_build_star(spark, data_dir).balanced())


COIN_DAILY_SUMMARY_SQL = f"""
    SELECT coin_id, symbol, name, full_date, dayname(full_date) AS day_of_week, {MEASURES_SQL} FROM ({FACTS_SQL})
"""


def top_coins_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with a top-ten market cap rank across all dates, ordered by rank."""
    return views.TOP_COINS_BY_MARKET_CAP.over(*_build_star(spark, data_dir).balanced())


TOP_COINS_BY_MARKET_CAP_SQL = f"""
    SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
           price_change_percentage_24h, full_date
    FROM ({FACTS_SQL}) WHERE market_cap_rank <= 10
"""


def latest_top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with a top-ten market cap rank for the latest date that has any."""
    latest_star = _build_star(spark, data_dir).latest_day(
        among=F.col("market_cap_rank") <= 10
    )
    return views.TOP_COINS_BY_MARKET_CAP.over(*latest_star.balanced())


LATEST_TOP_COINS_SQL = f"""
    {TOP_COINS_BY_MARKET_CAP_SQL} AND full_date = (
        SELECT max(full_date) FROM ({FACTS_SQL})
        WHERE market_cap_rank <= 10 AND coalesce(full_date <= CAST(_extracted_at AS DATE), true)
    )
"""


def coin_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's average price, high, low and volume per day, ordered by date descending."""
    return views.DAILY_PERFORMANCE.over(*_build_star(spark, data_dir))


COIN_DAILY_PERFORMANCE_SQL = f"""
    SELECT coin_id, symbol, name, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
           CAST(day(full_date) AS INTEGER) AS day, {PRICE_MEASURES_SQL}
    FROM ({FACTS_SQL}) GROUP BY ALL
"""


def coin_weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's average price, high, low and volume per calendar week."""
    return market.weekly_performance(_build_star(spark, data_dir))


COIN_WEEKLY_PERFORMANCE_SQL = f"""
    SELECT coin_id, symbol, name, CAST(date_trunc('week', full_date) AS DATE) AS week_start, {PRICE_MEASURES_SQL}
    FROM ({FACTS_SQL}) GROUP BY ALL
"""


def trending_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trending coins from all extractions by score. Ties share the same ``place``."""
    output_columns = (
        "coin_id",
        "name",
        "symbol",
        "market_cap_rank",
        "score",
        "price_btc",
        "_extracted_at",
    )
    trending_df = read_table(spark, data_dir, "trending_snapshots").select(
        "id", *output_columns
    )
    ranked_df = rank_rows(trending_df, "score", F.desc_nulls_first("score"), "place")
    return ranked_df.orderBy("place", "id").select("place", *output_columns)


TRENDING_COINS_SQL = """
    SELECT rank() OVER (ORDER BY score DESC NULLS FIRST) AS place,
           coin_id, name, symbol, market_cap_rank, score, price_btc, _extracted_at
    FROM trending_snapshots
"""


def global_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently extracted global market snapshot."""
    return views.GLOBAL_MARKET_SUMMARY.over(
        read_table(spark, data_dir, "global_snapshots")
    )


GLOBAL_MARKET_SUMMARY_SQL = """
    SELECT * EXCLUDE (id, _loaded_at) FROM global_snapshots ORDER BY _extracted_at DESC NULLS FIRST, id DESC LIMIT 1
"""


def global_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract market size and dominance from the currency maps in each landed global market response."""
    return market.global_metrics(read_table(spark, data_dir, "raw_pages"))


def latest_coin_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each coin."""
    return market.latest_snapshots(read_table(spark, data_dir, "coin_snapshots"))


LATEST_COIN_SNAPSHOT_SQL = f"""
    SELECT * EXCLUDE (id, image, fully_diluted_valuation, market_cap_change_24h, roi, _extracted_at, _loaded_at)
    FROM ({LATEST_SNAPSHOTS_SQL})
"""


def top_by_rank_with_ath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins by rank with market cap, price, 24-hour change and change from all-time high."""
    return market.top_by_rank(latest_coin_snapshot(spark, data_dir))


TOP_BY_RANK_WITH_ATH_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY market_cap_rank NULLS LAST, coin_id) AS INTEGER) AS place,
           coin_id, upper(symbol) AS symbol, name, market_cap_rank, market_cap / 1e9 AS market_cap_billions,
           current_price, price_change_percentage_24h,
           CASE WHEN price_change_percentage_24h >= 0 THEN 'up' ELSE 'down' END AS direction, ath, ath_change_percentage
    FROM ({LATEST_SNAPSHOTS_SQL}) QUALIFY place <= 10
"""


def top_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten coins with the highest trading volume."""
    return market.top_by_volume(latest_coin_snapshot(spark, data_dir))


TOP_BY_VOLUME_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_volume DESC NULLS LAST, coin_id) AS INTEGER) AS place,
           coin_id, name, total_volume / 1e9 AS volume_billions
    FROM ({LATEST_SNAPSHOTS_SQL}) QUALIFY place <= 10
"""


def symbol_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coin list rows by ticker symbol length."""
    return market.symbol_lengths(read_table(spark, data_dir, "coin_list"))


SYMBOL_LENGTH_COUNTS_SQL = """
    SELECT CAST(length(symbol) AS INTEGER) AS symbol_length, count(*) AS listings FROM coin_list GROUP BY ALL
"""


def ordered_coin_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the full coin list, numbered by ``coin_id``, with the trending coins, numbered by market cap rank."""

    def build_listing(
        listing_name: str, table_name: str, sort_column: str, *extra_columns: str
    ) -> DataFrame:
        df = read_table(spark, data_dir, table_name).select(
            "id", "coin_id", "symbol", "name", *extra_columns
        )
        numbered_df = number_rows(df, [F.asc_nulls_last(sort_column), "id"], "place")
        return numbered_df.select(
            F.lit(listing_name).alias("listing"), "place", *df.columns
        )

    trending_df = build_listing(
        "trending", "trending_snapshots", "market_cap_rank", "market_cap_rank", "score"
    )
    return build_listing("catalogue", "coin_list", "coin_id").unionByName(
        trending_df, allowMissingColumns=True
    )


ORDERED_COIN_LISTING_SQL = """
    SELECT 'catalogue' AS listing, row_number() OVER (ORDER BY coin_id, id) AS place, id, coin_id, symbol, name,
           NULL AS market_cap_rank, NULL AS score
    FROM coin_list
    UNION ALL
    SELECT 'trending', row_number() OVER (ORDER BY market_cap_rank NULLS LAST, id), id, coin_id, symbol, name,
           market_cap_rank, score
    FROM trending_snapshots
"""


def trending_with_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's trending coins to their price aggregates for that day."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("trending_snapshots", "coin_snapshots")
    )
    return market.trending_with_prices(*input_dfs)


TRENDING_WITH_DAILY_PRICES_SQL = f"""
    WITH trending AS (
        SELECT coin_id, CAST(_extracted_at AS DATE) AS full_date, count(DISTINCT _extracted_at) AS appearances,
               max(score) AS max_score
        FROM trending_snapshots WHERE _extracted_at IS NOT NULL GROUP BY ALL
    ), prices AS (
        SELECT coin_id, CAST(last_updated AS DATE) AS full_date, {PRICE_MEASURES_SQL} FROM coin_snapshots GROUP BY ALL
    )
    SELECT trending.*, coalesce(data_points, 0) AS data_points, avg_price, max_high, min_low
    FROM trending LEFT JOIN prices USING (coin_id, full_date)
"""


def market_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market analysis tables and return the summary metrics."""
    return reports.market_report(
        partial(read_table, spark, data_dir), scratch_folder(spark, "market-report")
    )


MARKET_ANALYSIS_REPORT_SQL = f"""
    SELECT (SELECT count(*) FROM coin_snapshots) AS snapshot_rows, (SELECT count(*) FROM coin_list) AS list_rows,
           (SELECT count(*) FROM global_snapshots) AS global_rows,
           (SELECT count(*) FROM trending_snapshots) AS trending_rows,
           (SELECT count(DISTINCT coin_id) FROM coin_snapshots) AS market_coins,
           (SELECT count(DISTINCT coin_id) FROM coin_list) AS listed_coins,
           (SELECT count(DISTINCT job_name) FROM etl_jobs) AS job_names,
           (SELECT coin_id FROM ({TOP_BY_RANK_WITH_ATH_SQL}) WHERE place = 1) AS leading_coin_id
"""
