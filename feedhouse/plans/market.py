"""Analysis of the coin market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.functions.columns import let
from feedhouse.functions.dates import from_epoch_seconds, utc_day
from feedhouse.functions.parsing import is_whole_number, parse_number
from feedhouse.operators import learning
from feedhouse.operators.profiling import value_counts
from feedhouse.operators.ranking import first_per_key, top_n
from feedhouse.plans.coin_star import Star
from feedhouse.plans.feeds import GLOBAL_MARKET, LOAD_TIMESTAMP_COLUMNS
from feedhouse.plans.runs import filter_feed_pages
from feedhouse.session import checkpoint
from feedhouse.warehouse.tables import BIGINT
from feedhouse.warehouse.views import PRICE_MEASURES

BILLION = 1e9
DAILY_CHANGE_COLUMN = "price_change_percentage_24h"
SIZE_MEASURES = ("current_price", "market_cap", "total_volume")
DESCRIBED_MEASURES = (*SIZE_MEASURES, "circulating_supply")
CORRELATED_MEASURES = (*SIZE_MEASURES, DAILY_CHANGE_COLUMN, "circulating_supply")

_EXCLUDED_COLUMNS = (
    "id",
    "image",
    "fully_diluted_valuation",
    "market_cap_change_24h",
    "roi",
    *LOAD_TIMESTAMP_COLUMNS,
)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each coin. As in the views, a null ``last_updated`` sorts as the latest."""
    latest_first = [F.desc_nulls_first("last_updated"), F.desc("id")]
    return first_per_key(snapshots, ["coin_id"], latest_first).drop(*_EXCLUDED_COLUMNS)


def top_by_rank(latest: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-ranked coins with their market cap, price, daily change and change from all-time high."""
    return top_n(
        latest, [F.asc_nulls_last("market_cap_rank"), "coin_id"], limit
    ).select(
        "place",
        "coin_id",
        F.upper("symbol").alias("symbol"),
        "name",
        "market_cap_rank",
        (F.col("market_cap") / BILLION).alias("market_cap_billions"),
        "current_price",
        DAILY_CHANGE_COLUMN,
        F.when(F.col(DAILY_CHANGE_COLUMN) >= 0, "up")
        .otherwise("down")
        .alias("direction"),
        "ath",
        "ath_change_percentage",
    )


def top_by_volume(latest: DataFrame, limit: int = 10) -> DataFrame:
    """Return the coins with the highest trading volume."""
    ranked = top_n(latest, [F.desc_nulls_last("total_volume"), "coin_id"], limit)
    return ranked.select(
        "place",
        "coin_id",
        "name",
        (F.col("total_volume") / BILLION).alias("volume_billions"),
    )


def symbol_lengths(coin_list: DataFrame) -> DataFrame:
    """Count coin list rows by symbol length in code points, shortest first."""
    lengths = coin_list.select(F.length("symbol").alias("symbol_length"))
    return value_counts(lengths, "symbol_length", "listings").orderBy("symbol_length")


def weekly_performance(star: Star) -> DataFrame:
    """Aggregate mean price, high, low and volume per coin and week (starting Monday). Facts are weighted equally."""
    weeks = star.calendar.select(
        "date_key", F.date_sub("full_date", F.weekday("full_date")).alias("week_start")
    )
    weekly = (
        star.facts.join(weeks, "date_key")
        .groupBy("coin_key", "week_start")
        .agg(*map(F.expr, PRICE_MEASURES))
    )
    coins = star.coins.select(
        F.col("id").alias("coin_key"), "coin_id", "symbol", "name"
    )
    return coins.join(weekly, "coin_key").drop("coin_key")


def trending_with_prices(trending: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join trending coins to same-day prices. Both sides are pre-aggregated to one row per coin and UTC day."""
    appearances = (
        trending.filter(F.col("_extracted_at").isNotNull())
        .groupBy("coin_id", utc_day("_extracted_at").alias("full_date"))
        .agg(
            F.count_distinct("_extracted_at").alias("appearances"),
            F.max("score").alias("max_score"),
        )
    )
    prices = snapshots.groupBy(
        "coin_id", utc_day("last_updated").alias("full_date")
    ).agg(*map(F.expr, PRICE_MEASURES))
    return appearances.join(prices, ["coin_id", "full_date"], "left").select(
        *appearances.columns,
        F.coalesce("data_points", F.lit(0)).alias("data_points"),
        "avg_price",
        "max_high",
        "min_low",
    )


def _extract_number(record: Column, key: str) -> Column:
    return json_values.number_text(json_values.member(record, key))


def _extract_currency_amount(record: Column, key: str, currency: str) -> Column:
    """Look up an amount in a currency map. Returns 0 if only the currency is missing, null if the whole map is."""
    return let(
        json_values.members(json_values.member(record, key)),
        lambda amounts: F.when(
            F.map_contains_key(amounts, currency),
            json_values.number_text(amounts[currency]).cast("double"),
        ).when(F.size(amounts) > 0, 0.0),
    )


def global_metrics(pages: DataFrame) -> DataFrame:
    """Extract unrounded market size and dominance metrics from each raw global market page that has a record."""

    def extract_record(page: Column) -> Column:
        record = F.coalesce(json_values.member(page, GLOBAL_MARKET.results_key), page)
        return F.filter(F.array(record), json_values.is_object)

    def extract_integer(key: str) -> Column:
        number = let(
            _extract_number(record, key),
            lambda text: F.when(is_whole_number(text), parse_number(text, BIGINT)),
        )
        return number.alias(key)

    record = F.col("record")
    records = F.explode(
        let(json_values.parse(F.col("raw_payload")), extract_record)
    ).alias("record")
    return (
        filter_feed_pages(pages, GLOBAL_MARKET)
        .select(F.col("id").alias("page_id"), records)
        .select(
            "page_id",
            extract_integer("active_cryptocurrencies"),
            extract_integer("markets"),
            _extract_currency_amount(record, "total_market_cap", "usd").alias(
                "market_cap_usd"
            ),
            _extract_currency_amount(record, "total_market_cap", "btc").alias(
                "market_cap_btc"
            ),
            _extract_currency_amount(record, "market_cap_percentage", "btc").alias(
                "btc_dominance"
            ),
            _extract_currency_amount(record, "market_cap_percentage", "eth").alias(
                "eth_dominance"
            ),
            _extract_number(record, "market_cap_change_percentage_24h_usd")
            .cast("double")
            .alias("change_24h"),
            from_epoch_seconds(
                _extract_number(record, "updated_at").cast("double")
            ).alias("updated_at"),
        )
    )


def fit_volume_regression(snapshots: DataFrame) -> learning.LinearFit:
    """Regress ln(volume) on ln(market cap) and ln(1 + |daily change|), using snapshots where all three are defined."""
    is_valid = (
        (F.col("total_volume") > 0)
        & (F.col("market_cap") > 0)
        & F.col(DAILY_CHANGE_COLUMN).isNotNull()
    )
    training_data = snapshots.filter(is_valid).select(
        F.log("total_volume").alias("volume"),
        F.log("market_cap").alias("cap"),
        F.log1p(F.abs(DAILY_CHANGE_COLUMN)).alias("move"),
    )
    return learning.fit_linear(training_data, "volume", ["cap", "move"])


def segment_coins(latest: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster coins by log10 market cap and volume, with segments ordered from smallest to largest."""
    features = latest.filter(
        (F.col("market_cap") > 0) & (F.col("total_volume") > 0)
    ).select(
        "coin_id",
        F.log10("market_cap").alias("log_cap"),
        F.log10("total_volume").alias("log_volume"),
    )
    centroid = F.col("centre")
    return learning.segment(
        checkpoint(features), ["log_cap", "log_volume"], num_segments
    ).select(
        *features.columns,
        "segment",
        centroid[0].alias("centre_cap"),
        centroid[1].alias("centre_volume"),
    )
