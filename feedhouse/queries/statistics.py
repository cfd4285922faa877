"""Descriptive statistics, approximate aggregates and models for coin market data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.dates import utc_day
from feedhouse.operators import profiling, sketches
from feedhouse.plans import library, market
from feedhouse.queries.common import LATEST_SNAPSHOTS_SQL
from feedhouse.queries.market import latest_coin_snapshot
from feedhouse.session import checkpoint, create_literal_df
from feedhouse.sources.datasets import read_table


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the main coin and book measures."""
    coins_df = checkpoint(
        latest_coin_snapshot(spark, data_dir).select(*market.DESCRIBED_MEASURES)
    )
    return profiling.describe(
        coins_df,
        read_table(spark, data_dir, "books").select(*library.DESCRIBED_MEASURES),
    )


DESCRIBE_NUMERIC_SQL = f"""
    WITH cells AS (
        SELECT unnest(['current_price', 'market_cap', 'total_volume', 'circulating_supply']) AS column_name,
               unnest([current_price::DOUBLE, market_cap, total_volume, circulating_supply]) AS value
        FROM ({LATEST_SNAPSHOTS_SQL})
        UNION ALL
        SELECT unnest(['edition_count', 'first_publish_year']), unnest([edition_count, first_publish_year]) FROM books
    )
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS maximum
    FROM cells GROUP BY ALL
"""


def coin_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of coin price, market cap and volume, each with 30 equal-width bins."""
    coins_df = checkpoint(
        latest_coin_snapshot(spark, data_dir).select(*market.SIZE_MEASURES)
    )
    return profiling.histograms(coins_df, market.SIZE_MEASURES, count_name="coins")


COIN_HISTOGRAMS_SQL = f"""
    WITH cells AS (
        SELECT unnest(['current_price', 'market_cap', 'total_volume']) AS column_name,
               unnest([current_price::DECIMAL(30, 8), market_cap, total_volume]) AS value
        FROM ({LATEST_SNAPSHOTS_SQL})
    ), bins AS (
        SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
               max(value) + margin - low AS span, unnest(range(1, 31)) AS bin
        FROM cells WHERE value IS NOT NULL GROUP BY column_name
    )
    SELECT column_name, CAST(bin AS INTEGER) AS bin, low + span::DOUBLE * (bin - 1) / 30 AS lower_edge,
           low + span::DOUBLE * bin / 30 AS upper_edge,
           count(*) FILTER (
               (value - low) * 30 >= span * (bin - 1) AND ((value - low) * 30 < span * bin OR bin = 30)
           ) AS coins
    FROM bins JOIN cells USING (column_name) GROUP BY ALL
"""


def change_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily coin price changes: quartiles, whiskers and outlier counts."""
    return profiling.box_plot_summary(
        latest_coin_snapshot(spark, data_dir), market.DAILY_CHANGE_COLUMN
    )


CHANGE_BOX_SUMMARY_SQL = f"""
    WITH changes AS (
        SELECT CAST(price_change_percentage_24h * 10000 AS DOUBLE) AS value,
               quantile_cont(value, [0.25, 0.5, 0.75]) OVER () AS q
        FROM ({LATEST_SNAPSHOTS_SQL})
    ), fenced AS (
        SELECT *, value < q[1] - 1.5 * (q[3] - q[1]) AS low, value > q[3] + 1.5 * (q[3] - q[1]) AS high FROM changes
    )
    SELECT count(value) AS n, max(q[1]) / 10000 AS q1, max(q[2]) / 10000 AS median, max(q[3]) / 10000 AS q3,
           least(min(value) FILTER (NOT low), max(q[1])) / 10000 AS lower_whisker,
           greatest(max(value) FILTER (NOT high), max(q[3])) / 10000 AS upper_whisker,
           count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
    FROM fenced
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, market cap, volume, daily change and supply across coins."""
    return profiling.correlations(
        latest_coin_snapshot(spark, data_dir), market.CORRELATED_MEASURES
    )


CORRELATION_MATRIX_SQL = f"""
    WITH cells AS (
        SELECT coin_id,
               unnest(['current_price', 'market_cap', 'total_volume', 'price_change_percentage_24h',
                       'circulating_supply']) AS column_name,
               unnest([current_price::DOUBLE, market_cap, total_volume, price_change_percentage_24h,
                       circulating_supply]) AS value
        FROM ({LATEST_SNAPSHOTS_SQL})
    )
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pairs,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b USING (coin_id) GROUP BY ALL
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin catalogue's row count and exact distinct coin count."""
    counts_df = profiling.distinct_count(
        read_table(spark, data_dir, "coin_list"), "coin_id"
    )
    return counts_df.withColumnRenamed("distinct_values", "coins")


DISTINCT_COUNTS_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT coin_id) AS coins FROM coin_list"
)


def approx_snapshot_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quartiles of price, market cap and volume over the full snapshot history."""
    snapshots_df = read_table(spark, data_dir, "coin_snapshots").filter(
        F.col("last_updated").isNotNull()
    )
    with_date_df = snapshots_df.withColumn("full_date", utc_day("last_updated"))
    return sketches.approx_quantiles(with_date_df, "full_date", market.SIZE_MEASURES)


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct coin counts for each market table, per extraction day and overall."""

    def estimate_distinct_coins(table: str) -> DataFrame:
        extraction_date = utc_day("_extracted_at").cast("string")
        estimates_df = sketches.approx_distinct(
            read_table(spark, data_dir, table), "coin_id", extraction_date, "coins"
        )
        return estimates_df.select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        map(
            estimate_distinct_coins,
            ("coin_snapshots", "coin_list", "trending_snapshots"),
        ),
    )


def volume_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of trading volume on market cap and the magnitude of the daily price change."""
    fit = market.fit_volume_regression(read_table(spark, data_dir, "coin_snapshots"))
    return create_literal_df(
        spark,
        [(fit.n, fit.intercept, *fit.weights, fit.rmse, fit.r_squared)],
        "n bigint, intercept double, cap_weight double, move_weight double, rmse double, r_squared double",
    )


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into five segments by size and trading volume."""
    return market.segment_coins(latest_coin_snapshot(spark, data_dir))
