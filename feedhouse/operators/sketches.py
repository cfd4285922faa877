"""Approximate aggregates with known error, using fixed-size mergeable sketches: one scan and minimal shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import column

# A quantile's rank error is at most the number of values divided by this.
RANK_ACCURACY = 10_000
# A sketch keeps 2^14 hashes: exact up to that many distinct values, with 0.8% standard error beyond.
SKETCH_SIZE_LOG2 = 14
OVERALL_PERIOD = "all"


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Return the exact count ``n`` and an observed value as ``estimate`` per group, non-empty column and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("n"),
            F.percentile_approx(
                column(name).cast("double"), probabilities, RANK_ACCURACY
            ).alias("estimate"),
        )
        for name in columns
    ]
    summary_df = (
        df.groupBy(group_col)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group_col, F.inline("summaries"))
    )
    estimates = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    )
    percentiles_df = summary_df.select(group_col, "column_name", "n", estimates)
    return percentiles_df.select(group_col, "column_name", "pct", "n", "estimate")


def approx_distinct(
    df: DataFrame, value_col: str, period: Column, count_name: str = "distinct_values"
) -> DataFrame:
    """Return exact ``total_rows`` and a column's approximate distinct count per ``period`` string and for 'all'.

    The overall estimate merges the per-period sketches; rows with a null period count only towards 'all'. A merged
    theta sketch depends only on the set of values, not on their order, duplicates or partitioning.
    """
    # Hash the values first, because the sketch would skip empty strings.
    hashed_value = F.when(column(value_col).isNotNull(), F.xxhash64(column(value_col)))
    sketches_df = df.groupBy(period.alias("period")).agg(
        F.count("*").alias("total_rows"),
        F.theta_sketch_agg(hashed_value, SKETCH_SIZE_LOG2).alias("sketch"),
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).cast("bigint").alias("total_rows")
    )
    periods = F.explode(F.array_compact(F.array("period", F.lit(OVERALL_PERIOD))))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2))
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(F.sum("total_rows").alias("total_rows"), estimate.alias(count_name))
    )
