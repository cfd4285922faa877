"""Top-N selection, row numbering and ranking that avoid sorting a whole table or key group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.columns import column
from feedhouse.operators.joins import lookup_join
from feedhouse.session import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def unique_row_id() -> Column:
    """Generate a unique, non-negative ID for each row without an extra pass to count rows.

    IDs are interleaved across partitions, so the ID range grows only with the size of the largest partition. By
    contrast, the range of ``monotonically_increasing_id`` grows by 2**33 with each partition.
    """
    stride = 1 << 20
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partition_id = F.spark_partition_id()
    return (
        F.floor(partition_id / stride) * (_POSITION_MASK + 1) + position
    ) * stride + partition_id % stride


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in the given order.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles one row per key
    and hot keys do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return (
        df.withColumn("__place", row_number)
        .filter(F.col("__place") == 1)
        .drop("__place")
    )


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based row number prepended as ``place``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        "__range", F.spark_partition_id()
    )


def _partition_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    """Return the sum of ``weight`` over preceding partitions. Collects at most one total per shuffle partition."""
    totals = dict(partitioned_df.groupBy("__range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[__range]")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers, sorting one range partition per task. The ordering must have no ties."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = checkpoint(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, position)
    )
    row_number = F.col(output_col) + _partition_offset(partitioned_df, F.lit(1)) + start
    return partitioned_df.withColumn(output_col, row_number).drop("__range")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``weight_col`` over all preceding rows. The ordering must have no ties."""
    window = (
        Window.partitionBy("__range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = checkpoint(
        _range_partition(df, order_by).withColumn(
            output_col, F.sum(weight_col).over(window) - F.col(weight_col)
        )
    )
    return partitioned_df.withColumn(
        output_col,
        F.col(output_col) + _partition_offset(partitioned_df, F.col(weight_col)),
    ).drop("__range")


def rank_rows(
    df: DataFrame, value_col: str, order_by: Column, output_col: str
) -> DataFrame:
    """Rank rows by ``value_col`` sorted by ``order_by``. As with SQL ``RANK``, ties share a rank and leave gaps.

    Only distinct values are sorted, so frequent values do not skew the sort.
    """
    counts_df = df.groupBy(column(value_col)).agg(F.count("*").alias("__ties"))
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(column(value_col)).alias("__value")
    ranks_df = with_exclusive_prefix_sum(
        counts_df, [order_by], "__ties", output_col
    ).select(join_key, (F.col(output_col) + 1).alias(output_col))
    return lookup_join(df.select("*", join_key), ranks_df, ["__value"]).drop("__value")
