"""Descriptive statistics for data profiling and exploratory charts.

Quartiles are exact but avoid aggregating a whole column in one task, as Spark's ``percentile`` would. Values
are grouped and counted first, then the distinct values are ranked using range partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, TimestampType

from feedhouse.functions.columns import column, is_missing
from feedhouse.operators.cleaning import default_fill_value
from feedhouse.operators.ranking import with_exclusive_prefix_sum
from feedhouse.session import create_literal_df

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.50"), "q3": Decimal("0.75")}
WHISKER_IQR_MULTIPLIER = Decimal("1.5")
HISTOGRAM_BINS = 30


def _named_struct(**fields: Column | str | int) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _aggregate_single_pass(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one scan, and return one row per struct."""
    return rows.agg(F.array(*agg_structs).alias("lines")).select(F.inline("lines"))


def _as_nullable_double(name: str) -> Column:
    return F.nanvl(column(name).cast("double"), F.lit(None))


def _unpivot_numeric_columns(rows: DataFrame) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, converting NaN to null."""
    return rows.select(
        F.inline(
            F.array(
                *(
                    _named_struct(column_name=name, value=_as_nullable_double(name))
                    for name in rows.columns
                )
            )
        )
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, computed in one job."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and non-null count, along with the total row count."""
    if not rows.columns:
        schema = "column_name string, ordinal int, data_type string, total_rows bigint, non_null bigint"
        return create_literal_df(rows.sparkSession, [], schema)
    agg_structs = [
        _named_struct(
            column_name=field.name,
            ordinal=ordinal,
            data_type=field.dataType.simpleString(),
            total_rows=F.count("*"),
            non_null=F.count(column(field.name)),
        )
        for ordinal, field in enumerate(rows.schema, start=1)
    ]
    return _aggregate_single_pass(rows, agg_structs)


def _kind_and_magnitude(field: StructField) -> tuple[str, Column]:
    if isinstance(field.dataType, TimestampType):
        return "timestamp", F.unix_micros(column(field.name)) / 1e6
    if isinstance(field.dataType, NumericType):
        return "number", _as_nullable_double(field.name)
    return "boolean" if isinstance(field.dataType, BooleanType) else "text", F.lit(
        None
    ).cast("double")


def column_ranges(rows: DataFrame) -> DataFrame:
    """Return each column's kind, non-null and blank (0 or '') counts, min and max. Timestamps use epoch seconds."""

    def build_column_stats(field: StructField) -> Column:
        kind, numeric_value = _kind_and_magnitude(field)
        fill_value = default_fill_value(field.dataType)
        return _named_struct(
            column_name=field.name,
            kind=kind,
            total_rows=F.count("*"),
            non_null=F.count(column(field.name)),
            blanks=F.count_if(
                F.lit(False) if fill_value is None else column(field.name) == fill_value
            ),
            smallest=F.min(numeric_value),
            largest=F.max(numeric_value),
        )

    return _aggregate_single_pass(
        rows, [build_column_stats(field) for field in rows.schema]
    )


def value_counts(rows: DataFrame, name: str, count_name: str = "count") -> DataFrame:
    """Count the rows per non-null value of a column, most frequent first."""
    counts_df = (
        rows.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(F.count("*").alias(count_name))
    )
    return counts_df.orderBy(F.desc(count_name), column(name))


def distinct_count(rows: DataFrame, name: str) -> DataFrame:
    """Return one row with ``total_rows`` and the exact number of ``distinct_values`` in a column."""
    return rows.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(column(name)).alias("distinct_values"),
    )


def flag_shares(
    rows: DataFrame, flags: Sequence[str], count_name: str = "count"
) -> DataFrame:
    """Return the count and percentage of each value that occurs in the boolean columns, excluding nulls."""

    def build_flag_stats(flag: str, value: bool) -> Column:
        count = F.count_if(column(flag) == value)
        percentage = F.try_divide(count * 100.0, F.count(column(flag)))
        return _named_struct(
            flag=flag, flag_value=value, **{count_name: count}, share_pct=percentage
        )

    agg_structs = [
        build_flag_stats(flag, value) for flag in flags for value in (True, False)
    ]
    return _aggregate_single_pass(rows, agg_structs).filter(F.col(count_name) > 0)


def _rank_distinct_values(values_df: DataFrame) -> DataFrame:
    """Return each column's distinct values with their frequency ``ties``, 0-based ``rank`` and column count ``n``."""
    counts_df = (
        values_df.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("ties"))
    )
    ranked_df = with_exclusive_prefix_sum(
        counts_df, ["column_name", "value"], "ties", "before"
    )
    offsets_df = ranked_df.groupBy("column_name").agg(
        F.min("before").alias("start"), F.sum("ties").alias("n")
    )
    # Safe to broadcast: one row per profiled column.
    return ranked_df.join(F.broadcast(offsets_df), "column_name").withColumn(
        "rank", F.col("before") - F.col("start")
    )


def _compute_quartiles(ranked_df: DataFrame) -> DataFrame:
    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                (F.col("rank") <= rank) & (rank < F.col("rank") + F.col("ties")),
                F.col("value"),
            )
        )

    def interpolate_quantile(q: Decimal) -> Column:
        position = (F.col("n") - 1) * F.lit(q)
        lower = get_value_at_rank(F.floor(position))
        upper = get_value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max((position % 1).cast("decimal(2,2)"))

    return ranked_df.groupBy("column_name").agg(
        *(interpolate_quantile(q).alias(name) for name, q in QUARTILES.items())
    )


def describe(*tables: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and interpolated quartiles of every column.

    Scans the input tables twice.
    """
    # Add a null placeholder per column so that the columns of empty tables still appear in the output.
    null_columns = [F.lit(None).alias(name) for df in tables for name in df.columns]
    placeholder_df = (
        tables[0].sparkSession.range(1, numPartitions=1).select(*null_columns)
    )
    values_df = reduce(
        DataFrame.unionByName, map(_unpivot_numeric_columns, (*tables, placeholder_df))
    )
    stats_df = values_df.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    summary_df = stats_df.join(
        _compute_quartiles(_rank_distinct_values(values_df)), "column_name", "left"
    )
    return summary_df.select(
        "column_name", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def box_plot_summary(rows: DataFrame, name: str) -> DataFrame:
    """Return one row of box plot statistics: quartiles, whiskers within 1.5 IQR, and outlier counts.

    Values are cast to double only at the end, so a decimal exactly on an IQR fence is not counted as an outlier.
    """
    non_missing_df = rows.filter(~is_missing(rows.schema[name]))
    ranked_df = _rank_distinct_values(
        non_missing_df.select(
            F.lit(name).alias("column_name"), column(name).alias("value")
        )
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = (q3 - q1) * F.lit(WHISKER_IQR_MULTIPLIER)
    is_low_outlier = value < q1 - max_whisker_length
    is_high_outlier = value > q3 + max_whisker_length

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("ties"))), F.lit(0))

    # Safe to broadcast: the quartiles are a single row.
    return ranked_df.join(
        F.broadcast(_compute_quartiles(ranked_df)), "column_name"
    ).agg(
        count_where(F.lit(True)).alias("n"),
        *(F.max(quartile).cast("double").alias(quartile) for quartile in QUARTILES),
        F.least(F.min(F.when(~is_low_outlier, value)), F.max(q1))
        .cast("double")
        .alias("lower_whisker"),
        F.greatest(F.max(F.when(~is_high_outlier, value)), F.max(q3))
        .cast("double")
        .alias("upper_whisker"),
        count_where(is_low_outlier).alias("low_outliers"),
        count_where(is_high_outlier).alias("high_outliers"),
    )


def _bin_edges(min_value: Fraction, max_value: Fraction, bins: int) -> list[float]:
    """Compute bin edges exactly before rounding to float, so a value on an edge never falls into the lower bin."""
    if min_value == max_value:
        min_value, max_value = min_value - Fraction(1, 2), max_value + Fraction(1, 2)
    return [
        float(min_value + (max_value - min_value) * index / bins)
        for index in range(bins + 1)
    ]


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of a value. The last bin includes its upper edge."""
    bin_expr = F.when(value.isNull(), F.lit(None))
    for index, upper_edge in enumerate(edges[1:-1], start=1):
        bin_expr = bin_expr.when(value < upper_edge, index)
    return bin_expr.otherwise(len(edges) - 1)


def histograms(
    rows: DataFrame,
    columns: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    count_name: str = "count",
) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    A constant column spans its value +/- 0.5, and a column with no values produces no rows. Scans the input twice.
    """
    non_missing = {
        name: F.when(~is_missing(rows.schema[name]), column(name)) for name in columns
    }
    bounds = rows.agg(
        *(F.array(F.min(value), F.max(value)) for value in non_missing.values())
    ).first()
    edges = {
        name: _bin_edges(Fraction(min_value), Fraction(max_value), bins)
        for name, (min_value, max_value) in zip(columns, bounds)
        if min_value is not None
    }
    bins_df = create_literal_df(
        rows.sparkSession,
        [
            (name, index + 1, *col_edges[index : index + 2])
            for name, col_edges in edges.items()
            for index in range(bins)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    bin_structs = (
        _named_struct(
            column_name=name,
            bin=_bin_index(_as_nullable_double(name), edges.get(name, ())),
        )
        for name in columns
    )
    counts_df = (
        rows.select(F.inline(F.array(*bin_structs)))
        .groupBy("column_name", "bin")
        .agg(F.count("*").alias(count_name))
    )
    return bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(
        0, [count_name]
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, using pairwise complete rows.

    The result is null when undefined: there are fewer than two such rows, or either column is constant over them.
    """

    def build_pair_stats(col_a: str, col_b: str) -> dict[str, Column]:
        both_non_null = column(col_a).isNotNull() & column(col_b).isNotNull()
        x = F.when(both_non_null, column(col_a))
        y = F.when(both_non_null, column(col_b))
        # Detect constant columns with min and max, since rounding error can make their variance non-zero.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        clamped = (
            F.lit(1.0)
            if col_a == col_b
            else F.greatest(F.lit(-1.0), F.least(coefficient, F.lit(1.0)))
        )
        return {"pairs": F.count(x), "correlation": F.when(both_vary, clamped)}

    agg_structs = []
    for col_a, col_b in combinations_with_replacement(columns, 2):
        stats = build_pair_stats(col_a, col_b)
        agg_structs.append(_named_struct(column_a=col_a, column_b=col_b, **stats))
        if col_a != col_b:
            agg_structs.append(_named_struct(column_a=col_b, column_b=col_a, **stats))
    return _aggregate_single_pass(
        rows.select(*(_as_nullable_double(name).alias(name) for name in columns)),
        agg_structs,
    )
