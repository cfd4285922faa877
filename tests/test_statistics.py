"""Tests for profiling, sketches and models, including constant, very small and empty columns."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.operators import learning, profiling, sketches
from tests.support import records, collect_sorted_tuples


def test_describe_handles_regular_single_value_and_empty_columns(spark):
    df = spark.createDataFrame(
        [(1, 5.0), (2, math.nan), (3, None), (10, None)], "plain int, single double"
    )
    assert collect_sorted_tuples(
        profiling.describe(df, spark.createDataFrame([], "absent int"))
    ) == [
        ("absent", 0, *[None] * 7),
        ("plain", 4, 4.0, pytest.approx(4.0824829), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("single", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
    ]


def test_quartiles_are_exact_across_partitions_and_ties(spark, as_if_large):
    rng = np.random.default_rng(3)
    data = np.column_stack(
        [rng.lognormal(size=1002), np.maximum(rng.integers(-20, 40, 1002), 0)]
    )
    df = spark.createDataFrame(data.tolist(), ["a", "b"])
    quartiles = collect_sorted_tuples(
        profiling.describe(df), "column_name", *profiling.QUARTILES
    )
    assert np.allclose(
        [row[1:] for row in quartiles],
        np.quantile(data, [0.25, 0.5, 0.75], axis=0).T,
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["-0.2", "0.1", "0.2", "0.3", "0.6"], (5, 0.1, 0.2, 0.3, -0.2, 0.6, 0, 0)),
        (
            ["-0.2001", "0.1", "0.2", "0.3", "0.6001"],
            (5, 0.1, 0.2, 0.3, 0.1, 0.3, 1, 1),
        ),
        (["0", "100", "100", "100"], (4, 75.0, 100.0, 100.0, 75.0, 100.0, 1, 0)),
        ([], (0, None, None, None, None, None, 0, 0)),
    ],
    ids=["on the fences", "beyond the fences", "whisker inside the box", "no values"],
)
def test_box_plot_summary(spark, values, expected):
    df = spark.createDataFrame(
        [(None,), *((Decimal(value),) for value in values)], "change decimal(10,4)"
    )
    assert collect_sorted_tuples(profiling.box_plot_summary(df, "change")) == [expected]


def test_histogram_bins_include_lower_edge(spark):
    values = [(Decimal(i) / 10, 7, None) for i in range(31)]
    df = spark.createDataFrame(values, "even decimal(4,1), constant int, absent int")
    bins_df = profiling.histograms(df, df.columns)
    assert [
        count
        for *_, count in collect_sorted_tuples(bins_df.filter("column_name = 'even'"))
    ] == [1] * 29 + [2]
    middle_bin = ("constant", 16, 7.0, pytest.approx(7 + 1 / 30), 31)
    assert collect_sorted_tuples(
        bins_df.filter("column_name != 'even' AND count > 0")
    ) == [middle_bin]
    assert bins_df.count() == 60


def test_correlation_uses_complete_pairs_and_is_null_when_undefined(spark):
    values = [
        (1, 2.0, 0.1, 1),
        (2, 1.0, 0.1, None),
        (4, math.nan, 0.1, None),
        (3, 5.0, 0.1, None),
    ]
    df = spark.createDataFrame(values, "a int, b double, constant double, single int")
    matrix = {
        (a, b): (pair_count, r)
        for a, b, pair_count, r in collect_sorted_tuples(
            profiling.correlations(df, df.columns)
        )
    }
    assert len(matrix) == 16
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 5])[0, 1]))
    )
    assert (matrix["a", "a"], matrix["a", "constant"], matrix["a", "single"]) == (
        (4, 1.0),
        (4, None),
        (1, None),
    )


def test_flag_shares_exclude_nulls(spark):
    df = spark.createDataFrame(
        [(True, None), (True, None), (None, None)], "seen boolean, never boolean"
    )
    assert collect_sorted_tuples(profiling.flag_shares(df, df.columns)) == [
        ("seen", True, 2, 100.0)
    ]


def test_approx_distinct_is_unaffected_by_duplicates_and_partitioning(spark):
    values_df = spark.range(200_000).select(F.col("id").cast("string").alias("value"))
    period = F.when(F.length("value") == 6, "long")

    def collect_estimates(df):
        return collect_sorted_tuples(
            sketches.approx_distinct(df, "value", period), "period", "distinct_values"
        )

    assert collect_estimates(values_df) == [
        ("all", pytest.approx(200_000, rel=0.03)),
        ("long", pytest.approx(100_000, rel=0.03)),
    ]
    assert collect_estimates(values_df.coalesce(1)) == collect_estimates(
        values_df.union(values_df).repartition(5)
    )
    assert collect_estimates(values_df.limit(0)) == [("all", 0)]


def test_linear_fit_predicts_held_out_rows(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(20, 3, (600, 2))
    data = np.column_stack(
        [features, 4 + features @ [0.5, -2] + rng.normal(0, 0.1, 600)]
    )
    fit = learning.fit_linear(
        spark.createDataFrame(data[:400].tolist(), ["a", "b", "y"]), "y", ["a", "b"]
    )
    errors = fit.intercept + data[400:, :2] @ fit.weights - data[400:, 2]
    assert fit.rmse == pytest.approx(0.1, rel=0.15)
    assert np.sqrt(np.mean(errors**2)) < 0.12


@pytest.mark.parametrize(
    "second", ["id * 0.1 + 3", "0.1"], ids=["collinear", "constant"]
)
def test_rank_deficient_fit_returns_only_row_count(spark, second):
    df = spark.range(50).selectExpr(
        "double(id) AS a", f"double({second}) AS b", "sqrt(id) AS y"
    )
    assert learning.fit_linear(df, "y", ["a", "b"]) == (
        50,
        None,
        [None, None],
        None,
        None,
    )
    assert learning.fit_linear(df.limit(0), "y", ["a", "b"]) == (
        0,
        None,
        [None, None],
        None,
        None,
    )


def test_r_squared_is_undefined_for_constant_target(spark):
    fit = learning.fit_linear(
        spark.range(50).selectExpr("double(id) AS a", "0.1d AS y"), "y", ["a"]
    )
    assert (fit.intercept, fit.r_squared) == (pytest.approx(0.1), None)


def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(spark):
    df = spark.createDataFrame([(2.0, 0.0), (1.0, 5.0), (2.0, 0.0)], ["x", "y"])
    assert collect_sorted_tuples(
        learning.segment(df, ["x", "y"], 5), "segment", "centre"
    ) == [(1, [1, 5]), (2, [2, 0]), (2, [2, 0])]
    assert learning.segment(df.limit(0), ["x", "y"], 5).isEmpty()


def test_empty_cluster_centroid_is_reseeded(spark):
    points_df = spark.createDataFrame(
        [(0.0,), (1.0,), (10.0,), (11.0,), (30.0,)], ["x"]
    )
    assert learning.refine_centroids(
        points_df, ["x"], [(0.0,), (10.0,), (1000.0,)], 3
    ) == [(0.5,), (10.5,), (30.0,)]


def test_no_cluster_is_empty_when_most_points_are_identical(spark):
    points = [(0.0, 0.0)] * 500 + [(step / 1000, 0.0) for step in range(1, 7)]
    assignments = records(
        learning.segment(spark.createDataFrame(points, ["x", "y"]), ["x", "y"], 5)
    )
    assert {row["segment"] for row in assignments} == {1, 2, 3, 4, 5}
