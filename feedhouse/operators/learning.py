"""Least squares regression and k-means clustering. Only aggregate statistics and centroids are collected."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, ...]

# Features count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-10
# Clustering has converged once every centroid is within this distance of its cluster's mean.
CENTROID_TOLERANCE = 0.01
MAX_ITERATIONS = 300


class LinearFit(NamedTuple):
    """A least-squares fit. If there is no unique solution, every value except ``n`` is ``None``."""

    n: int
    intercept: float | None
    weights: list[float | None]
    rmse: float | None
    r_squared: float | None


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares from covariances computed in a single pass. The input must not contain nulls."""
    columns = [*features, target]
    moments = df.agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(name) for name in columns)).alias("means"),
        F.array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        F.array(
            *(F.covar_pop(*sorted((a, b))) for a in columns for b in columns)
        ).alias("covariances"),
    ).first()
    empty_fit = LinearFit(moments.n, None, [None] * len(features), None, None)
    if moments.n <= len(features) or not all(moments.varies[:-1]):
        return empty_fit
    covariances = np.reshape(moments.covariances, (len(columns), len(columns)))
    feature_cov = covariances[:-1, :-1]
    target_cov = covariances[:-1, -1]
    target_variance = covariances[-1, -1]
    feature_std = np.sqrt(np.diag(feature_cov))
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(feature_std, feature_std)).min()
        < COLLINEARITY_TOLERANCE
    ):
        return empty_fit
    weights = np.linalg.solve(feature_cov, target_cov)
    mse = max(float(target_variance - weights @ target_cov), 0.0)
    intercept = float(moments.means[-1] - weights @ moments.means[:-1])
    r_squared = float(1 - mse / target_variance) if moments.varies[-1] else None
    return LinearFit(moments.n, intercept, weights.tolist(), math.sqrt(mse), r_squared)


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    return F.array(
        *(
            sum((F.col(name) - x) ** 2 for name, x in zip(features, centroid))
            for centroid in centroids
        )
    )


def _nearest_centroid(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")


def refine_centroids(
    points_df: DataFrame, features: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Run Lloyd's algorithm until there are ``k`` non-empty clusters, each with its centroid close to its mean.

    MLlib guarantees neither. A missing centroid is reinitialized at the point farthest from its nearest centroid.
    """
    for _ in range(MAX_ITERATIONS):
        clusters = (
            points_df.withColumn("__distances", _squared_distances(features, centroids))
            .groupBy(_nearest_centroid(F.col("__distances")).alias("segment"))
            .agg(
                F.array(*(F.avg(name) for name in features)).alias("mean"),
                F.max(F.struct(F.array_min("__distances"), *features)).alias(
                    "outermost"
                ),
            )
            .collect()
        )
        max_shift = max(
            math.dist(cluster.mean, centroids[cluster.segment - 1])
            for cluster in clusters
        )
        if len(clusters) == k and max_shift <= CENTROID_TOLERANCE:
            return centroids
        reinitialized = (
            [max(cluster.outermost for cluster in clusters)[1:]]
            if len(clusters) < k
            else []
        )
        centroids = sorted(
            [*(tuple(cluster.mean) for cluster in clusters), *reinitialized]
        )
    raise RuntimeError(f"{k} centres did not settle in {MAX_ITERATIONS} steps")


def segment(
    points_df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Cluster rows of finite doubles into ``k`` segments, or one per distinct point if there are fewer.

    Adds ``segment``, numbered from 1 in centroid sort order, and ``centre``, the centroid as an array. The input
    is scanned several times, so pass a checkpointed DataFrame.
    """
    centroids = [
        tuple(point) for point in points_df.select(*features).distinct().take(k + 1)
    ]
    if len(centroids) > k:
        vectors_df = points_df.select(
            array_to_vector(F.array(*features)).alias("features")
        )
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTROID_TOLERANCE / 2
        ).fit(vectors_df)
        fitted_centroids = sorted(
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        )
        centroids = refine_centroids(points_df, features, fitted_centroids, k)
    centroids = sorted(centroids) or [(0.0,) * len(features)]
    assigned_df = points_df.withColumn(
        "segment", _nearest_centroid(_squared_distances(features, centroids))
    )
    return assigned_df.withColumn(
        "centre", F.element_at(F.lit([list(c) for c in centroids]), F.col("segment"))
    )
