"""Trader segmentation using k-means on trade frequency, size and side."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize_with_metrics

FEATURES = ("log_trades", "mean_log_quantity", "buy_share")

_GRID_STEPS = 24
_NUM_INITS = 30
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3
# The last digits of floating-point sums depend on row order. Round for reproducible results.
_DECIMAL_PLACES = 9


def build_trader_features(trades: DataFrame) -> DataFrame:
    """Return one row per trader with the unscaled ``FEATURES``."""
    return trades.groupBy("trader_id").agg(
        F.log(F.count("*")).alias("log_trades"),
        F.avg(F.log("quantity")).alias("mean_log_quantity"),
        (F.count_if(F.col("side") == "BUY") / F.count("*")).alias("buy_share"),
    )


def segment_traders(trades: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Return each trader's features and ``segment``. Distances use unit-variance features.

    A single k-means run often misses the few very active traders, and repeated runs over all
    traders are expensive. Initializations are therefore compared on a fixed-size grid summary of
    the traders, and only the best is refined on the full data.
    """
    metrics = [
        F.array(F.min(name), F.max(name), F.stddev_pop(name)) for name in FEATURES
    ]
    traders, feature_stats = materialize_with_metrics(
        build_trader_features(trades), metrics
    )
    if feature_stats[0][0] is None:
        return traders.withColumn("segment", F.lit(0))
    point, cell = [], []
    for name, (low, high, stddev) in zip(FEATURES, feature_stats):
        shifted = F.round(F.col(name) - low, _DECIMAL_PLACES)
        point.append(shifted / (round(stddev, _DECIMAL_PLACES) or 1.0))
        cell.append(
            F.floor(shifted * _GRID_STEPS / (round(high - low, _DECIMAL_PLACES) or 1.0))
        )
    cells = (
        traders.groupBy(F.array(*cell)).agg(F.count("*"), *map(F.avg, point)).collect()
    )
    summary = np.array([row[1:] for row in sorted(cells)]).round(_DECIMAL_PLACES)
    initial_centroids = _init_centroids(
        summary[:, 1:], summary[:, 0], k, np.random.default_rng(seed)
    )
    centroids = _refine_centroids(traders, point, initial_centroids, k)
    return traders.withColumn("segment", _nearest_centroid(point, centroids)["segment"])


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and its ``segment``."""

    def distance_to(segment: int, centroid: list[float]) -> Column:
        distance = sum((x - c) * (x - c) for x, c in zip(point, centroid))
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(F.array(*(distance_to(*pair) for pair in enumerate(centroids))))


def _refine_centroids(
    traders: DataFrame, point: list[Column], centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm, reseeding empty clusters at the trader furthest from its centroid."""
    previous_cost = float("inf")
    for _ in range(_MAX_ITERATIONS):
        assigned = traders.withColumns(
            {"point": F.array(*point), "to": _nearest_centroid(point, centroids)}
        )
        clusters = (
            assigned.groupBy("to.segment")
            .agg(
                F.array(
                    *(F.avg(F.col("point")[axis]) for axis in range(len(point)))
                ).alias("mean"),
                F.sum("to.distance").alias("cost"),
                F.max(F.struct("to.distance", "point")).alias("furthest"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        furthest = max(cluster.furthest for cluster in clusters)
        can_reseed = len(clusters) < k and furthest.distance > 10 ** (
            -2 * _DECIMAL_PLACES
        )
        if not can_reseed and cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
        centroids = sorted(
            [cluster.mean for cluster in clusters] + [furthest.point] * can_reseed
        )
        previous_cost = cost
    return centroids


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[list[float]]:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[list[float]]]:
        centroids, seed_weights = points[:0], weights
        while len(centroids) < k and seed_weights.sum() > 0:
            centroids = np.vstack(
                [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            membership = weights * (np.unique(labels)[:, None] == labels)
            centroids, previous = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return weights @ squared_distances(centroids).min(axis=1), sorted(
            centroids.tolist()
        )

    return min(run_kmeans() for _ in range(_NUM_INITS))[1]
