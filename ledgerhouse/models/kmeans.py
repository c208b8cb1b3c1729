"""Scalable k-means for low-dimensional data.

Standard k-means often converges to a poor local optimum, and restarts on the full dataset are
expensive. Spark therefore first aggregates the rows into a bounded grid, where restarts are cheap.
The best solution is then refined on the full dataset, with one aggregation per iteration, until
almost all cluster assignments are stable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.workspace import collect_control_rows


@dataclass(frozen=True)
class KMeansConfig:
    """K-means tuning parameters. Higher values take longer but may reduce the clustering cost.

    ``starts`` initialisations run on a grid of at most ``grid_cells`` cells. Refinement stops once
    the fraction of unchanged assignments reaches ``settled_share``; 1 requires full convergence.
    """

    grid_cells: int = 32_768
    starts: int = 24
    settled_share: float = 0.995


def fit_predict_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    config: KMeansConfig = KMeansConfig(),
) -> Column:
    """Fit ``k`` clusters to a materialised, non-empty ``df`` and return a 0-based label column.

    Fewer clusters are used only if there are fewer than ``k`` distinct points.
    """
    points, weights = _grid_summary(df, features, config.grid_cells)
    rng = np.random.default_rng(seed)
    trials = (_fit_weighted(points, weights, k, rng) for _ in range(config.starts))
    _, centroids = min(trials, key=lambda trial: trial[0])

    labels = F.lit(-1)
    while True:
        new_labels = _nearest_centroid(
            features, _fill_missing_centroids(df, features, centroids, k)
        )["cluster"]
        clusters = collect_control_rows(
            df.groupBy(new_labels.alias("cluster")).agg(
                F.array(*map(F.avg, features)).alias("mean"),
                F.count("*").alias("members"),
                F.count_if(labels == new_labels).alias("stayed"),
            ),
            "clusters",
        )
        num_unchanged, num_rows = (
            sum(row[name] for row in clusters) for name in ("stayed", "members")
        )
        if num_unchanged >= config.settled_share * num_rows and len(clusters) == len(
            centroids
        ):
            return labels
        labels = new_labels
        centroids = [row.mean for row in sorted(clusters)]


def _nearest_centroid(features: Sequence[str], centroids: list[list[float]]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster`` index."""

    def distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(features, centroid)
        )

    candidates = (
        f"struct({distance_sql(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _fill_missing_centroids(
    df: DataFrame, features: Sequence[str], centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Add centroids by farthest-point selection until there are ``k`` or no new points remain."""
    while len(centroids) < k:
        candidate = F.struct(
            _nearest_centroid(features, centroids)["distance"], F.array(*features)
        )
        distance, point = df.select(F.max(candidate)).first()[0]
        if distance < 1e-20:
            break
        centroids = [*centroids, point]
    return centroids


def _grid_summary(
    df: DataFrame, features: Sequence[str], max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin rows into at most ``max_cells`` cells and return each non-empty cell's mean and count."""
    num_bins = int(max_cells ** (1 / len(features)))
    bounds = (F.array(*map(agg_func, features)) for agg_func in (F.min, F.max))
    lows, highs = df.select(*bounds).first()
    bin_indices = (
        F.floor((F.col(name) - low) / ((high - low) or 1.0) * (num_bins - 1))
        for name, low, high in zip(features, lows, highs)
    )
    summary = df.groupBy(*bin_indices).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
    )
    cells = sorted(collect_control_rows(summary, "grid cells", max_cells))
    return np.array([row.mean for row in cells]), np.array(
        [row.weight for row in cells], float
    )


def _fit_weighted(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ once on the grid summary and return the cost and centroids."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)

    previous_cost = np.inf
    while True:
        distances = squared_distances(centroids)
        cost, labels = weights @ distances.min(axis=0), distances.argmin(axis=0)
        if cost >= previous_cost * (1 - 1e-6):
            return cost, [centroid.tolist() for centroid in centroids]
        masks = (labels == cluster_id for cluster_id in np.unique(labels))
        centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
        previous_cost = cost
