"""K-means clustering that is deterministic for a given seed.

MLlib's KMeans doesn't accept initial centroids, and its initialization depends on partitioning.
This implementation initializes from a bounded-size weighted summary independent of row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.storage import scratch

GRID_STEPS_PER_UNIT = 12
GRID_RADIUS = 8
N_STARTS = 8
FIXED_POINT_SCALE = 2**20
CONVERGENCE_TOLERANCE = 1e-3

# Maps centroids to each cluster's total weight and the weighted sum of its points.
ClusterTotalsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def nearest_centroid(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the nearest centroid's 1-based index (lowest on a tie), or null for a null point."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {quoting.double(coord)}, 2)"
            for name, coord in zip(columns, centre)
        )
        for centre in centres
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )


def fit_kmeans_1d(
    df: DataFrame, column: str, initial_centres: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Run exact Lloyd iterations on one column and return the final centroids and cluster sizes.

    Equal values always share a cluster, so the table is scanned once to build a histogram. Each
    iteration runs one job on the histogram and collects one row per centroid.
    """
    histogram = scratch.checkpoint(df.select(column).dropna().groupBy(column).count())
    totals_fn = partial(_histogram_totals, histogram, column)
    centres, weights = _run_lloyd(
        totals_fn, np.array(initial_centres, dtype=float)[:, None]
    )
    return centres[:, 0], weights.astype(np.int64)


def fit_standardized(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Fit k centroids to two or three unit-variance columns, or one per distinct point if fewer.

    One pass bins the points into a fine grid, keeping a count and a representative point for each
    non-empty cell. The best of several k-means++ runs on that summary is only the initialization:
    Spark then refines the centroids on the full dataset until convergence. No cluster in the
    result is empty.
    """
    points = df.select(*columns).dropna()
    clipped = (
        f"least(greatest({name}, -{GRID_RADIUS}), {GRID_RADIUS})" for name in columns
    )
    grid_keys = [F.expr(f"floor({value} * {GRID_STEPS_PER_UNIT})") for value in clipped]
    grid_cells = points.groupBy(*grid_keys).agg(
        F.expr("min(struct(*)) AS point"), F.expr("count(*) AS n")
    )
    point_weights = {
        tuple(point): n for point, n in grid_cells.select("point", "n").collect()
    }
    if len(point_weights) < k:
        fallback_points = points.distinct().orderBy(*columns).limit(k).collect()
        point_weights = {tuple(point): 1 for point in fallback_points} | point_weights
    summary = np.array(sorted(point_weights)).reshape(-1, len(columns))
    if len(summary) <= k:
        return summary
    weights = np.array(
        [point_weights[point] for point in sorted(point_weights)], dtype=float
    )
    return _refine_centroids(
        points, _fit_with_restarts(summary, weights, k, np.random.default_rng(seed))
    )


def _refine_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd iterations on all points, one job each, with order-independent fixed-point sums."""
    sums = [
        F.expr(f"sum(bigint({name} * {FIXED_POINT_SCALE}))") for name in points.columns
    ]
    last_valid_centres = centres
    while True:
        clusters = points.groupBy(nearest_centroid(points.columns, centres)).agg(
            F.count("*"), *sums
        )
        totals = np.array(sorted(clusters.collect()), dtype=float)
        if len(totals) < len(centres):
            return last_valid_centres
        last_valid_centres = centres
        centres = totals[:, 2:] / totals[:, 1:2] / FIXED_POINT_SCALE
        if np.abs(centres - last_valid_centres).max() < CONVERGENCE_TOLERANCE:
            return np.array(sorted(last_valid_centres.tolist()))


def _fit_with_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    candidates = []
    for _ in range(N_STARTS):
        initial_centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(initial_centres) < k:
            costs = weights * _squared_distances(points, initial_centres).min(axis=1)
            initial_centres = np.vstack(
                [
                    initial_centres,
                    points[rng.choice(len(points), p=costs / costs.sum())],
                ]
            )
        centres, cluster_weights = _run_lloyd(
            partial(_array_totals, points, weights), initial_centres
        )
        candidates.append(centres if cluster_weights.all() else initial_centres)
    best = min(
        candidates,
        key=lambda centres: weights @ _squared_distances(points, centres).min(1),
    )
    return np.array(sorted(best.tolist()))


def _run_lloyd(
    totals_fn: ClusterTotalsFn, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence, leaving the centroids of empty clusters unchanged."""
    previous_weights = None
    while True:
        weights, sums = totals_fn(centres)
        new_centres = np.divide(
            sums, weights[:, None], out=centres.copy(), where=weights[:, None] > 0
        )
        if np.array_equal(weights, previous_weights) and np.allclose(
            new_centres, centres, 1e-12, 1e-12, True
        ):
            return new_centres, weights
        centres, previous_weights = new_centres, weights


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def _array_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    assignments = _squared_distances(points, centres).argmin(axis=1)
    membership = (assignments == np.arange(len(centres))[:, None]) * weights
    return membership.sum(axis=1), membership @ points


def _histogram_totals(
    histogram: DataFrame, column: str, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros(len(centres))
    sums = np.zeros_like(centres)
    clusters = histogram.groupBy(nearest_centroid([column], centres)).agg(
        F.sum("count"), F.expr(f"sum(count * {column})")
    )
    for cluster_id, weight, total in clusters.collect():
        weights[cluster_id - 1], sums[cluster_id - 1] = weight, total
    return weights, sums
