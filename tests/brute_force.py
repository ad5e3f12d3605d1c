"""Brute-force reference implementations of the iterative algorithms."""

from __future__ import annotations

import math
from statistics import fmean

import numpy as np


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def lloyd_kmeans(values, centroids) -> tuple[list[float], list[int]]:
    previous_clusters = None
    while True:
        clusters = [[] for _ in centroids]
        for value in values:
            distances = [abs(value - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(value)
        if clusters == previous_clusters:
            return centroids, [len(cluster) for cluster in clusters]
        centroids = [
            fmean(cluster) if cluster else centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
        previous_clusters = clusters


def two_way_slope(points) -> float:
    """Return the OLS slope for (unit, day, x, y) points with unit and day fixed effects."""
    units, days, x, y = zip(*points)
    dummies = [
        [key == level for key in keys] for keys in (units, days) for level in set(keys)
    ]
    return np.linalg.lstsq(np.array([x, *dummies], dtype=float).T, y, rcond=None)[0][0]


def poisson_rate_ratio(points) -> float:
    """Estimate exp(b) from (temperature, count) points by bisection on the Poisson score function."""
    x, counts = np.array(points, dtype=float).T
    low, high = -500.0, 500.0
    for _ in range(100):
        b = (low + high) / 2
        rates = np.exp(b * x - (b * x).max())
        low, high = (
            (b, high)
            if counts @ x > counts.sum() * (rates @ x) / rates.sum()
            else (low, b)
        )
    return math.exp(b)
