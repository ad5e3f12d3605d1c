"""Connected components of a graph given as a table of edges.

Implements the alternating large-star and small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). It needs O(log^2 n) iterations at worst, never increases
the edge count, and never collects a node's full adjacency list. Before each iteration, every task
also collapses its own edges locally, which often eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.operators.joins import null_safe_join
from thermotill.storage import scratch

LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to `root`, the smallest node in its component.

    Root nodes, including nodes with no edge to another node, are omitted from the `node` column.
    """
    current_edges = scratch.materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    # The edge count never grows. Partitions with too few edges have nothing to collapse.
    n_partitions = 1 + current_edges.count() // LINKS_PER_TASK
    # A checkpoint would keep its plan's size estimate, whose digits double with every self-join.
    while True:
        sorted_edges = current_edges.coalesce(n_partitions).sortWithinPartitions("root")
        current_edges = scratch.materialize(_collapse_batches(sorted_edges))
        if _is_forest_of_stars(current_edges):
            return current_edges
        current_edges = _small_star(scratch.materialize(_large_star(current_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(F.expr("node AS root")).agg(
        F.expr("min(root) AS lowest")
    )
    joined = null_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined = null_safe_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, n_roots)")
    counts = endpoints.groupBy("id").agg(
        F.expr("sum(n_roots) AS n_roots"), F.expr("count(*) AS n")
    )
    return counts.filter("n_roots > 0 AND n > 1").isEmpty()


def _collapse_batches(edges: DataFrame) -> DataFrame:
    """Replace the edges in each Arrow batch with star graphs that preserve connectivity."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            endpoints = np.array(
                [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
            )
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], batch.schema
            )

    return edges.mapInArrow(collapse, edges.schema)
