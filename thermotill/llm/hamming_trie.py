"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Node pairs are expanded level by level. Each pair tracks the number of mismatched bits between its
two prefixes and is pruned once that exceeds the error budget. The upper levels are traversed with
DataFrame joins. Once both subtrees of a pair are small enough, a single task finishes the search,
so a skewed prefix is split as deep as necessary and never truncated.

Near the root almost every prefix exists, and the number of pairs multiplies with each allowed
error. The upper half of the trie is therefore limited to half the budget. Pairs with more errors
there have fewer in their lower half, and are found in a second trie with the two halves swapped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.llm import tasks
from thermotill.storage import scratch

BITS = 64
HALF = BITS // 2
LEVELS_PER_JOIN = 4
SUBTREE_SIZE = 32_768
PAIRS_PER_STEP = 65_536


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return each pair of fingerprints within `max_distance` once, as columns `a` and `b`.

    The input must have a `fingerprint` column of distinct longs. It is scanned twice for every few
    trie levels, so materialize it first.
    """
    if not 0 <= max_distance <= BITS or subtree_size < 1:
        raise ValueError(
            "the distance must be from 0 to 64, and a subtree hold a fingerprint"
        )
    spark = fingerprints.sparkSession
    tasks.ship_library(spark)
    swapped = F.shiftleft("fingerprint", HALF).bitwiseOR(
        F.shiftrightunsigned("fingerprint", HALF)
    )
    keys = fingerprints.select(
        F.posexplode(F.array("fingerprint", swapped)).alias("trie", "key")
    )
    frontier = spark.range(2).selectExpr(
        "int(id) AS trie", "0L AS a", "0L AS b", "0 AS errors"
    )
    subtree_pairs = []
    for depth in range(LEVELS_PER_JOIN, BITS + 1, LEVELS_PER_JOIN):
        node_keys = keys.withColumn("node", F.shiftrightunsigned("key", BITS - depth))
        if depth > LEVELS_PER_JOIN:
            node_keys = _get_descendant_keys(
                node_keys, frontier, F.shiftrightunsigned("node", LEVELS_PER_JOIN)
            )
        nodes = node_keys.groupBy("trie", "node").agg(F.count("*").alias("size"))
        pairs = scratch.materialize(
            _expand_node_pairs(frontier, nodes, depth, max_distance)
        )
        small_pairs = pairs.filter(F.col("size") <= subtree_size)
        subtree_pairs.append(
            _with_subtrees(small_pairs, node_keys).withColumn("depth", F.lit(depth))
        )
        frontier = pairs.filter(F.col("size") > subtree_size)
        if frontier.isEmpty():
            break
    candidates = reduce(DataFrame.unionByName, subtree_pairs)
    return candidates.mapInArrow(
        partial(_search_subtree_batches, max_distance), "a long, b long"
    )


def error_budget(max_distance: int, trie: int, depth: int) -> int:
    """Return the mismatches allowed in the first `depth` bits of the original or swapped trie."""
    return max_distance if depth > HALF else (max_distance - trie) // 2


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand `pairs` into descendant pairs within the error budget, with the larger node's size."""
    suffix_mask = 2**LEVELS_PER_JOIN - 1
    flip_masks = [
        mask for mask in range(suffix_mask + 1) if mask.bit_count() <= max_distance
    ]
    budget = F.lit([error_budget(max_distance, trie, depth) for trie in (0, 1)])[
        F.col("trie")
    ]
    children = nodes.withColumn("a", F.shiftrightunsigned("node", LEVELS_PER_JOIN))
    flipped_suffix = F.col("node").bitwiseAND(suffix_mask).bitwiseXOR(F.col("flip"))
    candidates = (
        pairs.drop("size")
        .join(children, ["trie", "a"])
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn(
            "other", F.shiftleft("b", LEVELS_PER_JOIN).bitwiseOR(flipped_suffix)
        )
        .withColumn("errors", F.col("errors") + F.bit_count("flip"))
        .filter(F.col("errors") <= budget)
        .filter("a != b OR node <= other")
    )
    matched = candidates.join(
        nodes.toDF("trie", "other", "other_size"), ["trie", "other"]
    )
    return matched.selectExpr(
        "trie",
        "node AS a",
        "other AS b",
        "errors",
        "greatest(size, other_size) AS size",
    )


def _get_descendant_keys(
    node_keys: DataFrame, pairs: DataFrame, ancestor: Column
) -> DataFrame:
    """Return the keys whose `ancestor` node appears in any of `pairs`."""
    paired_nodes = pairs.select("trie", F.explode(F.array("a", "b")).alias("ancestor"))
    with_ancestor = node_keys.withColumn("ancestor", ancestor)
    return with_ancestor.join(paired_nodes, ["trie", "ancestor"], "left_semi")


def _with_subtrees(pairs: DataFrame, node_keys: DataFrame) -> DataFrame:
    leaves = _get_descendant_keys(node_keys, pairs, F.col("node"))
    subtrees = leaves.groupBy("trie", "node").agg(F.collect_list("key"))
    with_left = pairs.join(subtrees.toDF("trie", "a", "left"), ["trie", "a"])
    with_both = with_left.join(subtrees.toDF("trie", "b", "right"), ["trie", "b"])
    return with_both.select("trie", "errors", "left", "right")


def _search_subtree_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start_states = zip(
            *(batch[name].to_pylist() for name in ("trie", "depth", "errors"))
        )
        for (trie, depth, errors), *subtrees in zip(
            start_states, batch["left"], batch["right"]
        ):
            left, right = (
                np.sort(keys.values.to_numpy().view(np.uint64)) for keys in subtrees
            )
            budgets = [
                error_budget(max_distance, trie, level) for level in range(BITS + 1)
            ]
            for keys in _traverse(left, right, depth, errors, budgets):
                a, b = keys << HALF | keys >> HALF if trie else keys
                # Deduplicate across tries: the original emits the pairs it is guaranteed to find.
                emit = (np.bitwise_count((a ^ b) >> HALF) > max_distance // 2) == bool(
                    trie
                )
                if emit.any():
                    yield pa.record_batch(
                        {"a": a[emit].view(np.int64), "b": b[emit].view(np.int64)}
                    )


def _traverse(
    left: np.ndarray, right: np.ndarray, depth: int, errors: int, budgets: list[int]
) -> Iterator[np.ndarray]:
    """Yield the matching key pairs of two subtrees as two-row arrays.

    Each node is an index range into the sorted keys. Node pairs are processed depth-first in
    limited-size batches to bound memory usage.
    """
    stack = [
        (depth, np.array([[0], [len(left)], [0], [len(right)], [errors]], np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, pair_errors = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        keys = np.stack([left[a_start[is_leaf_pair]], right[b_start[is_leaf_pair]]])
        distance = np.bitwise_count(keys[0] ^ keys[1])
        yield keys[:, (distance > 0) & (distance <= budgets[BITS])]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, pair_errors = pairs[:, ~is_leaf_pair]
        a_bounds = (a_start, _find_right_child_starts(left, a_start, depth), a_end)
        b_bounds = (b_start, _find_right_child_starts(right, b_start, depth), b_end)
        children = []
        for a_bit, b_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            ranges = (*a_bounds[a_bit : a_bit + 2], *b_bounds[b_bit : b_bit + 2])
            child = np.stack([*ranges, pair_errors + (a_bit != b_bit)])
            valid = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= budgets[depth + 1])
            )
            if a_bit > b_bit:
                # For a node paired with itself, (1, 0) duplicates the (0, 1) child pair.
                valid &= pair_errors > 0
            children.append(child.compress(valid, axis=1))
        child_pairs = np.concatenate(children, axis=1)
        for start in range(0, child_pairs.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, child_pairs[:, start : start + PAIRS_PER_STEP]))


def _find_right_child_starts(
    keys: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each node's right child."""
    shift = BITS - 1 - depth
    return np.searchsorted(keys, (keys[starts] >> shift | 1) << shift).astype(np.int32)
