"""Test the generic operators against brute-force references on multi-partition input."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, rows_of
from tests.samples import frame
from thermotill.operators import conform, kmeans, ranking, sampling
from thermotill.operators.components import connected_components
from thermotill.operators.fixed_effects import two_way_slope


@pytest.fixture(autouse=True)
def several_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_conform_selects_by_name_and_rejects_missing_column(spark):
    df = frame(spark, "b.x string, extra string, a string", [("2", "-", "1")])
    layout = {"a": "first", "b.x": "second"}
    conformed_df = conform.conform(df, layout)
    assert conformed_df.first().asDict() == {"first": "1", "second": "2"}
    assert conform.to_layout(conformed_df, layout).columns == ["a", "b.x"]
    with pytest.raises(conform.SchemaMismatchError, match="'A'"):
        conform.conform(df, {"A": "first"})


def test_stack_and_rename_raise_on_schema_mismatch(spark):
    left = frame(spark, "a int, b int", [(1, 2)])
    right = frame(spark, "c int, a int", [(3, 4)])
    assert_rows_equal(
        conform.stack([left, right], allow_missing=True), [(1, 2, None), (4, None, 3)]
    )
    with pytest.raises(conform.SchemaMismatchError, match=r"\['b', 'c'\]"):
        conform.stack([left, right])
    with pytest.raises(conform.SchemaMismatchError, match="twice"):
        conform.rename(left, {"a": "b"})


def test_packed_columns_do_not_collide_during_deduplication(spark):
    values = [None, "", "a", "ab", "b", "\xff", "\xfe", "a\xff", "\xffb", "\0"]
    rows = [("kept", left, right) for left in values for right in values]
    result_df = conform.distinct_rows(
        frame(spark, "k string, x string, y string", rows * 2), ["k"]
    )
    assert_rows_equal(result_df, [["kept"]] * len(rows))


def test_row_numbers_and_ranks_with_many_ties(spark):
    rng = random.Random(2)
    scores = [rng.choice([7, None, rng.randrange(40)]) for _ in range(600)]
    df = frame(spark, "id int, score int", list(enumerate(scores)))

    sorted_rows = sorted(
        enumerate(scores), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    numbered_df = ranking.with_row_number(
        df, ranking.order_by_score_desc("score", "id"), "place"
    )
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )

    non_null = [score for score in scores if score is not None]
    expected = [
        (score, 1 + sum(other > score for other in non_null)) for score in set(non_null)
    ]
    assert_rows_equal(ranking.rank_distinct_scores(df, "score", "rank"), expected)


def test_group_share_is_null_when_total_is_zero(spark):
    rows = [("a", 1), ("a", -1), (None, 3), (None, 1), (None, None)]
    df = frame(spark, "g string, v int", rows)
    assert_rows_equal(
        ranking.with_group_share(df, ["g"], "v", "share"),
        [
            ("a", 1, None),
            ("a", -1, None),
            (None, 3, 0.75),
            (None, 1, 0.25),
            (None, None, None),
        ],
    )


def test_skewed_duplicates_are_numbered_across_partitions(spark):
    df = frame(spark, "v string", [["hot"]] * 95 + [[None]] * 2 + [["once"]])
    numbered_df = sampling.with_copy_number(df, copies_per_task=10)
    assert_rows_equal(
        numbered_df,
        [("hot", n) for n in range(1, 96)] + [(None, 1), (None, 2), ("once", 1)],
    )
    partitions_df = numbered_df.selectExpr("v", "spark_partition_id()").distinct()
    assert Counter(value for value, _ in rows_of(partitions_df))["hot"] > 1


def test_multi_pass_sample_has_exact_size_and_is_unbiased(spark, monkeypatch):
    monkeypatch.setattr(sampling, "HISTOGRAM_BITS", 3)
    monkeypatch.setattr(sampling, "MAX_FINALISTS", 20)
    df = frame(
        spark, "v int", [[0]] * 1000 + [[n] for n in range(-500, 2001) if n] + [[None]]
    )
    marked_rows = rows_of(
        sampling.mark_sample(df, lambda n: n // 3, seed=1, eligible="v >= 0")
    )
    sampled = [value for value, is_sampled, _ in marked_rows if is_sampled]
    assert len(marked_rows) == 3501 and len(sampled) == 1000 and min(sampled) == 0
    assert 280 < sampled.count(0) < 390


@pytest.mark.parametrize("shape", ["path", "hub", "sparse"])
def test_connected_components_match_brute_force(spark, configure, capsys, shape):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng = random.Random(3)
    nodes = rng.sample(
        [f"{prefix}{n}" for prefix in ("a", "Z", "é", "🍦") for n in range(15)], 60
    )
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "hub": [(max(nodes), node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(35)] * 2,
    }[shape]
    result_df = connected_components(
        frame(spark, "a string, b string", [*edges, (None, nodes[0])])
    )
    roots = brute_force.find_component_roots(nodes, edges)
    assert_rows_equal(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )

    # A plan size estimate that compounds across iterations soon takes minutes to compute.
    result_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", capsys.readouterr().out)


@pytest.mark.parametrize("n_spread", [0, 12_000])
def test_kmeans_1d_matches_brute_force(spark, n_spread):
    values = [18.0, 18.0, 24.0, 11.5, 19.25, 22.0, 25.5, 26.0, 29.0, 14.0, 14.0, 21.0]
    values += [(14, 21, 28)[n % 3] + n / 2**14 for n in range(n_spread)]
    initial_centroids = [15, 21, 27, 90]
    df = frame(spark, "v double", [[value] for value in [*values, None]])
    centroids, counts = kmeans.fit_kmeans_1d(df, "v", initial_centroids)
    expected_centroids, expected_counts = brute_force.lloyd_kmeans(
        values, initial_centroids
    )
    assert list(centroids) == pytest.approx(expected_centroids)
    assert list(counts) == expected_counts and centroids[-1] == 90


def test_no_empty_clusters_when_points_share_a_grid_cell(spark):
    points = [(0.001 * n, 0.0) for n in range(1, 6)] + [(3.0, 3.0)] * 50 + [(None, 1.0)]
    df = frame(spark, "x double, y double", points)
    centroids = kmeans.fit_standardized(df, ["x", "y"], k=5, seed=0)
    clusters = rows_of(df.select(kmeans.nearest_centroid(["x", "y"], centroids)))
    assert {cluster for (cluster,) in clusters} == {1, 2, 3, 4, 5, None}


def fit_panel(spark, points):
    rows = [
        (unit, date(2026, 6, 1) + timedelta(days=day), x, y)
        for unit, day, x, y in points
    ]
    panel_df = frame(spark, "u int, d date, x double, y double", rows)
    return two_way_slope(panel_df, "u", "d", "x", "y")


def test_two_way_slope_on_sparse_disconnected_panel(spark):
    rng = np.random.default_rng(4)
    cells = [
        (unit, unit + day) for unit in (0, 1, 2, 3, 4, 20, 21) for day in (0, 1, 1, 2)
    ]
    xs = 25 + rng.normal(size=len(cells))
    points = [
        (u, d, x, 3 * x + 9 * u + d * d + rng.normal()) for (u, d), x in zip(cells, xs)
    ]
    fit = fit_panel(spark, [*points, (None, 0, 1.0, 1.0), (0, 0, None, 1.0)])
    assert fit == pytest.approx((28, 7, 11, brute_force.two_way_slope(points)))


@pytest.mark.parametrize(
    "cells",
    [
        [(0, day) for day in range(5)],
        [(unit, 0) for unit in range(5)],
        [(unit, day) for unit in range(4) for day in range(4) if unit + day != 3],
    ],
    ids=["one unit", "one day", "x is a sum of levels"],
)
def test_two_way_slope_is_none_when_x_is_collinear_with_fixed_effects(spark, cells):
    points = [(u, d, 20.1 + 0.7 * u + 0.3 * d * d, float(u * d % 3)) for u, d in cells]
    assert fit_panel(spark, points).slope is None
