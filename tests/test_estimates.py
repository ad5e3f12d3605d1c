"""Test sketches and samples against their error bounds, and store groups against brute force."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests import brute_force
from tests.compare import assert_rows_equal, fetch, rows_of
from tests.samples import frame
from thermotill.plans.sql import ENRICH_WITH_WEATHER, MART_STORE_DAILY, STAGE_SALES
from thermotill.reports import queries, sketches


def assert_frequent(actual, purchases) -> None:
    counts = Counter(purchases)
    totals = Counter(store for store, _ in purchases)
    estimates = {
        (store, customer): metrics for store, customer, *metrics in rows_of(actual)
    }
    for pair, n in counts.items():
        if pair in estimates:
            total, estimate = estimates.pop(pair)
            assert total == totals[pair[0]]
            assert n >= 0.04 * total and abs(estimate - n) <= 0.01 * total
        else:
            assert n < 0.05 * totals[pair[0]]
    assert not estimates


def test_approx_reach_is_close_to_exact_distinct_count(spark, any_source):
    exact_counts = {}
    for scope, member in (("store", "store_id"), ("city", "city"), ("chain", "'all'")):
        count_sql = f"SELECT {member}, count(*), count(DISTINCT customer_id) FROM ({STAGE_SALES})"
        for name, *counts in fetch(any_source, f"{count_sql} GROUP BY ALL"):
            exact_counts[scope, name] = counts
    actual = queries.approx_customer_reach(spark, any_source)
    for scope, member, n_sales, estimate in rows_of(actual):
        exact_sales, exact_customers = exact_counts.pop((scope, member))
        assert n_sales == exact_sales
        assert abs(estimate - exact_customers) <= 0.05 * exact_customers
    assert not exact_counts


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_source):
    revenues_sql = f"""SELECT store_id, temp_band, list(revenue ORDER BY revenue)
        FROM ({ENRICH_WITH_WEATHER}) WHERE revenue IS NOT NULL GROUP BY ALL"""
    groups = {
        (store, band): values for store, band, values in fetch(any_source, revenues_sql)
    }
    for store, band, n, *estimates in rows_of(
        queries.approx_ticket_quantiles(spark, any_source)
    ):
        values = groups.pop((store, band))
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * n + 1) <= quantile * n <= max_rank + (0.005 * n + 1)
            )
    assert not groups


def test_frequent_customers_are_within_error_bounds(spark, any_source):
    query = f"SELECT store_id, customer_id FROM ({STAGE_SALES}) WHERE store_id || customer_id <> ''"
    assert_frequent(
        queries.approx_frequent_customers(spark, any_source), fetch(any_source, query)
    )


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    customers = (
        [f"once {n}" for n in range(18_201)] + ["at 5%"] * 1000 + ["under 4%"] * 799
    )
    purchases = [("S", customer) for customer in customers]
    sales_df = frame(
        spark, "store_id string, customer_id string", purchases
    ).repartition(3)
    assert_frequent(sketches.frequent_customers(sales_df), purchases)


def test_sampling_keeps_all_rows_of_small_bands(spark, awkward):
    sample_df = queries.sample_scatter_points(spark, awkward).drop(
        "temp_band", "n_band_days"
    )
    assert_rows_equal(
        sample_df, rows_of(queries.revenue_vs_temperature(spark, awkward))
    )


def test_catchment_groups_match_brute_force(spark, any_source):
    visits_sql = f"""SELECT store_id, customer_id, count(DISTINCT sale_date)
        FROM ({STAGE_SALES}) WHERE store_id IS NOT NULL GROUP BY ALL"""
    regulars = defaultdict(set)
    for store, customer, n_days in fetch(any_source, visits_sql):
        regulars[store].update([customer] if customer and n_days > 1 else [])
    edges = [(a, b) for a in regulars for b in regulars if regulars[a] & regulars[b]]
    roots = brute_force.find_component_roots(regulars, edges)
    sizes = Counter(roots.values())
    assert_rows_equal(
        queries.store_catchment_groups(spark, any_source),
        [
            (store, root, sizes[root], len(regulars[store]))
            for store, root in roots.items()
        ],
    )
