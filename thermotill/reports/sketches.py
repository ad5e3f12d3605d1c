"""Approximate aggregates using sketches: mergeable summaries of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.plans import marts

# 2^13 HyperLogLog registers give a standard error of about 1.2%. Low-cardinality sketches stay
# small.
HLL_PRECISION = 13


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of customer IDs per store-day."""
    return sales.groupBy(*marts.STORE_DAY).agg(
        F.expr("count(*) AS n_transactions"),
        F.expr(f"hll_sketch_agg(customer_id, {HLL_PRECISION}) AS customers"),
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per store, per city and chain-wide.

    Filter the sketches by date first to get the reach for a specific period.
    """
    merge_exprs = [
        F.expr("coalesce(sum(n_transactions), 0) AS n_transactions"),
        F.expr("hll_union_agg(customers, true) AS customers"),
    ]
    by_store = sketches.groupBy("store_id", "city").agg(*merge_exprs)
    by_scope = (
        by_store.withColumnRenamed("store_id", "store")
        .unpivot(["n_transactions", "customers"], ["store", "city"], "scope", "member")
        .groupBy("scope", "member")
        .agg(*merge_exprs)
    )
    chain_total = by_store.agg(*merge_exprs).selectExpr(
        "'chain' AS scope", "'all' AS member", "*"
    )
    return by_scope.unionByName(chain_total).selectExpr(
        "* EXCEPT (customers)", "hll_sketch_estimate(customers) AS approx_customers"
    )


def ticket_quantiles(
    sales_with_weather: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of revenue per sale for each store and band."""
    quantiles = f"approx_percentile(revenue, array(0.5, 0.9, 0.99), {math.ceil(1 / rank_error)})"
    return (
        sales_with_weather.groupBy("store_id", "temp_band")
        .agg(F.expr("count(revenue) AS n_sales"), F.expr(f"{quantiles} AS at"))
        .filter("n_sales > 0")
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def frequent_customers(
    sales: DataFrame, share: float = 0.05, error: float = 0.01
) -> DataFrame:
    """Find customers with at least `share` of a store's purchases, ignoring null customer IDs.

    Counts come from a frequent-items sketch per store and are off by less than `error / 2` times
    the store's purchase count. All customers at or above `share` are therefore returned, and none
    below `share - error`.
    """
    max_items_tracked = math.ceil(8 / error)
    top_k = math.ceil(1 / (share - error))
    return (
        sales.filter("store_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            F.expr("count(*) AS n_store_sales"),
            F.expr(
                f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS leaders"
            ),
        )
        .selectExpr("store_id", "n_store_sales", "inline(leaders)")
        .filter(f"count >= n_store_sales * {quoting.double(share - error / 2)}")
        .selectExpr(
            "store_id",
            "item AS customer_id",
            "n_store_sales",
            "count AS approx_purchases",
        )
    )
