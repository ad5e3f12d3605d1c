"""Store and city reports. Most read staged sales, as distinct customer counts are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions import money
from thermotill.operators.components import connected_components
from thermotill.operators.joins import null_safe_join
from thermotill.operators.ranking import rank_distinct_scores
from thermotill.session import run_concurrently
from thermotill.storage import scratch


def city_revenue(sales: DataFrame) -> DataFrame:
    """Return total revenue per city. Accepts sales or daily mart rows, with the same result."""
    return sales.groupBy("city").agg(money.total("revenue").alias("revenue"))


def rank_comparison(sales: DataFrame) -> DataFrame:
    """Rank stores by revenue and by revenue per transaction. Ties share a rank.

    Accepts sales or daily mart rows, with the same result.
    """
    count_sql = (
        "sum(n_transactions)" if "n_transactions" in sales.columns else "count(*)"
    )
    ticket_sql = (
        "round(cents::DECIMAL(19, 0) * 0.01 / n_transactions::DECIMAL(15, 0), 6)"
    )
    stores = scratch.checkpoint(
        sales.groupBy("store_id")
        .agg(
            F.expr(f"{count_sql} AS n_transactions"),
            F.sum(money.cents("revenue")).alias("cents"),
        )
        .select(
            "store_id",
            "n_transactions",
            money.from_cents("cents").alias("revenue"),
            F.expr(f"CAST({ticket_sql} AS DOUBLE) AS ticket"),
        )
    )
    revenue_ranks, ticket_ranks = run_concurrently(
        sales.sparkSession,
        lambda: rank_distinct_scores(stores, "revenue", "revenue_rank"),
        lambda: rank_distinct_scores(stores, "ticket", "ticket_rank"),
    )
    return (
        stores.join(revenue_ranks, "revenue", "left")
        .join(ticket_ranks, "ticket", "left")
        .selectExpr(*stores.columns, "int(revenue_rank)", "int(ticket_rank)")
    )


def loyalty(sales: DataFrame) -> DataFrame:
    """Return each store's transactions per distinct customer over the whole period."""
    return (
        sales.groupBy("store_id")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("count(DISTINCT customer_id) AS n_customers"),
        )
        .withColumn("loyalty", F.try_divide("n_transactions", "n_customers"))
    )


def repeat_visit_stats(sales: DataFrame) -> DataFrame:
    """Return each store's repeat customer count and mean and median days between visits.

    The exact median is computed from a histogram of the gaps, so window partition sizes are
    bounded by the date range: each holds either a customer's visit dates at a store or a store's
    distinct gap lengths.
    """
    visit_key = ["store_id", "customer_id", "sale_date"]
    visit_window = Window.partitionBy("store_id", "customer_id").orderBy("sale_date")
    gaps = sales.select(*visit_key).dropna().distinct()
    gaps = gaps.select(
        "store_id",
        F.row_number().over(visit_window).alias("visit_no"),
        F.datediff("sale_date", F.lag("sale_date").over(visit_window)).alias("gap"),
    )
    store_window = Window.partitionBy("store_id")
    histogram = (
        gaps.groupBy("store_id", "gap")
        .agg(
            F.expr("count(gap) AS n_gaps"),
            F.expr("count_if(visit_no = 1) AS n_first"),
            F.expr("count_if(visit_no = 2) AS n_second"),
        )
        .withColumns(
            {
                "n_up_to": F.sum("n_gaps").over(store_window.orderBy("gap")),
                "n_all": F.sum("n_gaps").over(store_window),
            }
        )
    )
    lower_median = "min(gap) FILTER (WHERE 2 * n_up_to >= n_all)"
    upper_median = "min(gap) FILTER (WHERE 2 * n_up_to > n_all)"
    return histogram.groupBy("store_id").agg(
        F.expr("sum(n_first) AS n_customers"),
        F.expr("sum(n_second) AS n_returning"),
        F.expr("try_divide(sum(gap * n_gaps), sum(n_gaps)) AS avg_gap_days"),
        F.expr(f"({lower_median} + {upper_median}) / 2D AS median_gap_days"),
    )


def catchment_groups(sales: DataFrame) -> DataFrame:
    """Group stores that share repeat customers, directly or transitively.

    A repeat customer has purchased at a store on two or more days. Each one adds an edge from each
    of their stores to the one with the lowest ID. This gives the same connected components as
    linking all pairs, with only one edge per store.
    """
    store_customers = scratch.checkpoint(
        sales.filter("store_id IS NOT NULL")
        .groupBy("store_id", "customer_id")
        .agg(
            F.expr(
                "min(sale_date) < max(sale_date) AND customer_id IS NOT NULL AS is_regular"
            )
        )
    )
    repeat_customers = store_customers.filter("is_regular")
    hub_stores = (
        repeat_customers.groupBy("customer_id")
        .agg(F.expr("min(store_id) AS home"), F.expr("count(*) AS n_stores"))
        .filter("n_stores > 1")
    )
    edges = null_safe_join(repeat_customers, hub_stores, ["customer_id"]).select(
        "store_id", "home"
    )
    components = connected_components(edges).toDF("store_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.expr("count(*) + 1 AS n_stores"))
    stores = (
        store_customers.groupBy("store_id")
        .agg(F.expr("count_if(is_regular) AS n_regulars"))
        .join(components, "store_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "store_id"))
    )
    return null_safe_join(stores, group_sizes, ["group_id"], "left").selectExpr(
        "store_id", "group_id", "coalesce(n_stores, 1) AS n_stores", "n_regulars"
    )
