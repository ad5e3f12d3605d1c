"""Customer reports: demographics, spending, payment methods and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.functions import money, quoting
from thermotill.functions.bands import Bands
from thermotill.functions.picks import argmax_entry
from thermotill.operators.ranking import order_by_score_desc, top_rows
from thermotill.storage import scratch

AGE_GROUPS = Bands(
    (25, 45, 65), ("under 25", "25-44", "45-64", "65 and over"), "unknown"
)


def top_customers_by_revenue(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n rows of the customer mart by revenue."""
    top_df = top_rows(
        customers, order_by_score_desc("revenue", "customer_id"), n, "revenue_rank"
    )
    return top_df.select("revenue_rank", *customers.columns)


def summarize_high_ticket_customers(
    customers: DataFrame, threshold: float = 50
) -> DataFrame:
    """Count customers with an average ticket above `threshold` and find their top favorite store."""
    return (
        customers.filter(f"avg_ticket > {quoting.double(threshold)}")
        .groupBy("favorite_store")
        .count()
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_customers"),
            argmax_entry("favorite_store", "count", "favorite_store IS NOT NULL").alias(
                "top"
            ),
        )
        .selectExpr(
            "n_customers",
            "top.key AS top_store",
            "coalesce(top.score, 0) AS n_top_store_customers",
        )
    )


def favorite_stores(sales: DataFrame) -> DataFrame:
    """Return each customer's favorite store, as in the mart, and its share of their purchases."""
    return (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "store_id")
        .count()
        .groupBy("customer_id")
        .agg(
            argmax_entry("store_id", "count")["key"].alias("favorite_store"),
            F.expr("count(*) AS n_stores"),
            F.expr("max(count) AS n_favorite_purchases"),
            F.expr("max(count) / sum(count) AS favorite_share"),
        )
    )


def ticket_per_store(sales: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue and average ticket per identified customer and store."""
    by_customer_store = sales.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", "store_id"
    )
    return by_customer_store.agg(
        F.expr("count(*) AS n_purchases"), *_spending_aggregates()
    )


def ticket_per_payment(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and average ticket per payment method."""
    return sales.groupBy("payment_method").agg(
        F.expr("count(*) AS n_transactions"), *_spending_aggregates()
    )


def demographic_mix(
    sales_with_weather: DataFrame, age_groups: Bands = AGE_GROUPS
) -> DataFrame:
    """Aggregate sales by age group, gender and temperature band, using the age on each sale."""
    age_group = age_groups.of("customer_age").alias("age_group")
    return sales_with_weather.groupBy(age_group, "customer_gender", "temp_band").agg(
        F.expr("count(*) AS n_transactions"),
        F.expr("count(DISTINCT customer_id) AS n_customers"),
        *_spending_aggregates(),
    )


def _spending_aggregates() -> list[Column]:
    return [
        money.total("revenue").alias("revenue"),
        money.mean("revenue").alias("avg_ticket"),
    ]


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention by first-purchase cohort, through the last week in the data.

    Weeks start on Monday. Each customer's array holds one entry per active week, and the final
    steps process one row per pair of weeks, so both are bounded by the date range.
    """
    customer_weeks_df = (
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id", F.trunc("sale_date", "week").alias("week"))
        .agg(F.sum(money.cents("revenue")).alias("cents"))
        .groupBy("customer_id")
        .agg(
            F.expr("min(week) AS cohort_week"),
            F.expr("collect_list(struct(week, cents)) weeks"),
        )
        .selectExpr("cohort_week", "inline(weeks)")
    )
    activity_df = scratch.checkpoint(
        customer_weeks_df.groupBy("cohort_week", "week").agg(
            F.expr("count(*) AS n_active"),
            money.from_cents("sum(cents)").alias("revenue"),
        )
    )
    last_week = F.lit(activity_df.agg(F.max("week")).first()[0]).cast("date")
    cohorts_df = activity_df.filter("week = cohort_week").select(
        "cohort_week",
        F.expr("n_active AS n_cohort"),
        F.explode(F.sequence("week", last_week, F.expr("INTERVAL 7 DAYS"))).alias(
            "week"
        ),
    )
    return cohorts_df.join(activity_df, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) DIV 7) AS weeks_since",
        "n_cohort",
        "coalesce(n_active, 0) AS n_active",
        "coalesce(n_active, 0) / n_cohort AS retention",
        "revenue",
    )
