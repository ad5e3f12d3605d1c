"""Audits of data quality issues that staging deliberately retains, for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.fields import FIELDS
from thermotill.functions import money
from thermotill.functions.picks import argmax_entry
from thermotill.operators.screening import split_duplicate_candidates
from thermotill.plans import staging

CUSTOMER_ATTRIBUTES = ("customer_name", "customer_age", "customer_gender")


def find_surviving_duplicates(raw: DataFrame) -> DataFrame:
    """Find sales staged more than once because they appear in both feeds or differ in formatting."""
    casts = staging.typed_columns()
    _, candidates_df = split_duplicate_candidates(
        raw, [casts.get(field, F.col(field)) for field in FIELDS]
    )
    return (
        staging.cast_sales(candidates_df.distinct())
        .groupBy(*FIELDS)
        .agg(
            F.expr("count_if(feed = 'history') AS n_history"),
            F.expr("count_if(feed = 'recent') AS n_recent"),
        )
        .filter("n_history + n_recent > 1")
    )


def find_revenue_mismatches(sales: DataFrame) -> DataFrame:
    """Find sales whose revenue differs from units times price, even by one cent.

    Spark pushes the filter below the staging shuffle. `IS TRUE` keeps it from also inferring a null
    check, which would evaluate both sides a second time.
    """
    return (
        sales.withColumns(
            {
                "expected": money.line_total("units", "unit_price"),
                "paid": money.cents("revenue"),
            }
        )
        .filter("(paid != expected * 100) IS TRUE")
        .selectExpr(
            *(
                "sale_date",
                "store_id",
                "customer_id",
                "product",
                "units",
                "unit_price",
                "revenue",
            ),
            "CAST(expected AS DOUBLE) AS expected_revenue",
            "CAST(paid * 0.01 - expected AS DOUBLE) AS difference",
        )
    )


def find_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Find customers whose name, age or gender varies across sales, with the most frequent value."""
    value_counts_df = (
        sales.filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            *(f"string({name}) AS {name}" for name in CUSTOMER_ATTRIBUTES),
        )
        .unpivot("customer_id", list(CUSTOMER_ATTRIBUTES), "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("customer_id", "field_name", "value")
        .count()
    )
    return (
        value_counts_df.groupBy("customer_id", "field_name")
        .agg(
            F.expr("count(*) AS n_values"),
            argmax_entry("value", "count").alias("commonest"),
        )
        .filter("n_values > 1")
        .selectExpr(
            "customer_id",
            "field_name",
            "n_values",
            "commonest.key AS commonest_value",
            "commonest.score AS n_commonest",
        )
    )


def find_trading_gaps(sales: DataFrame) -> DataFrame:
    """Find date ranges with no sales between a store's trading days.

    The store was closed or an export is missing; either way the daily mart has no rows for those
    dates. Each store's window partition holds at most one row per calendar day.
    """
    store_days_df = sales.select("store_id", "sale_date").dropna().distinct()
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    gaps_df = store_days_df.withColumn("before", previous_date).selectExpr(
        "store_id",
        "date_add(before, 1) AS first_missing_day",
        "date_sub(sale_date, 1) AS last_missing_day",
        "datediff(sale_date, before) - 1 AS n_days",
    )
    return gaps_df.filter("n_days > 0")
