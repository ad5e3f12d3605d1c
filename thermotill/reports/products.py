"""Product and flavor sales reports: overall, per store and per temperature band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions.picks import argmax_entry
from thermotill.operators.ranking import (
    order_by_score_desc,
    top_rows_per_group,
    with_group_share,
)


def top_per_band(flavor_band: DataFrame, n: int = 3) -> DataFrame:
    """Return the top n (product, flavor) pairs by units sold in each temperature band."""
    sort_order = order_by_score_desc("units", "product", "flavor")
    top_df = top_rows_per_group(flavor_band, ["temp_band"], sort_order, n, "band_rank")
    return top_df.select(
        "temp_band", "band_rank", "product", "flavor", "units", "revenue"
    )


def flavor_mix(flavor_band: DataFrame) -> DataFrame:
    """Return each (product, flavor) pair's share of units sold per temperature band."""
    units_df = flavor_band.select("temp_band", "product", "flavor", "units")
    return with_group_share(units_df, ["temp_band"], "units", "unit_share")


def product_mix(flavor_band: DataFrame) -> DataFrame:
    """Return each product's share of units sold per temperature band."""
    units_df = flavor_band.groupBy("temp_band", "product").agg(
        F.expr("sum(units) AS units")
    )
    return with_group_share(units_df, ["temp_band"], "units", "unit_share")


def top_flavor(sales: DataFrame) -> DataFrame:
    """Return the top flavor by units sold across all products."""
    units_df = sales.groupBy("flavor").agg(F.expr("sum(units) AS units"))
    return units_df.orderBy(*order_by_score_desc("units", "flavor")).limit(1)


def top_flavor_per_store(sales: DataFrame) -> DataFrame:
    """Return each store's top flavor by units sold."""
    return (
        sales.groupBy("store_id", "flavor")
        .agg(F.expr("sum(units) AS units"))
        .groupBy("store_id")
        .agg(argmax_entry("flavor", "units").alias("best"))
        .selectExpr("store_id", "best.key AS flavor", "best.score AS units")
    )
