"""Entry points that build staging tables and marts.

Tables are written to `warehouse_dir`, or to scratch storage if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotill.plans import marts, staging
from thermotill.plans.layers import Layers
from thermotill.storage.warehouse import Warehouse


def stage_sales(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage both sales feeds as one deduplicated, typed table, with outliers flagged and kept."""
    sales = staging.stage_sales(Layers(spark, input_dir).raw_sales)
    return Warehouse(spark, warehouse_dir).replace("staging.sales", sales)


def stage_weather(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw daily weather, cast to the types the marts expect."""
    weather = staging.stage_weather(Layers(spark, input_dir).raw_weather)
    return Warehouse(spark, warehouse_dir).replace("staging.weather", weather)


def mart_store_daily(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of daily sales per store, with weather and temperature band."""
    layers = Layers(spark, input_dir)
    mart = marts.store_daily(layers.sales_of(*marts.STORE_DAILY_FIELDS), layers.weather)
    return Warehouse(spark, warehouse_dir).replace("mart.store_daily", mart)


def mart_flavor_band(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of units and revenue per product, flavor and temperature band."""
    layers = Layers(spark, input_dir)
    mart = marts.flavor_band(layers.sales_of(*marts.FLAVOR_BAND_FIELDS), layers.weather)
    return Warehouse(spark, warehouse_dir).replace("mart.flavor_band", mart)


def mart_customers(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of each customer's favorite store, purchases, revenue and average ticket."""
    mart = marts.customers(Layers(spark, input_dir).sales_of(*marts.CUSTOMERS_FIELDS))
    return Warehouse(spark, warehouse_dir).replace("mart.customers", mart)


def enrich_with_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add daily weather and temperature band to staged sales, keeping unmatched sales."""
    layers = Layers(spark, input_dir)
    return marts.with_weather(layers.sales, layers.weather)
