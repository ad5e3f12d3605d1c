"""Entry points that run an initial load of a table and then apply an incremental update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermotill.incremental import marts, sales, weather
from thermotill.incremental.warehouse import merge_load, merge_report, initialize_marts
from thermotill.plans import staging
from thermotill.plans.layers import Layers
from thermotill.plans.marts import CUSTOMERS_FIELDS, STORE_DAILY_FIELDS
from thermotill.plans.queries import mart_store_daily
from thermotill.session import run_concurrently
from thermotill.sources.tables import read_table
from thermotill.storage.warehouse import Warehouse


def merge_store_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the recent feed, with its late-arriving sales, into a daily mart built from history."""
    layers = Layers(spark, source_dir)
    mart = marts.store_daily(Warehouse(spark, warehouse_dir), layers.weather)
    return _merge_recent(mart, layers, STORE_DAILY_FIELDS)


def merge_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the recent feed into a customer mart built from history.

    The result includes each customer's previous favorite store.
    """
    mart = marts.customers(Warehouse(spark, warehouse_dir))
    return _merge_recent(mart, Layers(spark, source_dir), CUSTOMERS_FIELDS)


def append_new_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the history feed, then append and return the recent rows not already stored."""
    layers = Layers(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales.append_new(warehouse, layers.raw_feed("history"))
    return sales.append_new(warehouse, layers.raw_feed("recent"))


def upsert_weather(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all valid weather responses into the snapshot, even from partially failed runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    weather.start(warehouse, Layers(spark, source_dir).weather)
    return weather.upsert(warehouse, read_table(spark, source_dir, "weather_responses"))


def reband_revised_weather(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply revised weather to the daily mart and return the store-days whose band changed."""
    warehouse = Warehouse(spark, warehouse_dir)
    _, revised_weather = run_concurrently(
        spark,
        lambda: mart_store_daily(spark, source_dir, warehouse.root),
        lambda: upsert_weather(spark, source_dir, warehouse.root),
    )
    return weather.update_temperature_bands(warehouse, revised_weather)


def _merge_recent(
    mart: marts.IncrementalMart, layers: Layers, fields: Sequence[str]
) -> DataFrame:
    mart.start(staging.stage_sales(layers.raw_feed("history"), fields))
    changes = mart.merge(
        staging.stage_sales(layers.raw_feed("recent"), fields), load="recent"
    )
    return mart.annotated(changes)
