"""Entry points that run a streaming query over all available input and return its output table.

When called again with the same `warehouse_dir`, they process only files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from thermotill.plans.layers import Layers
from thermotill.sources.tables import read_table
from thermotill.storage.warehouse import Warehouse
from thermotill.streaming import marts, sales
from thermotill.streaming.runner import Streams


def stream_stage_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile, deduplicate, cast and flag incoming sales from both feeds."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(sales.stage_sales(streams), sales.SALES)


def stream_suspect_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming sale with an implausibly high unit count."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(sales.alert_on_suspects(streams), sales.ALERTS)


def stream_store_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily store and weather mart, including late-arriving sales."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    query = marts.store_daily(streams, Layers(spark, source_dir).weather)
    return streams.result(query, marts.STORE_DAILY)


def stream_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's totals and favorite store."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(marts.customers(streams), marts.CUSTOMERS)


def stream_rolling_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each store's rolling seven-day sales."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(marts.rolling_revenue(streams), marts.ROLLING_REVENUE)


def stream_weather_latest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest weather per city and day, even when runs arrive out of order."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(marts.latest_weather(streams), marts.WEATHER)


def stream_flavor_band(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the flavor and temperature mart from the sales and weather streams."""
    streams = Streams(source_dir, Warehouse(spark, warehouse_dir))
    return streams.result(marts.flavor_band(streams), marts.FLAVOR_BAND)
