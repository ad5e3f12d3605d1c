"""Streams that maintain one current row per key: the marts, rolling sales and latest weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotill.fields import READINGS
from thermotill.functions import money
from thermotill.incremental import marts as merging
from thermotill.incremental.warehouse import merge_exports, initialize_empty_warehouse
from thermotill.ingest.aliases import aliases_in_use
from thermotill.operators.conform import stack
from thermotill.operators.joins import filter_by_batch_keys
from thermotill.plans import marts, staging
from thermotill.sources import landing
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse
from thermotill.streaming import store_days
from thermotill.streaming.runner import Streams
from thermotill.streaming.sales import read_raw_stream, staged
from thermotill.weather.revisions import extract_daily_readings, latest_readings

STORE_DAILY = "live.store_daily"
CUSTOMERS = "live.customers"
ROLLING_REVENUE = "live.rolling_revenue"
FLAVOR_BAND = "live.flavor_band"
WEATHER = "live.weather"


def store_daily(streams: Streams, weather: DataFrame) -> StreamingQuery:
    """Start the daily mart stream with static weather data. See `store_days` for state handling."""
    totals = store_days.running_totals(streams, STORE_DAILY)
    return streams.upsert(
        totals,
        STORE_DAILY,
        marts.STORE_DAY,
        lambda df: marts.build_store_daily_mart(df, weather),
    )


def customers(streams: Streams) -> StreamingQuery:
    """Start the customer mart stream. State holds customer totals and per-store purchase counts."""
    # `mode` ignores nulls and breaks ties by lowest value, so encode null as a sentinel that
    # sorts last.
    favorite_store = F.mode(F.expr("nvl('0' || store_id, '1')"), deterministic=True)
    totals = (
        staged(read_raw_stream(streams).filter("customer_id IS NOT NULL"))
        .groupBy("customer_id")
        .agg(
            *marts.sales_aggregates(),
            marts.any_customer_name(),
            favorite_store.alias("named"),
        )
        .withColumn("favorite", F.expr("struct(substr(nullif(named, '1'), 2) AS key)"))
    )
    return streams.upsert(
        totals.select(*marts.customer_columns()), CUSTOMERS, ["customer_id"]
    )


def rolling_revenue(streams: Streams, n_days: int = 7) -> StreamingQuery:
    """Maintain each store's sales totals for the `n_days` calendar days ending on `last_day`."""
    totals = (
        staged(read_raw_stream(streams).filter("store_id IS NOT NULL"))
        .selectExpr("*", f"explode(sequence(0, {n_days - 1})) AS days_ahead")
        .filter("sale_date IS NOT NULL")
        .groupBy("store_id", F.expr("date_add(sale_date, days_ahead) AS last_day"))
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("sum(units) AS units"),
            money.total("revenue").alias("revenue"),
        )
    )
    return streams.upsert(totals, ROLLING_REVENUE, ["store_id", "last_day"])


def latest_weather(streams: Streams) -> StreamingQuery:
    """Maintain the latest readings per city and day, even when responses arrive out of order."""
    latest = latest_readings(extract_daily_readings(streams.read("weather_responses")))
    return streams.upsert(latest, WEATHER, staging.WEATHER_KEY)


def flavor_band(streams: Streams) -> StreamingQuery:
    """Start the flavor mart stream. A day's weather may arrive before or long after its sales.

    A stream-stream join could not retract a sale that defaulted to the hottest band because its
    weather was missing. Instead, the mart's running totals are stored along with the totals of
    city-days still pending weather. When it arrives, only those move to their correct band.
    """
    mart = streams.warehouse.table(FLAVOR_BAND)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{mart.name}:batch"
        with streams.warehouse.together():
            if batch_id > mart.manifest.entries().get(last_batch_key, -1):
                _update_flavor_band_mart(streams.warehouse, batch_df)
                mart.manifest.update({last_batch_key: batch_id})

    sales = staged(read_raw_stream(streams)).selectExpr(
        *marts.FLAVOR_DAY, "units", "revenue", "false AS is_weather"
    )
    weather = staging.stage_weather(streams.read("weather_snapshot"))
    weather = weather.dropDuplicates(list(staging.WEATHER_KEY)).selectExpr(
        "weather_date AS sale_date", "city", *READINGS, "true AS is_weather"
    )
    events = sales.unionByName(weather, allowMissingColumns=True)
    return streams.for_each_batch(events, FLAVOR_BAND, process_batch)


def start_warehouse_stream(
    streams: Streams, alias_table: DataFrame, raw_weather: DataFrame
) -> StreamingQuery:
    """Start a stream that merges store exports into staging and all three marts.

    Exports may be incomplete, malformed or redelivered. The first micro-batch replaces the tables,
    and each micro-batch updates all of them atomically.
    """

    def process_batch(files: DataFrame, batch_id: int) -> None:
        with streams.warehouse.together():
            if batch_id == 0:
                initialize_empty_warehouse(streams.warehouse, raw_weather)
            aliases = aliases_in_use(alias_table, landing.headers(files))
            merge_exports(streams.warehouse, files, aliases)

    return streams.for_each_batch(
        streams.read("sales_files"), "staging.sales", process_batch
    )


def _update_flavor_band_mart(warehouse: Warehouse, batch_df: DataFrame) -> None:
    weather = batch_df.filter("is_weather").selectExpr(
        "city", "sale_date AS weather_date", *READINGS
    )
    sales = batch_df.filter("NOT is_weather").drop(*READINGS)
    incremental_mart = merging.flavor_band(warehouse, weather, FLAVOR_BAND)
    mart = incremental_mart.table
    if not mart.exists():
        incremental_mart.start(sales.limit(0))

    weather_state = mart.companion("weather", "weather_date")
    pending_totals = mart.companion("waiting", "sale_date")
    corrections = []
    if not (weather_state.exists() and weather.isEmpty()):
        weather_state.append(weather)
        if pending_totals.exists():
            matched = filter_by_batch_keys(
                pending_totals.read(),
                batch_df.filter("is_weather"),
                ["city", "sale_date"],
            )
            defaulted = marts.with_weather(matched, weather.limit(0))
            corrections = [
                marts.with_weather(matched, weather),
                merging.negate_totals(defaulted),
            ]

    dates = sales.selectExpr("sale_date AS weather_date")
    totals = merging.running_totals(sales, marts.FLAVOR_DAY)
    enriched = marts.with_weather(
        totals, filter_by_batch_keys(weather_state.read(), dates, dates.columns)
    )
    with scratch.held(mart.spark, stack([enriched, *corrections])) as changes:
        unmatched = changes.filter("NOT has_weather AND n_transactions > 0")
        pending_totals.append(unmatched.select(totals.columns))
        incremental_mart.add(changes, may_empty=bool(corrections))
