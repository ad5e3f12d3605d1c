"""Incremental updates of the weather table and daily mart from new and revised readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.fields import READINGS
from thermotill.operators.joins import filter_by_batch_keys
from thermotill.plans import marts
from thermotill.plans.staging import WEATHER_KEY
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse
from thermotill.weather.revisions import extract_daily_readings, latest_readings

REVISED_WEATHER = "staging.revised_weather"


def start(warehouse: Warehouse, weather: DataFrame) -> None:
    """Initialize `staging.revised_weather` from staged weather, with a null `last_run_date`."""
    warehouse.replace(
        REVISED_WEATHER, weather.selectExpr("*", "date(NULL) AS last_run_date")
    )


def upsert(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the valid responses from any number of runs and return the updated table.

    New days are inserted, and non-null readings overwrite existing ones. All runs are applied in
    a single write of the affected days. A run older than a day's `last_run_date` can only fill
    that day's null readings, so replays are idempotent.
    """
    table = warehouse.table(REVISED_WEATHER)
    incoming = scratch.materialize(extract_daily_readings(responses))
    existing = filter_by_batch_keys(table.read(), incoming, WEATHER_KEY)
    readings = existing.withColumnRenamed("last_run_date", "run_date").unionByName(
        incoming
    )
    table.upsert(
        latest_readings(readings, "coalesce(run_date, DATE'0001-01-01')"), WEATHER_KEY
    )
    return table.read()


def update_temperature_bands(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    """Give the rows of `mart.store_daily` these readings, and list those that change band.

    Sales are not read, and only the rows with a changed reading are written.
    """
    mart = warehouse.table("mart.store_daily")
    existing = mart.read()
    renames = {name: f"old_{name}" for name in READINGS} | {"temp_band": "old_band"}
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM {renames[name]}" for name in READINGS
    )
    joined = marts.with_weather(existing.withColumnsRenamed(renames), weather)
    revised = scratch.materialize(joined.filter(f"has_weather AND ({has_changed})"))
    mart.upsert(revised.select(*existing.columns), marts.STORE_DAY)
    return revised.filter("temp_band != old_band").select(
        *marts.STORE_DAY,
        "revenue",
        "old_temp_max_c",
        F.expr("temp_max_c AS new_temp_max_c"),
        "old_band",
        F.expr("temp_band AS new_band"),
    )
