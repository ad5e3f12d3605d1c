"""Check that incremental merges match a full rebuild regardless of batching, failures or retries."""

from __future__ import annotations

import pytest

from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import AFTER_COMMIT, AFTER_WRITE
from tests.samples import RUN_DATES, sale
from tests.test_scale import event_log, count_io_rows
from thermotill.incremental import marts, sales, sql, weather
from thermotill.plans import sql as rebuilt
from thermotill.plans.layers import Layers
from thermotill.plans.queries import mart_store_daily
from thermotill.plans.staging import stage_sales
from thermotill.sources.tables import read_table
from thermotill.storage.table import Table


@pytest.fixture
def layers(spark, awkward) -> Layers:
    return Layers(spark, awkward)


@pytest.mark.parametrize("name", ["store_daily", "customers"])
def test_merge_is_idempotent_across_failures_and_retries(
    warehouse, layers, awkward, stop_once, name
):
    mart, expected_sql = {
        "store_daily": (
            marts.store_daily(warehouse, layers.weather),
            rebuilt.MART_STORE_DAILY,
        ),
        "customers": (marts.customers(warehouse), rebuilt.MART_CUSTOMERS),
    }[name]
    recent_df = stage_sales(layers.raw_feed("recent"))
    cones_df = recent_df.filter("product = 'Cone'")
    others_df = recent_df.filter("NOT product <=> 'Cone'")
    mart.start(stage_sales(layers.raw_feed("history")))

    for failure_point in (AFTER_WRITE, AFTER_COMMIT):
        stop_once(*failure_point)
        with pytest.raises(InterruptedError):
            mart.merge(cones_df, "cones")
    changes = rows_of(mart.merge(cones_df, "cones"))
    mart.merge(others_df, "others")
    assert_rows_equal(mart.merge(cones_df, "cones"), changes)
    assert_matches_sql(mart.table.read(), expected_sql, awkward)
    with pytest.raises(ValueError, match="already merged with other sales"):
        mart.merge(others_df, "cones")


def test_late_arriving_sale_writes_only_affected_rows(
    spark, warehouse, layers, tmp_path
):
    mart = marts.store_daily(warehouse, layers.weather)
    mart.start(layers.sales)
    late_df = stage_sales(
        samples.make_raw_sales_df(spark, [sale(sale_date="2026-08-04")])
    )
    with event_log(spark, tmp_path) as events:
        mart.merge(late_df, "late")
    assert count_io_rows(events)[1] < 10 < mart.table.read().count() / 20


def test_merge_rejects_stale_state_after_mart_rebuild(warehouse, layers):
    mart = marts.customers(warehouse)
    mart.start(layers.sales.limit(5))
    warehouse.replace("mart.customers", layers.customers)
    with pytest.raises(FileNotFoundError, match="not started"):
        mart.merge(layers.sales, "more")


def test_append_deduplicates_across_batches(warehouse, layers, awkward):
    recent_df = layers.raw_feed("recent")
    for batch_df in (
        layers.raw_feed("history"),
        recent_df.filter("product = 'Cone'"),
        recent_df,
    ):
        assert not sales.append_new(warehouse, batch_df).isEmpty()
    assert sales.append_new(warehouse, recent_df).isEmpty()
    expected_sql = f"{rebuilt.feed_sql('history')} UNION {rebuilt.feed_sql('recent')}"
    assert_matches_sql(warehouse.read(sales.DISTINCT_SALES), expected_sql, awkward)


def test_incremental_weather_upserts_match_single_batch(
    spark, warehouse, layers, awkward, stop_once
):
    responses_df = read_table(spark, awkward, "weather_responses")
    batches = [
        responses_df.filter(f"run_date = DATE'{run_date}'") for run_date in RUN_DATES
    ]
    weather.start(warehouse, layers.weather)
    stop_once(*AFTER_WRITE)
    with pytest.raises(InterruptedError):
        weather.upsert(warehouse, batches[0])
    for batch_df in [*batches, batches[1]]:
        stored_df = weather.upsert(warehouse, batch_df)
    assert_matches_sql(stored_df, sql.UPSERT_WEATHER, awkward)


def test_band_update_matches_rebuild_from_revised_weather(
    spark, warehouse, layers, awkward
):
    mart_store_daily(spark, awkward, warehouse.root)
    weather.start(warehouse, layers.weather)
    revised_df = weather.upsert(
        warehouse, read_table(spark, awkward, "weather_responses")
    )
    assert not weather.update_temperature_bands(warehouse, revised_df).isEmpty()
    assert weather.update_temperature_bands(warehouse, revised_df).isEmpty()
    expected_sql = rebuilt.MART_STORE_DAILY.replace(
        rebuilt.STAGE_WEATHER, sql.UPSERT_WEATHER
    )
    assert_matches_sql(warehouse.read("mart.store_daily"), expected_sql, awkward)
