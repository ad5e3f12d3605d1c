"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import AFTER_COMMIT, AFTER_WRITE
from tests.samples import add_file, sale
from tests.test_scale import event_log, count_io_rows
from thermotill.ingest.sql import STAGED_EXPORTS
from thermotill.plans import sql as rebuilt
from thermotill.plans.layers import Layers
from thermotill.plans.queries import mart_store_daily
from thermotill.sources.tables import read_table
from thermotill.streaming import marts, queries, sales, sql
from thermotill.streaming.runner import Streams

STREAMS = {
    sales.LANDED_LINES: (sales.ingest_files, sql.STREAM_FILE_INGEST),
    sales.SALES: (sales.stage_sales, sql.STREAM_STAGE_SALES),
    sales.ALERTS: (sales.alert_on_suspects, sql.STREAM_SUSPECT_ALERTS),
    marts.STORE_DAILY: (marts.store_daily, sql.STREAM_STORE_DAILY),
    marts.CUSTOMERS: (marts.customers, sql.STREAM_CUSTOMERS),
    marts.ROLLING_REVENUE: (marts.rolling_revenue, sql.STREAM_ROLLING_REVENUE),
    marts.WEATHER: (marts.latest_weather, sql.STREAM_WEATHER_LATEST),
    marts.FLAVOR_BAND: (marts.flavor_band, sql.STREAM_FLAVOR_BAND),
}


def add_source_files(source: Path, tables: dict[str, list]) -> None:
    for name, rows in tables.items():
        add_file(source, name, rows)


def delete_last_commit(runner: Streams, table: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(runner.warehouse.work_folder(f"streams/{table}"), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_non_skewed_store_day_uses_single_state_row(
    spark, warehouse, awkward, tmp_path
):
    source = tmp_path / "source"
    records = [sale(customer_id=f"C{n}") for n in range(100)]
    add_file(
        source, "sales_history", samples.feeds(records + records[:9])["sales_history"]
    )
    runner = Streams(str(source), warehouse)
    query = marts.store_daily(runner, Layers(spark, awkward).weather)
    mart_df = runner.result(query, marts.STORE_DAILY)
    assert_rows_equal(mart_df.select("n_transactions", "n_customers"), [(100, 100)])
    state_operators = [
        state for batch in query.recentProgress for state in batch.stateOperators
    ]
    assert sum(state.numRowsUpdated for state in state_operators) == 1


def test_store_daily_matches_batch_for_existing_and_new_hot_keys(
    spark, warehouse, tmp_path
):
    def make_sales(store: str | None, count: int) -> list[dict]:
        ids = [None, *(f"C{n}" for n in range(699))]
        return [
            sale(store_id=store, customer_id=ids[n % 700], units=f"{n}")
            for n in range(count)
        ]

    source = tmp_path / "source"
    add_source_files(source, samples.make_edge_case_tables())
    add_source_files(
        source,
        samples.feeds(
            make_sales("S1", 3000) + make_sales("S2", 20), make_sales(None, 3000)
        ),
    )
    runner = Streams(str(source), warehouse)
    weather_df = Layers(spark, str(source)).weather
    query = marts.store_daily(runner, weather_df)
    query.awaitTermination()
    assert (
        max(state.numRowsUpdated for state in query.recentProgress[0].stateOperators)
        > 6000
    )

    add_source_files(
        source,
        samples.feeds(
            make_sales("S1", 3100) + make_sales("S2", 3000), make_sales(None, 3100)
        ),
    )
    mart_df = runner.result(marts.store_daily(runner, weather_df), marts.STORE_DAILY)
    assert_rows_equal(mart_df, rows_of(mart_store_daily(spark, str(source))))


def test_late_arriving_weather_reassigns_temperature_band(
    spark, warehouse, tmp_path, stop_once
):
    source = tmp_path / "source"
    add_source_files(source, samples.feeds([sale()]) | {"weather_snapshot": []})
    mart_df = queries.stream_flavor_band(spark, str(source), warehouse.root)
    assert_rows_equal(mart_df, [("Cone", "Lime", "> 28C", 2, 7.2)])

    add_file(source, "weather_snapshot", [("Frio", "2026-08-10", 12.0, 3.0, 0.5)])
    stop_once(*AFTER_WRITE)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        queries.stream_flavor_band(spark, str(source), warehouse.root)
    add_file(source, "sales_history", samples.feeds([sale()])["sales_history"])
    mart_df = queries.stream_flavor_band(spark, str(source), warehouse.root)
    assert_rows_equal(mart_df, [("Cone", "Lime", "< 20C", 2, 7.2)])


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    source = tmp_path / "source"
    original_conf = spark.conf.getAll
    add_source_files(source, samples.feeds([], [sale(units="60")]))
    query = sales.alert_on_suspects(
        Streams(str(source), warehouse, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        add_source_files(
            source,
            samples.feeds([], [sale(units="60"), sale(units="60.0"), sale(units="50")]),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse.read(sales.ALERTS).select("units"), [[60], [60]])
    assert spark.conf.getAll == original_conf


def test_staging_stream_fails_on_unparseable_value(spark, tmp_path):
    source = samples.write_source(tmp_path, samples.feeds([sale(revenue="R$ 7")]))
    with pytest.raises(StreamingQueryException, match="revenue is not a plain decimal"):
        queries.stream_stage_sales(spark, source)


def test_micro_batch_io_is_proportional_to_changed_rows(spark, warehouse, tmp_path):
    source = tmp_path / "source"
    runner = Streams(str(source), warehouse, files_per_batch=1, state_partitions=1)
    add_source_files(
        source, samples.feeds([sale(customer_id=f"C{n}") for n in range(20_000)])
    )
    runner.result(marts.customers(runner), marts.CUSTOMERS)
    for n in range(20):
        late_sales = [
            sale(customer_id=f"C{n * k}", sale_date=f"2026-0{k}-01") for k in (6, 7, 8)
        ]
        add_file(source, "sales_recent", samples.feeds([], late_sales)["sales_recent"])
    with event_log(spark, tmp_path) as events:
        mart_df = runner.result(marts.customers(runner), marts.CUSTOMERS)
    assert max(count_io_rows(events)) <= 2 * 60
    assert_rows_equal(
        mart_df.selectExpr("count(*)", "sum(n_purchases)"), [(20_000, 20_060)]
    )


def test_superseded_exports_are_retracted_from_staging_and_all_marts(
    spark, warehouse, awkward, tmp_path, stop_once
):
    source = tmp_path / "source"
    files = samples.make_edge_case_tables()["sales_files"]
    runner = Streams(str(source), warehouse, files_per_batch=1)
    static_dfs = [
        read_table(spark, awkward, name)
        for name in ("column_aliases", "weather_snapshot")
    ]
    add_file(source, "sales_files", files[:4])
    quarantined_df = runner.result(
        marts.start_warehouse_stream(runner, *static_dfs), "quarantine.export_lines"
    )
    assert quarantined_df.filter("file_id = 1").count() == 4

    add_file(source, "sales_files", files[4:])
    stop_once(*AFTER_COMMIT)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        marts.start_warehouse_stream(runner, *static_dfs).awaitTermination()
    staged_df = runner.result(
        marts.start_warehouse_stream(runner, *static_dfs), "staging.sales"
    )
    assert_matches_sql(staged_df, STAGED_EXPORTS, awkward)
    for mart in (rebuilt.store_daily, rebuilt.flavor_band, rebuilt.customers):
        assert_matches_sql(
            warehouse.read(f"mart.{mart.__name__}"), mart(STAGED_EXPORTS), awkward
        )
    assert warehouse.read("quarantine.export_lines").filter("file_id = 1").isEmpty()
