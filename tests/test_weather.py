"""Tests for weather extraction. All responses, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import (
    CITIES,
    RUN_DATES,
    frame,
    make_geocoder_response,
    make_weather_response,
)
from thermotill import cli
from thermotill.sources.csv_feeds import write_csv
from thermotill.sources.tables import SCHEMAS, read_feeds, read_table
from thermotill.sources.transport import HttpTransport, RecordedTransport
from thermotill.weather import answers, coverage, queries, sql
from thermotill.weather.cycle import WeatherCycle
from thermotill.weather.extraction import (
    MalformedResponseError,
    WeatherExtraction,
    warehouse_snapshot,
)
from thermotill.weather.quota import DAILY_CALL_LIMIT, FOLDER_SETTING, Quota
from thermotill.weather.service import WeatherService

VALID_RESPONSE = make_weather_response(["2026-06-01"], [21.5])


class FakeNetwork:
    """Fake weather API that runs inside Spark tasks and logs every request to a file."""

    def __init__(self, tmp_path) -> None:
        self.log = log_path = tmp_path / "calls"
        geocoder_body = make_geocoder_response((1.5, 2.5))
        weather_body = VALID_RESPONSE

        def fake_get(url: str, timeout: float):
            with open(log_path, "a") as log_file:
                log_file.write(json.dumps([url, timeout]) + "\n")
            if "name=" in url:
                return (
                    (200, geocoder_body, None)
                    if "Frio" in url
                    else (None, None, "timed out")
                )
            return (
                (503, "<html>", None)
                if "latitude=-9.0" in url
                else (200, weather_body, None)
            )

        transport = HttpTransport(connections=2, get=fake_get)
        self.service = WeatherService(transport, transport)

    def calls(self) -> list[dict]:
        log_entries = map(json.loads, self.log.read_text().splitlines())
        return [
            dict(parse_qsl(urlsplit(url).query), timeout=timeout)
            for url, timeout in log_entries
        ]


@pytest.fixture
def network(tmp_path, configure) -> FakeNetwork:
    configure({FOLDER_SETTING: str(tmp_path / "service")})
    return FakeNetwork(tmp_path)


def responses(spark, rows):
    return frame(spark, SCHEMAS["weather_responses"], rows)


def make_extraction(warehouse, weather_rows) -> WeatherExtraction:
    spark = warehouse.spark
    transports = [
        RecordedTransport(responses(spark, rows), answers.REQUEST_KEY)
        for rows in ([], weather_rows)
    ]
    cities = frame(spark, SCHEMAS["cities"], [("A", 1.0, 1.0), ("B", 2.0, 2.0)])
    return WeatherExtraction(
        cities, WeatherService(*transports), warehouse_snapshot(warehouse)
    )


def test_only_valid_json_matching_the_schema_is_classified_ok(spark):
    invalid_json = [
        "",
        " ",
        VALID_RESPONSE + "x",
        VALID_RESPONSE + "]",
        VALID_RESPONSE * 2,
        f"{VALID_RESPONSE},{VALID_RESPONSE}",
        VALID_RESPONSE[:-1],
    ]
    invalid_json += [
        VALID_RESPONSE.replace('"', "'"),
        VALID_RESPONSE.replace("21.5", "NaN"),
        VALID_RESPONSE.replace("]", ",]"),
    ]
    malformed = [
        "null",
        "[]",
        "7",
        '{"daily": []}',
        f"[{VALID_RESPONSE}]",
        VALID_RESPONSE.replace("daily", "Daily"),
    ]
    malformed += [
        make_weather_response(["d"], max_temps)
        for max_temps in (["21.5"], [True], [[1]], [], [1, 2], 21.5)
    ]
    malformed += [
        make_weather_response([20260601], [1]),
        make_weather_response(["d", "e"], [1, "2"]),
    ]
    valid = [
        f"\n {VALID_RESPONSE}\r\n",
        make_weather_response([], []),
        make_weather_response([None, "d"], [1e-9, 10**20]),
    ]
    valid += [
        VALID_RESPONSE.replace('"elevation": 12', '"elevation": 12, "elevation": 13')
    ]
    expected = [
        (body, outcome)
        for outcome, bodies in {
            "failed": invalid_json,
            "malformed": malformed,
            "ok": valid,
        }.items()
        for body in bodies
    ]
    responses_df = responses(
        spark, [(body, RUN_DATES[0], 200, body) for body, _ in expected]
    )
    assert_rows_equal(
        answers.classify_responses(responses_df).select("city", "outcome"), expected
    )


def test_malformed_responses_are_quarantined(spark, warehouse, awkward):
    queries.flatten_daily_json(spark, awkward, warehouse.root)
    assert_rows_equal(
        warehouse.read("quarantine.weather_answers"),
        [
            (RUN_DATES[2], "Olho d'Água", "the daily arrays differ in length"),
            (
                RUN_DATES[2],
                "Frio",
                "daily.temperature_2m_max is missing or holds other values",
            ),
            (
                RUN_DATES[3],
                "Nowhere",
                "daily.precipitation_sum is missing or holds other values",
            ),
        ],
    )


@pytest.mark.parametrize(
    "hit", ['{"latitude": 1.5}', '{"latitude": 1.5, "longitude": "2"}']
)
def test_geocoding_fails_when_first_result_lacks_numeric_coordinates(
    spark, tmp_path, hit
):
    geocode_rows = [("Frio", RUN_DATES[0], 200, f'{{"results": [{hit}]}}')]
    source_dir = samples.write_source(
        tmp_path, {"cities": CITIES, "geocode_responses": geocode_rows}
    )
    with pytest.raises(Exception, match="no longitude: Frio"):
        queries.geocode_with_fallback(spark, source_dir).collect()


def test_each_request_is_sent_once_with_expected_parameters(spark, awkward, network):
    fetched_df = queries.weather_fetch_live(spark, awkward, service=network.service)
    for _ in range(2):
        assert_rows_equal(
            fetched_df.select("city", "latitude", "http_status", "outcome", "n_days"),
            [
                ("Frio", 1.5, 200, "ok", 1),
                ("São Tupã", -20.5, 200, "ok", 1),
                ("Olho d'Água", -9.0, 503, "failed", None),
            ],
        )
    calls = network.calls()
    assert len(calls) == 6
    assert {call.get("name") for call in calls} == {
        None,
        *(city for city, _, _ in CITIES),
    }
    assert {
        "latitude": "1.5",
        "longitude": "2.5",
        "start_date": "2026-06-01",
        "end_date": "2026-09-01",
        "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum",
        "timezone": "America/Sao_Paulo",
        "timeout": 10,
    } in calls


def make_live_cycle(
    warehouse, network: FakeNetwork, daily_calls: int, cities=CITIES
) -> WeatherCycle:
    cities_df = frame(warehouse.spark, SCHEMAS["cities"], cities)
    quota = Quota.shared(warehouse.spark, daily_calls)
    return WeatherCycle(
        cities_df, network.service, quota, warehouse_snapshot(warehouse)
    )


def test_cities_over_quota_are_deferred_to_later_days(warehouse, network):
    def run_cycle(run_date: date):
        cycle = make_live_cycle(warehouse, network, daily_calls=5)
        cycle.work(run_date)
        rows = cycle.progress().orderBy("city").collect()
        return [row.outcome for row in rows], len(network.calls())

    assert run_cycle(RUN_DATES[0]) == (["ok", "failed", "deferred"], 4)
    assert run_cycle(RUN_DATES[0]) == (["ok", "failed", "deferred"], 4)
    assert run_cycle(RUN_DATES[1]) == (["ok", "failed", "ok"], 8)


def test_calls_from_interrupted_run_count_against_quota(warehouse, network, stop_once):
    cycle = make_live_cycle(warehouse, network, daily_calls=8)
    stop_once(answers, "coordinates")
    with pytest.raises(InterruptedError):
        cycle.work(RUN_DATES[0])
    cycle.work(RUN_DATES[0])
    assert_rows_equal(cycle.progress().select("outcome"), [["ok"], *[["deferred"]] * 2])
    assert len(network.calls()) == 5


def test_all_jobs_share_one_quota(
    spark, warehouse, awkward, network, tmp_path, monkeypatch
):
    Quota.shared(spark).book(datetime.now(UTC).date(), DAILY_CALL_LIMIT - 4, 1)
    for _ in range(2):
        fetched_df = queries.weather_fetch_live(spark, awkward, service=network.service)
        assert_rows_equal(
            fetched_df.select("outcome"), [["ok"], ["failed"], ["deferred"]]
        )

    monkeypatch.setattr(
        HttpTransport, "__call__", lambda *_: pytest.fail("over the quota")
    )
    warehouse_snapshot(warehouse).save(read_table(spark, awkward, "weather_snapshot"))
    argv = ["refresh", warehouse.root, "--cities", f"{awkward}/cities.parquet"]
    for feed, feed_df in read_feeds(spark, awkward).items():
        argv += [f"--{feed}", write_csv(feed_df.limit(3), str(tmp_path), feed)]
    cli.main(argv)
    assert len(network.calls()) == 4 and len(warehouse.names()) == 8


def test_completed_cycle_is_loaded_and_new_date_range_triggers_refetch(
    warehouse, network
):
    cycle = make_live_cycle(warehouse, network, daily_calls=100, cities=CITIES[2:])
    loaded_df = cycle.load_latest(warehouse, RUN_DATES[:2])
    for stored_df in (loaded_df, cycle.snapshot.load()):
        assert_rows_equal(stored_df, [("Frio", "2026-06-01", 21.5, 10.0, 0.0)])
    replace(cycle, service=replace(network.service, last_day=date(2026, 9, 4))).work(
        RUN_DATES[1]
    )
    end_dates = [call.get("end_date") for call in network.calls()]
    assert end_dates == [None, "2026-09-01", None, "2026-09-04"]


def test_simulated_cycle_with_low_quota_matches_sql(spark, awkward):
    actual_df = queries.weather_quota_cycle(spark, awkward, daily_calls=4)
    assert_matches_sql(
        actual_df, sql.quota_cycle_sql(cities_per_day=2, max_attempts=3), awkward
    )
    expected = [("Frio", 2, 2), ("Olho d'Água", 2, 3), ("São Tupã", 1, 2)]
    assert_rows_equal(actual_df.select("city", "n_attempts", "last_day_no"), expected)


def test_failed_request_without_snapshot_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="snapshot"):
        make_extraction(warehouse, [("A", RUN_DATES[0], 200, VALID_RESPONSE)]).run(
            warehouse, RUN_DATES[0]
        )
    assert warehouse.names() == []


def test_only_fully_successful_run_updates_snapshot(warehouse):
    revised_body = make_weather_response(["2026-06-01"], [30])
    bodies = [
        (VALID_RESPONSE, VALID_RESPONSE),
        (revised_body, "<html>"),
        (revised_body, "{}"),
    ]
    rows = [
        (city, run_date, 200, body)
        for run_date, pair in zip(RUN_DATES, bodies)
        for city, body in zip("AB", pair)
    ]
    extraction = make_extraction(warehouse, rows)

    assert extraction.run(warehouse, RUN_DATES[0]).source == "live"
    assert extraction.run(warehouse, RUN_DATES[1]).source == "snapshot"
    with pytest.raises(MalformedResponseError):
        extraction.run(warehouse, RUN_DATES[2])
    for stored_df in (warehouse.read("raw.weather"), extraction.snapshot.load()):
        assert_rows_equal(
            stored_df, [(city, "2026-06-01", 21.5, 10.0, 0.0) for city in "AB"]
        )


def test_falls_back_to_snapshot_when_no_run_succeeds(spark, warehouse):
    extraction = make_extraction(
        warehouse, [(city, RUN_DATES[0], 200, "{}") for city in "AB"]
    )
    snapshot_rows = [("Z", "2026-06-02", 1.0, None, None)]
    extraction.snapshot.save(frame(spark, SCHEMAS["weather_snapshot"], snapshot_rows))
    assert_rows_equal(extraction.load_latest(warehouse, RUN_DATES[:1]), snapshot_rows)


def test_gaps_are_filled_by_linear_interpolation_or_nearest_value(spark):
    readings = [
        ("A", 2, 10.0),
        ("A", 3, None),
        ("A", 5, 16.0),
        ("B", 1, None),
        ("B", 6, None),
    ]
    rows = [(city, date(2026, 6, day), value) for city, day, value in readings]
    weather_df = frame(spark, "city string, weather_date date, temp_max_c double", rows)
    fill_methods = [
        "carried",
        "observed",
        "interpolated",
        "interpolated",
        "observed",
        "carried",
    ]
    expected_by_city = {
        "A": zip([10, 10, 12, 14, 16, 16], fill_methods),
        "B": [(None, "none")] * 6,
    }
    assert_rows_equal(
        coverage.fill_daily_series(weather_df),
        [
            (city, date(2026, 6, day), *filled)
            for city, series in expected_by_city.items()
            for day, filled in enumerate(series, start=1)
        ],
    )
