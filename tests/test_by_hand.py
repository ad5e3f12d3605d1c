"""Test reports and audits on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import RUN_DATES, sale, make_weather_response
from thermotill.catalog import discover_entry_points
from thermotill.quality import rules

JOBS = discover_entry_points()


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given sales and August weather for Frio as (day, max temp, rainfall)."""

    def run_job(name: str, sales=(), days=(), *args, **tables):
        weather = [
            ("Frio", f"2026-08-{day:02}", max_temp, 10.0, rain)
            for day, max_temp, rain in days
        ]
        tables |= samples.feeds(sales) | {"weather_snapshot": weather}
        return JOBS[name](
            spark, samples.write_source(tmp_path / "source", tables), *args
        )

    return run_job


def on(day: int, revenue: float = 1, **overrides) -> dict:
    return sale(sale_date=f"2026-08-{day:02}", revenue=str(revenue), **overrides)


def august(day: int) -> date:
    return date(2026, 8, day)


def test_rain_effect(run):
    days = [
        (1, 25.0, 1.0),
        (2, 25.0, 0.9),
        (3, 25.0, 0.0),
        (4, 25.0, None),
        (5, 30.0, 5.0),
    ]
    actual = run(
        "rain_effect", [on(1, 10), on(2, 20), on(3, 25), on(4, 99), on(5, 7)], days
    )
    bands = [("20-28C", 1, 2, 10, 22.5, -12.5), ("> 28C", 1, 0, 7, None, None)]
    assert_rows_equal(actual, [("S1", *band) for band in bands])


def test_outlier_impact(run):
    sales = [on(1, 10), on(2, 20), on(2, 100, units="51")]
    actual = run("outlier_impact", sales, [(1, 20.0, 0.0), (2, 30.0, 0.0)])
    assert_rows_equal(actual, [("S1", 1, 130, 30, 11, 1)])


def test_store_day_anomalies(run):
    # The regression line is flat at 210 / 11. The one outlier in 11 days has a z-score of sqrt(10).
    days = [(day, 20.0 + day, 0.0) for day in range(1, 12)]
    sales = [on(day, 110 if day == 6 else 10) for day, _, _ in days]
    actual = run("store_day_anomalies", sales, days)
    assert_rows_equal(
        actual, [(august(6), "S1", "Frio", 26, 110, 210 / 11, math.sqrt(10))]
    )


def test_temperature_effect_confidence(run):
    # Revenue is 2 * temperature +/- 1, so the slope's standard error is sqrt(12 / 10 / 300).
    days = [(day, 20.0 if day <= 6 else 30.0, 0.0) for day in range(1, 13)]
    sales = [on(day, 2 * max_temp + (-1) ** day) for day, max_temp, _ in days]
    sales += [on(1, 90, store_id="BRIEF"), on(12, 40, store_id="BRIEF")]
    assert_rows_equal(
        run("temperature_effect_confidence", sales, days),
        [("S1", 12, 2, math.sqrt(0.004), "rises"), ("BRIEF", 2, -5, None, "unclear")],
    )


def test_weather_adjusted_growth(run):
    # The slope is 2 and the mean temperature is 25. The 3rd, 10th and 24th are Mondays.
    days = [(3, 20.0, 0.0), (9, 30.0, 0.0), (10, 25.0, 0.0), (24, 25.0, 0.0)]
    actual = run(
        "weather_adjusted_growth", [on(3, 10), on(9, 30), on(10, 50), on(24, 5)], days
    )
    weeks = [(3, 2, 40, 40, None), (10, 1, 50, 50, 2.5), (24, 1, 5, 5, None)]
    assert_rows_equal(
        actual, [("S1", august(monday), *metrics) for monday, *metrics in weeks]
    )


def test_customer_recurrence(run):
    visits = {"A": [1, 2, 9], "B": [1, 3], "C": [5], None: [1, 20]}
    sales = [
        on(day, customer_id=customer)
        for customer, days in visits.items()
        for day in days
    ]
    actual = run("customer_recurrence", [*sales, on(5, 2, customer_id="C")])
    assert_rows_equal(actual, [("S1", 3, 2, 10 / 3, 2)])


def test_customer_cohort_retention(run):
    visits = {"A": [3, 9, 17], "B": [4], "C": [10], None: [31]}
    sales = [
        on(day, customer_id=customer)
        for customer, days in visits.items()
        for day in days
    ]
    cohort_1 = [(0, 2, 2, 1, 3), (1, 2, 0, 0, None), (2, 2, 1, 0.5, 1)]
    cohort_2 = [(0, 1, 1, 1, 1), (1, 1, 0, 0, None)]
    expected = [(august(3), *week) for week in cohort_1] + [
        (august(10), *week) for week in cohort_2
    ]
    assert_rows_equal(run("customer_cohort_retention", sales), expected)


def test_store_trading_gaps(run):
    actual = run("store_trading_gaps", [on(1), on(2), on(6), on(4, store_id="OTHER")])
    assert_rows_equal(actual, [("S1", august(3), august(5), 3)])


def test_repaired_band_revenue(run):
    sales = [
        on(1, 1),
        on(1, 2, city=" frio"),
        on(2, 4),
        on(4, 8),
        on(1, 16, city="Nowhere"),
    ]
    assert_rows_equal(
        run(
            "repaired_band_revenue",
            sales,
            [(1, 12.0, 0.0), (3, 30.0, 0.0), (4, None, 0.0)],
        ),
        [
            ("spelling", "< 20C", 1, 2),
            ("interpolated", "20-28C", 1, 4),
            ("carried", "> 28C", 1, 8),
            ("none", "unknown", 1, 16),
        ],
    )


def test_weather_revision_sizes(run):
    days = ["2026-08-01", "2026-08-02", "2026-08-03"]
    max_temps = [[21.0, 25.5, 30.0], [21.0, None, 29.0]]
    responses = [
        ("Frio", day, 200, make_weather_response(days, temps))
        for day, temps in zip(RUN_DATES, max_temps)
    ]
    snapshot = [(1, 19.0, 0.0), (2, 25.0, 0.0)]
    actual = run("weather_revision_sizes", days=snapshot, weather_responses=responses)
    assert_rows_equal(
        actual, [(RUN_DATES[0], 3, 1, 2, 1, 2), (RUN_DATES[1], 2, 0, 1, 0, 1)]
    )


def test_cell_format_audit(run):
    dates = ["2026-08-01", "2026-08-02", "31/06/2026", "4/7/2026"]
    actual = run("cell_format_audit", [sale(sale_date=day) for day in dates])
    assert_rows_equal(
        actual.filter("field_name = 'sale_date'").drop("feed", "field_name"),
        [
            ("9999-99-99", "typed", 2, "2026-08-01"),
            ("99/99/9999", "fault", 1, "31/06/2026"),
            ("9/9/9999", "nulled", 1, "4/7/2026"),
        ],
    )
