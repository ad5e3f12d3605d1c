"""Test model fits against brute-force references, and predictions for coverage and valid ranges."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal, fetch, rows_of
from tests.samples import frame
from thermotill.models import customers, product_mix, queries, temperature
from thermotill.models.queries import LAST_TRAINING_DAY
from thermotill.operators.conform import conform
from thermotill.plans.sql import (
    ENRICH_WITH_WEATHER,
    MART_CUSTOMERS,
    MART_STORE_DAILY,
    STAGE_SALES,
)

IN_TRAINING_PERIOD = f"sale_date <= DATE'{LAST_TRAINING_DAY}'"
DAYS_WITH_TEMPERATURE = (
    f"FROM ({MART_STORE_DAILY}) WHERE store_id IS NOT NULL AND temp_max_c IS NOT NULL"
)
POINTS = f"{DAYS_WITH_TEMPERATURE} AND revenue IS NOT NULL"
CHOICES = f"""SELECT floor(temp_max_c)::INT, product, count_if({IN_TRAINING_PERIOD}), count_if(NOT {IN_TRAINING_PERIOD})
    FROM ({ENRICH_WITH_WEATHER})
    WHERE product IS NOT NULL AND temp_max_c IS NOT NULL GROUP BY ALL"""


def test_two_way_effect_matches_ols_with_dummy_variables(spark, any_source):
    points = fetch(
        any_source, f"SELECT store_id, sale_date, temp_max_c, revenue {POINTS}"
    )
    n_stores, n_dates = (len({point[i] for point in points}) for i in (0, 1))
    slope = brute_force.two_way_slope(points) if points else None
    result_df = queries.temperature_effect_two_way(spark, any_source)
    assert_rows_equal(result_df, [(len(points), n_stores, n_dates, slope)])


def test_uplift_matches_poisson_mle(spark, any_source):
    stores_sql = f"SELECT store_id, list([temp_max_c, n_transactions]) {DAYS_WITH_TEMPERATURE} GROUP BY ALL"
    expected = []
    for store, points in fetch(any_source, stores_sql):
        has_enough_data = len(points) >= 10 and len({temp for temp, _ in points}) > 1
        rate_ratio = brute_force.poisson_rate_ratio(points) if has_enough_data else None
        expected.append((store, len(points), rate_ratio))
    assert_rows_equal(
        queries.temperature_uplift_per_degree(spark, any_source), expected
    )


def test_uplift_converges_when_undamped_newton_steps_overshoot(spark):
    stores = {
        "lone hot day": [(10.0, 1)] * 500 + [(40.0, 10**6)],
        "lone cold day": [(30.0, 1)] * 500 + [(29.9, 3000)],
        "cliff": [(10.0, 1)] * 8 + [(39.9, 1), (40.0, 10**6)],
        "constant": [(float(temp), 7) for temp in range(10, 30)],
    }
    rows = [(store, *point) for store, points in stores.items() for point in points]
    daily_df = frame(
        spark, "store_id string, temp_max_c double, n_transactions bigint", rows
    )
    assert_rows_equal(
        temperature.uplift_per_degree(daily_df),
        [
            (store, len(pts), brute_force.poisson_rate_ratio(pts))
            for store, pts in stores.items()
        ],
    )


def test_temperature_bands_match_reference_kmeans(spark, any_source):
    max_temps = fetch(
        any_source, "SELECT temp_max_c FROM weather_snapshot WHERE temp_max_c NOTNULL"
    )
    centroids, counts = brute_force.lloyd_kmeans(
        [value for (value,) in max_temps], [15, 21, 27, 33]
    )
    upper_bounds = [(low + high) / 2 for low, high in pairwise(centroids)] + [None]
    result_df = queries.fit_temperature_bands(spark, any_source)
    assert_rows_equal(result_df, zip([1, 2, 3, 4], centroids, counts, upper_bounds))


def test_every_holdout_store_day_has_valid_forecast(spark, any_source):
    result_df = queries.forecast_store_revenue(spark, any_source)
    holdout_sql = f"SELECT sale_date, store_id, city, revenue {POINTS} AND NOT {IN_TRAINING_PERIOD}"
    assert_rows_equal(
        result_df.drop("predicted_revenue"), fetch(any_source, holdout_sql)
    )
    assert all(0 <= row[-1] < math.inf for row in rows_of(result_df))


def test_product_probabilities_cover_all_degrees_and_training_products(
    spark, any_source
):
    train_counts = {
        (degree, product): n for degree, product, n, _ in fetch(any_source, CHOICES)
    }
    degrees = {degree for degree, _ in train_counts}
    products = {product for (_, product), n in train_counts.items() if n}
    result_df = queries.predict_product_mix(spark, any_source)
    expected = [(d, p, train_counts.get((d, p), 0)) for d in degrees for p in products]
    assert_rows_equal(result_df.drop("probability"), expected)
    stats_df = result_df.groupBy("degree").agg(
        F.min("probability"), F.sum("probability")
    )
    assert all(
        minimum > 0 and total == pytest.approx(1)
        for _, minimum, total in rows_of(stats_df)
    )


def test_every_training_customer_has_return_probability(spark, any_source):
    result_df = queries.predict_customer_return(spark, any_source)
    expected_sql = f"""SELECT customer_id, count_if({IN_TRAINING_PERIOD}) AS n,
            bool_or(sale_date BETWEEN '2026-08-19' AND '2026-09-01')
        FROM ({STAGE_SALES}) WHERE customer_id IS NOT NULL GROUP BY ALL HAVING n > 0"""
    assert_rows_equal(result_df.drop("probability"), fetch(any_source, expected_sql))
    assert all(0 <= row[-1] <= 1 for row in rows_of(result_df))


def test_segments_cover_eligible_customers_with_low_inertia(spark, any_source):
    result_df = queries.customer_segments(spark, any_source)
    mart_sql = f"SELECT customer_id, n_purchases, avg_ticket FROM ({MART_CUSTOMERS})"
    assert_rows_equal(result_df.drop("segment"), fetch(any_source, mart_sql))
    pdf = result_df.toArrow().to_pandas()
    assert (pdf.segment.notna() == (pdf.avg_ticket > 0)).all()
    if len(pdf):
        pdf = pdf.dropna()
        features = np.log(pdf[["n_purchases", "avg_ticket"]])
        features = (features - features.mean()) / features.std(ddof=0)
        squared_errors = (
            features - features.groupby(pdf.segment).transform("mean")
        ) ** 2
        assert set(pdf.segment) == {1, 2, 3, 4, 5}
        assert squared_errors.to_numpy().sum() < 0.33 * (features**2).to_numpy().sum()


def test_segments_ignore_row_order_and_constant_feature(spark):
    rows = [(f"C{n}", 3, 1.5 + n % 7) for n in range(40)]
    schema = "customer_id string, n_purchases bigint, avg_ticket double"
    baseline = rows_of(customers.segment_customers(frame(spark, schema, rows)))
    assert_rows_equal(
        customers.segment_customers(frame(spark, schema, rows[::-1]).repartition(3)),
        baseline,
    )
    assert (
        len({row[2:] for row in baseline}) == 7
        and len({row[3] for row in baseline}) == 5
    )
