"""Test staging rules and marts against hand-computed results, and job failures on invalid input.

All sales, including malformed ones, are synthetic.
"""

from __future__ import annotations

import inspect
from datetime import date
from functools import partial

import pytest

from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import sale
from thermotill.catalog import discover_entry_points
from thermotill.operators.conform import SchemaMismatchError
from thermotill.plans import marts, queries, sql, staging
from thermotill.plans.layers import Layers
from thermotill.session import run_concurrently
from thermotill.sources.csv_feeds import write_csv
from thermotill.sources.tables import read_feeds, read_table
from thermotill.storage.table import Table
from thermotill.storage.warehouse import Warehouse

DAY = date(2026, 8, 10)
COLD_DAY = ("Frio", "2026-08-10", 12.0, 3.0, 0.5)


@pytest.fixture(scope="module")
def csv_paths(spark, awkward, tmp_path_factory) -> dict[str, str]:
    output_dir = str(tmp_path_factory.mktemp("feeds"))
    feeds = read_feeds(spark, awkward)
    return {feed: write_csv(df, output_dir, feed) for feed, df in feeds.items()}


def test_staging_deduplicates_raw_values_per_feed(spark, tmp_path):
    history = [sale(), sale(), sale(revenue="7.20"), sale(sale_date="10/08/2026")]
    history += [sale(customer_age=marker) for marker in (None, "", "NA")]
    raw_df = Layers(
        spark, samples.write_source(tmp_path, samples.feeds(history, [sale()]))
    ).raw_sales
    assert staging.stage_sales(raw_df).count() == 5
    assert staging.stage_sales(raw_df, across_feeds=True).count() == 4


def test_lenient_staging_flags_over_fifty_units_and_nulls_invalid_values(spark):
    raw_df = samples.make_raw_sales_df(
        spark, [sale(units=units) for units in ("50", "51", None, "many")]
    )
    staged_df = staging.stage_sales(raw_df, strict=False).select("units", "is_suspect")
    assert_rows_equal(staged_df, [(50, False), (51, True), (None, None), (None, None)])


def test_marts_match_hand_computed_results(spark, tmp_path):
    history = [
        sale(store_id="B", revenue="1.00", customer_name=None),
        sale(store_id="B", revenue="1.01", units="500"),
        sale(store_id="B", revenue=None, customer_id=None),
        sale(store_id="A", revenue="10", city="frio"),
        sale(store_id="A", revenue="20", city="frio"),
    ]
    tables = samples.feeds(history) | {"weather_snapshot": [COLD_DAY]}
    layers = Layers(spark, samples.write_source(tmp_path, tables))
    assert_rows_equal(
        marts.store_daily(layers.sales, layers.weather),
        [
            (DAY, "B", "Frio", 3, 1, 504, 2.01, 1.01, 12.0, 3.0, 0.5, "< 20C"),
            (DAY, "A", "frio", 2, 1, 4, 30.0, 15.0, None, None, None, "> 28C"),
        ],
    )
    assert_rows_equal(
        layers.flavor_band,
        [("Cone", "Lime", "< 20C", 504, 2.01), ("Cone", "Lime", "> 28C", 4, 30)],
    )
    assert_rows_equal(layers.customers, [("C1", "Ana", "A", 4, 32.01, 8.0)])


@pytest.mark.parametrize(
    "name",
    [
        *(
            "mart_store_daily",
            "mart_flavor_band",
            "mart_customers",
            "publish_dashboard",
        ),
        *("merge_store_daily", "merge_customers", "suspect_sales", "revenue_by_city"),
        *("stream_suspect_alerts", "stream_store_daily", "stream_customers"),
        *("stream_rolling_revenue", "stream_flavor_band"),
    ],
)
def test_job_fails_on_invalid_value_in_unused_row_and_column(spark, tmp_path, name):
    job = discover_entry_points()[name]

    def assert_job_fails(field: str, value: str) -> None:
        invalid_sales = [sale(customer_id=None, store_id=None, **{field: value})]
        source_dir = samples.write_source(
            tmp_path / field, samples.feeds(invalid_sales, invalid_sales)
        )
        warehouse = Warehouse(spark, f"{source_dir}/warehouse")
        uses_warehouse = "warehouse_dir" in inspect.signature(job).parameters
        with pytest.raises(Exception, match=f"{field} is not"):
            job(spark, source_dir, *[warehouse.root] * uses_warehouse).collect()
        assert warehouse.names() == []

    invalid_values = {
        "sale_date": "31/06/2026",
        "units": "two",
        "unit_price": "7,2",
        "revenue": "R$ 7",
    }
    run_concurrently(
        spark, *(partial(assert_job_fails, *item) for item in invalid_values.items())
    )
