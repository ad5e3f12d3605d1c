"""Definitions of the three marts and the sales-to-weather join.

Each mart is built in two steps: compute additive totals at a fine grain, then derive the final
rows. Totals can be merged across tasks, batches and micro-batches, so full builds, merges and
streams share these definitions, and skewed keys are pre-aggregated before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.fields import READINGS
from thermotill.functions import money
from thermotill.functions.bands import TEMPERATURE_BANDS, Bands
from thermotill.functions.picks import argmax_entry

CITY_DAY = ("city", "sale_date")
STORE_DAY = ("sale_date", "store_id", "city")
VISIT = (*STORE_DAY, "customer_id")
CUSTOMER_STORE = ("customer_id", "store_id")
FLAVOR_DAY = ("sale_date", "city", "product", "flavor")
FLAVOR_BAND = ("product", "flavor", "temp_band")
TOTAL_COLUMNS = ("n_transactions", "units", "cents", "n_priced")

# Sales columns required to build each mart.
STORE_DAYS_FIELDS = (*STORE_DAY, "units", "revenue")
STORE_DAILY_FIELDS = (*VISIT, "units", "revenue")
FLAVOR_BAND_FIELDS = (*FLAVOR_DAY, "units", "revenue")
CUSTOMERS_FIELDS = (*CUSTOMER_STORE, "customer_name", "units", "revenue")


def sales_aggregates() -> list[Column]:
    """Return the `TOTAL_COLUMNS` aggregates over sales. `n_priced` counts non-null revenues."""
    return [
        F.expr("count(*) AS n_transactions"),
        F.expr("sum(units) AS units"),
        F.sum(money.cents("revenue")).alias("cents"),
        F.expr("count(revenue) AS n_priced"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll `TOTAL_COLUMNS` up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def revenue_and_ticket() -> list[Column]:
    """Derive `revenue` and `avg_ticket` from `TOTAL_COLUMNS`."""
    return [
        money.from_cents("cents").alias("revenue"),
        money.mean_from_cents("cents", "n_priced").alias("avg_ticket"),
    ]


def with_weather(
    df: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Left-join weather readings on city and sale_date, and add `has_weather` and `temp_band`.

    No rows are dropped or duplicated. Weather grows with cities and days, so there is no broadcast
    hint: Spark broadcasts it while it is small, and otherwise splits any skewed city-day.
    """
    daily_weather = weather.selectExpr(
        "city AS _city", "weather_date AS _day", *READINGS
    )
    return (
        df.join(daily_weather, F.expr("city = _city AND sale_date = _day"), "left")
        .withColumns(
            {"has_weather": F.isnotnull("_day"), "temp_band": bands.of("temp_max_c")}
        )
        .drop("_city", "_day")
    )


def visit_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store-day and customer, which keeps distinct customer counts exact."""
    return sales.groupBy(*VISIT).agg(*sales_aggregates())


def store_day_totals(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll per-customer visit totals up to store-day, adding `n_customers` and `extra_aggs`."""
    n_customers = F.expr("count(customer_id) AS n_customers")
    return visits.groupBy(*STORE_DAY).agg(
        *rollup_aggregates(), n_customers, *extra_aggs
    )


def build_store_daily_mart(
    totals: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Build the daily mart from store-day totals, including `n_customers` if present."""
    count_cols = [
        name
        for name in ("n_transactions", "n_customers", "units")
        if name in totals.columns
    ]
    measures = totals.select(*STORE_DAY, *count_cols, *revenue_and_ticket())
    return with_weather(measures, weather, bands).drop("has_weather")


def store_daily(
    sales: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Build the core mart of daily sales per store, with weather and temperature band."""
    return build_store_daily_mart(store_day_totals(visit_totals(sales)), weather, bands)


def store_days(
    sales: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Build `store_daily` without `n_customers` to avoid the shuffle by customer."""
    return build_store_daily_mart(
        sales.groupBy(*STORE_DAY).agg(*sales_aggregates()), weather, bands
    )


def flavor_day_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day, city, product and flavor, a sufficient grain for the weather join."""
    return sales.groupBy(*FLAVOR_DAY).agg(*sales_aggregates())


def banded_flavor_days(
    sales: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Return `flavor_day_totals` enriched with each day's weather and temperature band."""
    return with_weather(flavor_day_totals(sales), weather, bands)


def finish_flavor_band(banded_totals: DataFrame) -> DataFrame:
    """Roll finer-grained totals that have a `temp_band` up into the flavor mart."""
    return banded_totals.groupBy(*FLAVOR_BAND).agg(
        F.expr("sum(units) AS units"), money.from_cents("sum(cents)").alias("revenue")
    )


def flavor_band(
    sales: DataFrame, weather: DataFrame, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Build the mart of units and revenue per product, flavor and temperature band."""
    return finish_flavor_band(banded_flavor_days(sales, weather, bands))


def any_customer_name() -> Column:
    """Return an aggregate that picks a non-null customer name, independent of row order."""
    return F.expr("min(customer_name) AS customer_name")


def customer_store_totals(sales: DataFrame) -> DataFrame:
    """Compute totals and a name per customer and store, excluding walk-ins (null `customer_id`)."""
    identified_sales = sales.filter("customer_id IS NOT NULL")
    return identified_sales.groupBy(*CUSTOMER_STORE).agg(
        *sales_aggregates(), any_customer_name()
    )


def customer_columns() -> list[Column | str]:
    """Derive the customer mart's columns from `TOTAL_COLUMNS`, the name and `favorite`."""
    return [
        "customer_id",
        "customer_name",
        F.expr("favorite.key AS favorite_store"),
        F.expr("n_transactions AS n_purchases"),
        *revenue_and_ticket(),
    ]


def build_customer_mart(store_totals: DataFrame) -> DataFrame:
    """Build the customer mart from one row per customer-store, without a window or self-join."""
    favorite = argmax_entry("store_id", "n_transactions").alias("favorite")
    totals = store_totals.groupBy("customer_id").agg(
        *rollup_aggregates(), any_customer_name(), favorite
    )
    return totals.select(*customer_columns())


def customers(sales: DataFrame) -> DataFrame:
    """Build the mart of each customer's top store by purchase count and totals across stores."""
    return build_customer_mart(customer_store_totals(sales))
