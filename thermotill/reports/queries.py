"""Entry points for the reports. `folder` is a built warehouse or a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotill.functions.bands import Bands
from thermotill.plans.layers import Layers
from thermotill.plans.queries import mart_store_daily
from thermotill.reports import (
    customers,
    dashboard,
    products,
    sketches,
    stores,
    temperature,
)
from thermotill.sources.tables import read_table
from thermotill.storage.warehouse import Warehouse

FOUR_BANDS = Bands((18, 24, 30), ("cold", "mild", "warm", "hot"), null_label="unknown")

REVENUE_BY_LATITUDE = """
    SELECT int(floor(latitude / 5) * 5) AS latitude_zone, temp_band,
        count(DISTINCT store_id) AS n_stores, count(*) AS n_days,
        double(sum(amount)) AS revenue,
        double(round(try_divide(sum(amount), count(amount)), 2)) AS avg_daily_revenue
    FROM (SELECT *, CAST(revenue AS DECIMAL(14, 2)) AS amount FROM mart.store_daily)
    LEFT JOIN cities USING (city)
    GROUP BY ALL"""


def temperature_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each store's daily revenue on temperature and rank the stores by slope."""
    return temperature.effect_per_store(Layers(spark, folder).store_days)


def temperature_effect_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each store's temperature effect is statistically significant."""
    return temperature.effect_confidence(Layers(spark, folder).store_days)


def store_band_avg_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean daily revenue per store and temperature band."""
    return temperature.store_band_averages(Layers(spark, folder).store_days)


def revenue_vs_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return scatter plot points of daily store revenue against maximum temperature."""
    return temperature.scatter_points(Layers(spark, folder).store_days)


def sample_scatter_points(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of up to 500 store-days per temperature band for plotting."""
    return temperature.sample_points(Layers(spark, folder).store_days, seed=seed)


def revenue_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue for every temperature band, numbered from cold to hot."""
    totals = temperature.band_totals(Layers(spark, folder).store_days)
    return totals.select("temp_band", "band_order", "revenue")


def custom_bands(
    spark: SparkSession, folder: str, bands: Bands = FOUR_BANDS
) -> DataFrame:
    """Return revenue per temperature band using custom band edges and labels."""
    return temperature.band_totals(Layers(spark, folder).store_days, bands)


def city_band_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot revenue into one row per city and one column per temperature band."""
    return temperature.city_band_matrix(Layers(spark, folder).store_days)


def top_city_on_hot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city with the highest revenue in the hottest temperature band."""
    return temperature.top_city_in_band(Layers(spark, folder).store_days)


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's mean revenue on wet and dry days within each temperature band."""
    return temperature.rain_effect(Layers(spark, folder).store_days)


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store-days whose revenue is an outlier given the day's temperature."""
    return temperature.find_anomalies(Layers(spark, folder).store_days)


def weather_adjusted_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's temperature-adjusted weekly revenue and week-over-week growth."""
    return temperature.adjusted_growth(Layers(spark, folder).store_days)


def outlier_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's revenue and temperature effect with and without suspect sales."""
    layers = Layers(spark, folder)
    sales = layers.sales_of("sale_date", "store_id", "city", "units", "revenue")
    return temperature.outlier_impact(sales, layers.weather)


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue per city."""
    df = Layers(spark, folder).mart_or_sales("mart.store_daily", "city", "revenue")
    return stores.city_revenue(df)


def store_rank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by total revenue and by average ticket."""
    df = Layers(spark, folder).mart_or_sales("mart.store_daily", "store_id", "revenue")
    return stores.rank_comparison(df)


def store_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's transactions per distinct customer."""
    sales = Layers(spark, folder).sales_of("store_id", "customer_id")
    return stores.loyalty(sales)


def customer_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's repeat customer count and mean and median days between visits."""
    return stores.repeat_visit_stats(Layers(spark, folder).sales)


def store_catchment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stores that share repeat customers, directly or transitively."""
    return stores.catchment_groups(Layers(spark, folder).sales)


def top_flavors_per_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling product and flavor pairs in each temperature band."""
    return products.top_per_band(Layers(spark, folder).flavor_band)


def flavor_mix_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product and flavor pair's share of units sold per temperature band."""
    return products.flavor_mix(Layers(spark, folder).flavor_band)


def product_share_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's share of units sold per temperature band."""
    return products.product_mix(Layers(spark, folder).flavor_band)


def top_flavor_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-selling flavor across all products and temperature bands."""
    df = Layers(spark, folder).mart_or_sales("mart.flavor_band", "flavor", "units")
    return products.top_flavor(df)


def top_flavor_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's best-selling flavor across all temperature bands."""
    sales = Layers(spark, folder).sales_of("store_id", "flavor", "units")
    return products.top_flavor_per_store(sales)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers_by_revenue(Layers(spark, folder).customers)


def high_ticket_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers with an average ticket above 50 and find their most common favorite store."""
    return customers.summarize_high_ticket_customers(Layers(spark, folder).customers)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention and revenue for each weekly cohort of new customers."""
    sales = Layers(spark, folder).sales_of("sale_date", "customer_id", "revenue")
    return customers.cohort_retention(sales)


def favorite_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's favorite store and its share of their purchases."""
    sales = Layers(spark, folder).sales_of("customer_id", "store_id")
    return customers.favorite_stores(sales)


def customer_store_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket per customer and store."""
    sales = Layers(spark, folder).sales_of("customer_id", "store_id", "revenue")
    return customers.ticket_per_store(sales)


def ticket_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket per payment method."""
    sales = Layers(spark, folder).sales_of("payment_method", "revenue")
    return customers.ticket_per_payment(sales)


def demographic_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by customer age group, gender and temperature band."""
    columns = ("customer_id", "customer_age", "customer_gender", "revenue")
    return customers.demographic_mix(Layers(spark, folder).sales_with_weather(*columns))


def approx_customer_reach(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct customers per store, per city and chain-wide."""
    sales = Layers(spark, folder).sales_of(
        "sale_date", "store_id", "city", "customer_id"
    )
    daily_df = sketches.daily_customer_sketches(sales)
    stored_df = Warehouse(spark, warehouse_dir).replace(
        "summary.daily_customers", daily_df
    )
    return sketches.customer_reach(stored_df)


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 ticket per store and temperature band."""
    sales = Layers(spark, folder).sales_with_weather("store_id", "revenue")
    return sketches.ticket_quantiles(sales)


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers account for a large share of each store's purchases."""
    sales = Layers(spark, folder).sales_of("store_id", "customer_id")
    return sketches.frequent_customers(sales)


def publish_dashboard(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the five dashboard datasets together and return their control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    dashboard.publish(
        warehouse, *Layers(spark, folder).in_one_state(*dashboard.SALES_FIELDS)
    )
    return dashboard.control_totals(warehouse)


def sql_over_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    statement: str = REVENUE_BY_LATITUDE,
) -> DataFrame:
    """Run SQL on the stored daily mart and `cities` (default: revenue by latitude and band)."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("mart.store_daily").exists():
        mart_store_daily(spark, source_dir, warehouse.root)
    return warehouse.sql(statement, {"cities": read_table(spark, source_dir, "cities")})
