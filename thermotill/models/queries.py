"""Entry points for the models. `folder` is a built warehouse or a folder of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import HISTORY_LAYOUT
from thermotill.models import (
    column_mapping,
    customers,
    forecast,
    product_mix,
    temperature,
)
from thermotill.operators.conform import conform
from thermotill.plans.layers import Layers
from thermotill.sources.tables import read_table

# Hold out the last two weeks of the season for prediction.
LAST_TRAINING_DAY = date(2026, 8, 18)


def temperature_effect_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the chain-wide daily revenue effect per degree with store and date fixed effects."""
    return temperature.chain_effect(Layers(spark, folder).store_days)


def temperature_uplift_per_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's transaction growth factor per degree, independent of store size."""
    return temperature.uplift_per_degree(Layers(spark, folder).store_days)


def fit_temperature_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Fit four temperature bands to the observed weather instead of using fixed thresholds."""
    return temperature.fit_bands(Layers(spark, folder).weather)


def forecast_store_revenue(
    spark: SparkSession, folder: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Forecast revenue for each held-out store-day from store history, weekday and weather."""
    return forecast.forecast_revenue(
        Layers(spark, folder).store_days, last_training_day
    )


def predict_product_mix(
    spark: SparkSession, folder: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict product probabilities by temperature, to plan stock for hot or cold days."""
    layers = Layers(spark, folder)
    sales = layers.sales_of("sale_date", "city", "product")
    return product_mix.product_probabilities(sales, layers.weather, last_training_day)


def predict_customer_return(
    spark: SparkSession, folder: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within two weeks."""
    sales = Layers(spark, folder).sales_of("sale_date", "customer_id")
    return customers.predict_return_probabilities(sales, last_training_day)


def customer_segments(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Cluster customers into five segments by purchase frequency and average ticket."""
    return customers.segment_customers(Layers(spark, folder).customers, seed=seed)
