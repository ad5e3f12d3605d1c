"""Detect, classify and repair gaps in the weather coverage of sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions import money
from thermotill.functions.bands import TEMPERATURE_BANDS
from thermotill.functions.spelling import folded
from thermotill.plans import marts


def find_coverage_gaps(sales_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Aggregate sales with no temperature, which default to the hot band, by city and reason."""
    city_days_df = sales_df.groupBy("city", "sale_date").agg(*marts.sales_aggregates())
    covered_cities_df = weather_df.selectExpr("city", "true AS is_covered").distinct()
    reason_sql = """CASE
        WHEN city IS NULL THEN 'no_city'
        WHEN sale_date IS NULL THEN 'no_date'
        WHEN is_covered IS NULL THEN 'unknown_city'
        WHEN NOT has_weather THEN 'no_day'
        ELSE 'no_temperature' END AS reason"""
    return (
        marts.with_weather(city_days_df, weather_df)
        .filter("temp_max_c IS NULL")
        .join(covered_cities_df, "city", "left")
        .groupBy("city", F.expr(reason_sql))
        .agg(
            F.expr("sum(n_transactions) AS n_sales"),
            F.expr("count(sale_date) AS n_days"),
            money.from_cents("sum(cents)").alias("revenue"),
        )
    )


def match_city_spellings(sales_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return each city name in sales that is not in the city list, with its likely match.

    Only distinct spellings are normalized, and the normalized name is used as an equi-join key.
    """
    spellings_df = (
        sales_df.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.expr("count(*) AS n_sales"))
    )
    lookup_df = cities_df.groupBy(folded("city").alias("folded")).agg(
        F.expr("min(city) AS matched_city")
    )
    return (
        spellings_df.join(cities_df, "city", "left_anti")
        .withColumn("folded", folded("city"))
        .join(lookup_df, "folded", "left")
        .drop("folded")
    )


def fill_daily_series(
    weather_df: DataFrame, value_col: str = "temp_max_c"
) -> DataFrame:
    """Return a gap-filled reading and its `origin` for each city and day in the table's date range.

    The origin is 'observed', 'interpolated' (linearly between two observations), 'carried'
    (forward- or back-filled when only one side has an observation), or 'none' if the city has no
    readings at all.

    Each observation is exploded into the days up to the next one, so no city-by-date grid is built
    or joined. A city's window partition holds at most one row per calendar day.
    """
    date_range = weather_df.selectExpr("min(weather_date)", "max(weather_date)").first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_range)
    observed_df = weather_df.filter(f"{value_col} IS NOT NULL").selectExpr(
        "city", "weather_date AS day", f"{value_col} AS value"
    )
    sentinel_df = (
        weather_df.select("city").distinct().withColumn("day", F.date_sub(first_day, 1))
    )
    next_reading = F.lead(F.struct("day", "value")).over(
        Window.partitionBy("city").orderBy("day")
    )
    fill_end = F.coalesce(F.date_sub("next.day", 1), last_day)
    days_df = (
        observed_df.unionByName(sentinel_df, allowMissingColumns=True)
        .withColumn("next", next_reading)
        .withColumn("weather_date", F.explode(F.sequence("day", fill_end)))
        .filter(F.col("weather_date") >= first_day)
    )
    interp_sql = "value + (next.value - value) * datediff(weather_date, day) / datediff(next.day, day)"
    return days_df.selectExpr(
        "city",
        "weather_date",
        f"IF(weather_date = day, value, coalesce({interp_sql}, value, next.value)) AS {value_col}",
        """CASE WHEN weather_date = day THEN 'observed'
                WHEN value IS NOT NULL AND next IS NOT NULL THEN 'interpolated'
                WHEN value IS NOT NULL OR next IS NOT NULL THEN 'carried'
                ELSE 'none' END AS origin""",
    )


def repaired_bands(sales_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Aggregate sales with no temperature by `repair` method and resulting temperature band.

    `repair` is 'spelling' if another spelling of the city has a reading that day, 'interpolated' or
    'carried' if the reading was gap-filled, and otherwise 'none', which leaves the band 'unknown'.
    """
    city_days_df = sales_df.groupBy("city", "sale_date").agg(*marts.sales_aggregates())
    missing_temp_df = marts.with_weather(city_days_df, weather_df).filter(
        "temp_max_c IS NULL"
    )
    covered_df = weather_df.select("city").distinct()
    lookup_df = covered_df.groupBy(folded("city").alias("folded")).agg(
        F.expr("min(city) AS similar")
    )
    corrected_df = (
        missing_temp_df.join(
            covered_df.selectExpr("city", "city AS exact"), "city", "left"
        )
        .withColumn("folded", folded("city"))
        .join(lookup_df, "folded", "left")
        .selectExpr(
            "coalesce(exact, similar) AS city",
            "sale_date AS weather_date",
            *marts.TOTAL_COLUMNS,
        )
    )
    repair = F.expr(
        "IF(origin = 'observed', 'spelling', coalesce(origin, 'none')) AS repair"
    )
    band = (
        replace(TEMPERATURE_BANDS, null_label="unknown")
        .of("temp_max_c")
        .alias("temp_band")
    )
    return (
        corrected_df.join(
            fill_daily_series(weather_df), ["city", "weather_date"], "left"
        )
        .groupBy(repair, band)
        .agg(
            F.expr("sum(n_transactions) AS n_sales"),
            money.from_cents("sum(cents)").alias("revenue"),
        )
    )
