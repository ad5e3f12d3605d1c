"""Resolve the latest weather readings per city and day from runs that revise earlier data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.fields import READINGS
from thermotill.functions import cells
from thermotill.functions.bands import TEMPERATURE_BANDS
from thermotill.weather import answers


def extract_daily_readings(responses: DataFrame) -> DataFrame:
    """Return `city`, `weather_date`, readings and `run_date` for each day of each valid response.

    Invalid dates are dropped, and duplicate days within a response keep only the last occurrence.
    Deduplication happens within each response, without a shuffle, so this also works on a stream.
    """
    sorted_days_sql = """IF(
        size(array_distinct(days.day_text)) < n_days,
        sort_array(transform(days, (day, at) -> struct(day.day_text AS text, at, day))),
        NULL)"""
    dedup_sql = "filter(by_day, (one, at) -> one.text IS DISTINCT FROM get(by_day, at + 1).text)"
    daily_df = answers.flatten(
        answers.classify_responses(responses)
        .withColumn("by_day", F.expr(sorted_days_sql))
        .withColumn("days", F.expr(f"coalesce({dedup_sql}.day, days)"))
    )
    parsed_df = daily_df.withColumn("weather_date", cells.ISO_DATE.lenient("day_text"))
    return parsed_df.filter("weather_date IS NOT NULL").select(
        "city", "weather_date", *READINGS, "run_date"
    )


def latest_readings(readings: DataFrame, order_by: str = "run_date") -> DataFrame:
    """Return each reading's latest non-null value and the `last_run_date` per city and day.

    Equivalent to applying the runs oldest first, even with out-of-order or duplicate rows.
    On a stream, this keeps one small row of state per city and day.
    """
    latest_exprs = [
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, {order_by})) AS {name}")
        for name in READINGS
    ]
    last_run_date = F.expr("max(run_date) AS last_run_date")
    return readings.groupBy("city", "weather_date").agg(*latest_exprs, last_run_date)


def revision_sizes(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize how each run's maximum temperatures differ from the most recent prior values.

    Staged weather is the initial baseline. `n_rebanded` counts the days that a revision moves to
    another temperature band, which indicates whether the marts are worth refreshing. Each window
    partition holds one row per run for a single city and day.
    """
    max_temps_df = (
        readings.unionByName(weather, allowMissingColumns=True)
        .filter("temp_max_c IS NOT NULL")
        .select("city", "weather_date", "run_date", "temp_max_c")
        .distinct()
    )
    run_window = Window.partitionBy("city", "weather_date").orderBy("run_date")
    band_changed = TEMPERATURE_BANDS.of("temp_max_c") != TEMPERATURE_BANDS.of("earlier")
    return (
        max_temps_df.withColumn("earlier", F.lag("temp_max_c").over(run_window))
        .filter("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(earlier IS NULL) AS n_new"),
            F.expr("count_if(temp_max_c != earlier) AS n_revised"),
            F.count_if(band_changed).alias("n_rebanded"),
            F.expr("max(abs(temp_max_c - earlier)) AS largest_change_c"),
        )
    )
