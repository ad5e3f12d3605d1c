"""Entry points for weather. All but `weather_fetch_live` replay the recorded responses."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.fields import WEATHER_LAYOUT
from thermotill.operators.conform import conform, stack
from thermotill.plans.layers import Layers
from thermotill.sources.tables import read_table
from thermotill.sources.transport import RecordedTransport
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse
from thermotill.weather import answers, coverage, revisions
from thermotill.weather.cycle import WeatherCycle
from thermotill.weather.extraction import (
    RAW_WEATHER,
    open_extraction,
    warehouse_snapshot,
)
from thermotill.weather.quota import DAILY_CALL_LIMIT, Quota
from thermotill.weather.service import (
    WeatherService,
    get_recorded_run_dates,
    load_recorded_service,
)

REQUEST_REPORT = (
    "run_date",
    "city",
    "latitude",
    "longitude",
    "http_status",
    "outcome",
    "n_days",
)


def geocode_with_fallback(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Geocode each listed city per run, using the first result or else its default coordinates."""
    responses_df = read_table(spark, source_dir, "geocode_responses")
    service = WeatherService(
        geocoder=RecordedTransport(responses_df, answers.REQUEST_KEY)
    )
    landing_dir = Warehouse(spark, warehouse_dir).work_folder("weather")
    cities_df = read_table(spark, source_dir, "cities")
    return service.geocode(cities_df, get_recorded_run_dates(responses_df), landing_dir)


def weather_fetch(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Geocode each listed city, fetch its weather, land the responses and classify each request."""
    service, run_dates = load_recorded_service(spark, source_dir)
    landing_dir = Warehouse(spark, warehouse_dir).work_folder("weather")
    cities_df = read_table(spark, source_dir, "cities")
    return service.fetch(cities_df, run_dates, landing_dir).select(*REQUEST_REPORT)


def weather_fetch_live(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    service: WeatherService | None = None,
) -> DataFrame:
    """Fetch weather for pending cities from the live API, within today's call quota.

    Once every city has a valid response, the data replaces the warehouse's raw table and snapshot.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cities_df = read_table(spark, source_dir, "cities")
    snapshot = warehouse_snapshot(warehouse)
    cycle = WeatherCycle(
        cities_df, service or WeatherService(), Quota.shared(spark), snapshot
    )
    cycle.work(datetime.now(UTC).date())
    if cycle.is_complete():
        cycle.serve(warehouse)
    return cycle.progress().select(*REQUEST_REPORT, "error")


def weather_quota_cycle(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    daily_calls: int = DAILY_CALL_LIMIT,
    max_attempts: int = 3,
) -> DataFrame:
    """Simulate a multi-day fetch of all cities under a daily quota, and load the raw table."""
    warehouse = Warehouse(spark, warehouse_dir)
    service, run_dates = load_recorded_service(spark, source_dir)
    extraction = open_extraction(warehouse, source_dir, service)
    quota = Quota(spark, warehouse.work_folder("rehearsed_quota"), daily_calls)
    cycle = WeatherCycle(
        extraction.cities, service, quota, extraction.snapshot, max_attempts, run_dates
    )
    cycle.work_until_done(first_day=service.last_day + timedelta(days=1))
    source = cycle.serve(warehouse)
    by_city = conform(warehouse.read(RAW_WEATHER), WEATHER_LAYOUT).groupBy("city")
    stats_df = by_city.agg(
        F.expr("count(*) AS n_rows"), F.expr("avg(temp_max_c) AS avg_temp_max_c")
    )
    day_no = F.datediff("asked_on", F.lit(service.last_day)).alias("last_day_no")
    progress_df = cycle.progress().select("city", "n_attempts", day_no, "outcome")
    report_df = progress_df.withColumn("source", F.lit(source)).join(
        stats_df, "city", "left"
    )
    return report_df.fillna({"n_rows": 0})


def flatten_daily_json(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """One row per usable answer and day. Malformed answers go to `quarantine.weather_answers`."""
    responses_df = answers.deduplicate_responses(
        read_table(spark, source_dir, "weather_responses")
    )
    classified_df = scratch.materialize(answers.classify_responses(responses_df))
    errors_df = classified_df.filter("outcome = 'malformed'").select(
        *answers.REQUEST_KEY, "problem"
    )
    Warehouse(spark, warehouse_dir).replace("quarantine.weather_answers", errors_df)
    return answers.flatten(classified_df)


def extract_weather(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay every extraction run and return the live or snapshot rows that each one published."""
    warehouse = Warehouse(spark, warehouse_dir)
    service, run_dates = load_recorded_service(spark, source_dir)
    extraction = open_extraction(warehouse, source_dir, service)

    def add_run_metadata(df: DataFrame, run_date: date, source: str) -> DataFrame:
        metadata_cols = (f"DATE'{run_date}' AS run_date", f"'{source}' AS source")
        return conform(df, WEATHER_LAYOUT).selectExpr(*metadata_cols, "*")

    # Checkpoint each run's output before the next run overwrites the raw table.
    run_dfs = [
        add_run_metadata(
            scratch.checkpoint(warehouse.read(RAW_WEATHER)), run.run_date, run.source
        )
        for run in extraction.replay(warehouse, run_dates)
        if run.source
    ]
    return stack(
        run_dfs
        or [add_run_metadata(extraction.snapshot.load().limit(0), date.max, "snapshot")]
    )


def json_snapshot_roundtrip(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the weather snapshot as JSON records and load it back."""
    snapshot = warehouse_snapshot(Warehouse(spark, warehouse_dir))
    snapshot.save(read_table(spark, source_dir, "weather_snapshot"))
    return conform(snapshot.load(), WEATHER_LAYOUT)


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales with no temperature, which default to the hottest band, by city and reason."""
    layers = Layers(spark, source_dir)
    sales_df = layers.sales_of("sale_date", "city", "units", "revenue")
    return coverage.find_coverage_gaps(sales_df, layers.weather)


def interpolate_weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled daily series of maximum temperatures for each city."""
    return coverage.fill_daily_series(Layers(spark, source_dir).weather)


def city_spelling_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return city spellings in sales that are not in the city list, with their likely matches."""
    cities_df = read_table(spark, source_dir, "cities")
    sales_df = Layers(spark, source_dir).sales_of("city")
    return coverage.match_city_spellings(sales_df, cities_df)


def repaired_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how spelling fixes and gap filling would reclassify revenue that defaults to hot."""
    layers = Layers(spark, source_dir)
    sales_df = layers.sales_of("sale_date", "city", "units", "revenue")
    return coverage.repaired_bands(sales_df, layers.weather)


def weather_revision_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many maximum temperatures each run added or revised, and by how much."""
    fetched_df = revisions.extract_daily_readings(
        read_table(spark, source_dir, "weather_responses")
    )
    return revisions.revision_sizes(Layers(spark, source_dir).weather, fetched_df)
