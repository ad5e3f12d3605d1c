"""Query the geocoding and weather archive APIs for a DataFrame of cities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.sources.tables import read_table
from thermotill.sources.transport import HttpTransport, RecordedTransport, Transport
from thermotill.storage.saves import VersionedFolder
from thermotill.weather import answers


@dataclass(frozen=True)
class WeatherService:
    """Geocoding and archive API client with configurable endpoints, transports and date range.

    Input rows must have a unique `city` and fallback `latitude` and `longitude`. Each method queries
    its endpoints once per city and run and persists every response or error under `landing_dir`.
    Results are read back from there, so downstream actions never resend the requests.
    """

    geocoder: Transport = field(default_factory=HttpTransport)
    archive: Transport = field(default_factory=HttpTransport)
    first_day: date = date(2026, 6, 1)
    last_day: date = date(2026, 9, 1)
    time_zone: str = "America/Sao_Paulo"
    language: str = "pt"
    geocoder_url: str = "https://geocoding-api.open-meteo.com/v1/search"
    archive_url: str = "https://archive-api.open-meteo.com/v1/archive"

    def geocode(
        self, cities: DataFrame, run_dates: Sequence[date], landing_dir: str
    ) -> DataFrame:
        """Return coordinates per run and city, as parsed by `answers.coordinates`."""
        return self._geocode_each(_explode_run_dates(cities, run_dates), landing_dir)

    def fetch(
        self, cities: DataFrame, run_dates: Sequence[date], landing_dir: str
    ) -> DataFrame:
        """Fetch weather per run and city.

        Returns the output of `answers.classify_responses`, including the requested location.
        """
        return self.fetch_each(_explode_run_dates(cities, run_dates), landing_dir)

    def fetch_each(self, cities: DataFrame, landing_dir: str) -> DataFrame:
        """Like `fetch`, for cities that each have their own `run_date`."""
        params = {
            "start_date": self.first_day,
            "end_date": self.last_day,
            "daily": ",".join(answers.DAILY_MEASURES),
            "timezone": self.time_zone,
        }
        url = _build_url(
            self.archive_url, params, latitude="latitude", longitude="longitude"
        )
        requests = self._geocode_each(cities, landing_dir).withColumn("url", url)
        return answers.classify_responses(
            _persist_responses(self.archive(requests), f"{landing_dir}/archive_answers")
        )

    def _geocode_each(self, cities: DataFrame, landing_dir: str) -> DataFrame:
        params = {"count": 1, "language": self.language, "format": "json"}
        url = _build_url(self.geocoder_url, params, name="city").alias("url")
        requests = cities.select("run_date", "city", "latitude", "longitude", url)
        responses = _persist_responses(
            self.geocoder(requests), f"{landing_dir}/geocoder_answers"
        )
        return answers.coordinates(responses)


def load_recorded_service(
    spark: SparkSession, source_dir: str
) -> tuple[WeatherService, list[date]]:
    """Return a service that replays the responses recorded in `source_dir`, and their run dates."""
    geocoder, archive = (
        RecordedTransport(
            read_table(spark, source_dir, table_name), answers.REQUEST_KEY
        )
        for table_name in ("geocode_responses", "weather_responses")
    )
    return WeatherService(geocoder, archive), get_recorded_run_dates(archive.responses)


def get_recorded_run_dates(responses: DataFrame) -> list[date]:
    """Collect the distinct recorded run dates, oldest first (at most one per calendar day)."""
    return sorted(
        run_date for (run_date,) in responses.select("run_date").distinct().collect()
    )


def _explode_run_dates(cities: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    return cities.withColumn(
        "run_date", F.explode(F.lit(list(run_dates)).cast("array<date>"))
    )


def _build_url(
    endpoint: str, params: dict[str, object], **column_params: str
) -> Column:
    parts = [quoting.text(f"{endpoint}?{urlencode(params)}")]
    parts += [
        f"'&{name}=', url_encode(string({column}))"
        for name, column in column_params.items()
    ]
    return F.expr(f"concat({', '.join(parts)})")


def _persist_responses(responses: DataFrame, path: str) -> DataFrame:
    spark = responses.sparkSession
    version_dir = VersionedFolder(spark, path).add(
        responses.write.partitionBy("run_date").parquet
    )
    return spark.read.schema(responses.schema).parquet(version_dir)
