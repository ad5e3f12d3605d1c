"""Fetch one period's weather for any number of cities, across as many days as the quota requires."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.fields import READINGS, WEATHER_LAYOUT
from thermotill.operators.conform import to_layout
from thermotill.sources.snapshot import Snapshot
from thermotill.storage import scratch
from thermotill.storage.manifest import Manifest
from thermotill.storage.table import Table
from thermotill.storage.warehouse import Warehouse
from thermotill.weather import answers
from thermotill.weather.extraction import RAW_WEATHER
from thermotill.weather.quota import Quota
from thermotill.weather.service import WeatherService

CALLS_PER_ATTEMPT = 2

_ATTEMPT_SCHEMA = f"""city string, asked_on date, run_date date, latitude double, longitude double,
    http_status int, error string, outcome string, n_days int,
    days array<struct<day_text: string, {", ".join(f"{name}: double" for name in READINGS)}>>"""


@dataclass(frozen=True)
class WeatherCycle:
    """A resumable weather fetch that retries cities within a daily API quota.

    A city is pending until it has a valid response or reaches `max_attempts`, if set.

    Attempts are persisted per period in the quota directory, so any later job resumes with the
    pending cities, while a different period starts from scratch. To simulate a cycle from recorded
    responses, pass their run dates as `replayed_runs`: a city's k-th attempt replays the k-th run.
    """

    cities: DataFrame
    service: WeatherService
    quota: Quota
    snapshot: Snapshot
    max_attempts: int | None = None
    replayed_runs: Sequence[date] | None = None

    def __post_init__(self) -> None:
        if self.quota.daily_calls < CALLS_PER_ATTEMPT:
            raise ValueError(f"one attempt takes {CALLS_PER_ATTEMPT} calls")

    def progress(self) -> DataFrame:
        """Return each city's latest attempt and `n_attempts`. Unattempted cities are 'deferred'."""
        attempts_df = self._attempts().drop("days")
        latest_df = attempts_df.groupBy("city").agg(
            F.expr("max_by(struct(*), asked_on) AS last"),
            F.expr("int(count(*)) AS n_attempts"),
        )
        attempted_df = latest_df.select("last.*", "n_attempts")
        progress_df = self.cities.select("city").join(attempted_df, "city", "left")
        return progress_df.fillna({"outcome": "deferred", "n_attempts": 0})

    def work(self, today: date) -> None:
        """Fetch pending cities within today's quota, at most once each, fewest attempts first."""
        eligible_df = self._open().filter(
            f"asked_on IS NULL OR asked_on < DATE'{today}'"
        )
        queue_df = scratch.materialize(
            self.cities.join(eligible_df.select("city", "n_attempts"), "city")
        )
        if not (
            n_granted := self.quota.book(today, queue_df.count(), CALLS_PER_ATTEMPT)
        ):
            return
        run_date = F.lit(today)
        if self.replayed_runs is not None:
            run_date = F.get(
                F.lit(list(self.replayed_runs)).cast("array<date>"), "n_attempts"
            )
        batch_df = (
            queue_df.orderBy("n_attempts", "city")
            .limit(n_granted)
            .withColumn("run_date", run_date)
        )
        fetched_df = self.service.fetch_each(
            batch_df, scratch.new_folder(batch_df.sparkSession, "answers")
        )
        self._table.append(
            fetched_df.withColumn("asked_on", F.lit(today)).to(self._attempts().schema)
        )

    def work_until_done(self, first_day: date) -> None:
        """Simulate consecutive daily runs, without waiting, until no city is pending."""
        if self.max_attempts is None or self.replayed_runs is None:
            raise ValueError(
                "only a replay with a limit on attempts can run ahead of the calendar"
            )
        today = first_day
        while not self._open().isEmpty():
            self.work(today)
            today += timedelta(days=1)

    def serve(self, warehouse: Warehouse) -> str:
        """Overwrite the raw weather table and return the source used, 'live' or 'snapshot'.

        Live data is used only if every city has a valid response, and also replaces the snapshot.
        """
        if not self.is_complete():
            warehouse.replace(RAW_WEATHER, self.snapshot.load())
            return "snapshot"
        valid_df = (
            self._attempts()
            .filter("outcome = 'ok'")
            .join(self.cities, "city", "left_semi")
        )
        days_df = to_layout(answers.flatten(valid_df), WEATHER_LAYOUT)
        self.snapshot.save(warehouse.replace(RAW_WEATHER, days_df))
        return "live"

    def is_complete(self) -> bool:
        return self.progress().filter("outcome != 'ok'").isEmpty()

    def load_latest(self, warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
        """Fetch on each run date, then refresh and return the raw weather table.

        Intended for rebuilds that cannot wait for the cycle to complete.
        """
        for today in sorted(run_dates):
            self.work(today)
        self.serve(warehouse)
        return warehouse.read(RAW_WEATHER)

    @cached_property
    def _table(self) -> Table:
        spark, service = self.quota.spark, self.service
        config_hash = hashlib.sha256(
            f"{service.archive_url} {service.time_zone}".encode()
        ).hexdigest()[:8]
        period_dir = (
            f"{self.quota.folder}/{service.first_day}_{service.last_day}_{config_hash}"
        )
        return Table(spark, Manifest(spark, period_dir), "attempts")

    def _attempts(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return self.quota.spark.read.schema(_ATTEMPT_SCHEMA).parquet()

    def _open(self) -> DataFrame:
        incomplete_df = self.progress().filter("outcome != 'ok'")
        if self.max_attempts is None:
            return incomplete_df
        return incomplete_df.filter(F.col("n_attempts") < self.max_attempts)
