"""Extract weather for all cities from the API, with an all-or-nothing fallback to the snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from thermotill.fields import WEATHER_LAYOUT
from thermotill.operators.conform import to_layout
from thermotill.sources.snapshot import Snapshot
from thermotill.sources.tables import read_table
from thermotill.storage.warehouse import Warehouse
from thermotill.weather import answers
from thermotill.weather.service import WeatherService

RAW_WEATHER = "raw.weather"

log = logging.getLogger(__name__)


class MalformedResponseError(ValueError):
    """Raised when every request succeeded but at least one response is malformed."""


@dataclass(frozen=True)
class ExtractionResult:
    """The outcome of a run. `source` is 'live', 'snapshot', or None if the run ended in error."""

    run_date: date
    n_failed: int
    n_malformed: int

    @property
    def source(self) -> str | None:
        if self.n_failed:
            return "snapshot"
        return None if self.n_malformed else "live"


@dataclass(frozen=True)
class WeatherExtraction:
    """Loads the raw weather table without ever mixing live and snapshot rows.

    If any request fails, the run falls back to the full snapshot, and raises if there is none.
    Otherwise a malformed response fails the run and leaves the data unchanged. A successful run
    publishes its own rows and saves them as the new snapshot. A failed geocoding request only falls
    back to the default coordinates.
    """

    cities: DataFrame
    service: WeatherService
    snapshot: Snapshot

    def run(self, warehouse: Warehouse, run_date: date) -> ExtractionResult:
        """Run a single extraction, raising `MalformedResponseError` if it ends in error."""
        (run,) = self.replay(warehouse, [run_date])
        if not run.source:
            raise MalformedResponseError(
                f"{run.n_malformed} malformed weather answers on {run_date}"
            )
        return run

    def replay(
        self, warehouse: Warehouse, run_dates: Sequence[date]
    ) -> Iterator[ExtractionResult]:
        """Run extractions in date order, yielding each result after its writes are applied.

        Requests don't depend on earlier runs, so they are all sent and counted in a single batch.
        """
        fetched_df, runs = self._ask(warehouse, run_dates)
        for run in runs:
            if run.source == "live":
                self._serve_live(warehouse, fetched_df, run)
            elif run.source == "snapshot":
                warehouse.replace(RAW_WEATHER, self.snapshot.load())
            yield run

    def load_latest(self, warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
        """Load and return the raw weather table from the last successful run, or else the snapshot.

        Later runs would leave the last successful run's rows in place, so only those are written.
        """
        fetched_df, runs = self._ask(warehouse, run_dates)
        if successful_runs := [run for run in runs if run.source == "live"]:
            return self._serve_live(warehouse, fetched_df, successful_runs[-1])
        return warehouse.replace(RAW_WEATHER, self.snapshot.load())

    def _ask(
        self, warehouse: Warehouse, run_dates: Sequence[date]
    ) -> tuple[DataFrame, list[ExtractionResult]]:
        fetched_df = self.service.fetch(
            self.cities, run_dates, warehouse.work_folder("weather")
        )
        count_rows = fetched_df.groupBy("run_date", "outcome").count().collect()
        counts = {(run_date, outcome): n for run_date, outcome, n in count_rows}
        runs = []
        for day in sorted(run_dates):
            run = ExtractionResult(
                day, counts.get((day, "failed"), 0), counts.get((day, "malformed"), 0)
            )
            if run.source == "snapshot":
                log.warning(
                    "weather run %s: %d failed, serving the snapshot", day, run.n_failed
                )
            elif not run.source:
                log.error(
                    "weather run %s: %d malformed, serving nothing",
                    day,
                    run.n_malformed,
                )
            runs.append(run)
        return fetched_df, runs

    def _serve_live(
        self, warehouse: Warehouse, fetched_df: DataFrame, run: ExtractionResult
    ) -> DataFrame:
        days_df = answers.flatten(fetched_df.filter(f"run_date = DATE'{run.run_date}'"))
        stored_df = warehouse.replace(RAW_WEATHER, to_layout(days_df, WEATHER_LAYOUT))
        self.snapshot.save(stored_df)
        return stored_df


def warehouse_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the snapshot persisted in the warehouse between extractions."""
    return Snapshot(warehouse.spark, warehouse.work_folder("snapshot"))


def open_extraction(
    warehouse: Warehouse, source_dir: str, service: WeatherService
) -> WeatherExtraction:
    """Create an extraction for the source's cities, seeding a missing snapshot from the source."""
    spark = warehouse.spark
    snapshot = warehouse_snapshot(warehouse)
    if not snapshot.exists():
        snapshot.save(read_table(spark, source_dir, "weather_snapshot"))
    return WeatherExtraction(read_table(spark, source_dir, "cities"), service, snapshot)
