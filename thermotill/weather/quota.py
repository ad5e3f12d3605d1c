"""Daily call quota for the weather API, shared by all jobs that use it."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from thermotill.storage.files import Files

DAILY_CALL_LIMIT = 10_000
FOLDER_SETTING = "spark.thermotill.weather.dir"

_RESERVATION_LOCK = threading.Lock()


@dataclass(frozen=True)
class Quota:
    """Tracks the number of API calls reserved per day.

    Calls are reserved before they are sent, so an interrupted run still counts against the quota.
    Retrying a lost task resends its calls, so leave some headroom below a hard limit.
    """

    spark: SparkSession
    folder: str
    daily_calls: int = DAILY_CALL_LIMIT

    @classmethod
    def shared(cls, spark: SparkSession, daily_calls: int = DAILY_CALL_LIMIT) -> Quota:
        """Return the live API's shared quota, which persists across applications and warehouses."""
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_weather_service"
        return cls(spark, spark.conf.get(FOLDER_SETTING, default_dir), daily_calls)

    def book(self, day: date, n_requested: int, calls_per_attempt: int) -> int:
        """Reserve the day's quota for up to `n_requested` attempts and return the number granted."""
        files = Files(self.spark)
        path = f"{self.folder}/calls/{day}"
        with _RESERVATION_LOCK:
            n_reserved = (
                int(files.text(path) or self.daily_calls) if files.exists(path) else 0
            )
            n_granted = min(
                n_requested, max(self.daily_calls - n_reserved, 0) // calls_per_attempt
            )
            if n_granted:
                files.write_marker(
                    path, str(n_reserved + n_granted * calls_per_attempt)
                )
        return n_granted
