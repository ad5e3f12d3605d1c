"""Access to the model's tables as lazy DataFrames, read from storage or derived on demand."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import FEED_LAYOUTS
from thermotill.plans import marts, staging
from thermotill.session import run_concurrently, apply_task_size_defaults
from thermotill.sources.tables import read_table
from thermotill.storage import scratch
from thermotill.storage.files import Files
from thermotill.storage.warehouse import Warehouse

MARTS = ("mart.store_daily", "mart.flavor_band", "mart.customers")


class Layers:
    """Raw, staging and mart tables backed by a built warehouse or a folder of source tables.

    With a warehouse, tables are read from storage, so a report costs only a pruned scan of one.
    Source tables are staged and aggregated on the fly, as part of the report's query plan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_task_size_defaults(spark)
        self.spark = spark
        self.folder = folder
        is_warehouse = Files(spark).exists(f"{folder}/staging")
        self._warehouse = Warehouse(spark, folder) if is_warehouse else None

    def feed(self, name: str) -> DataFrame:
        """Return a sales feed with its source column names."""
        table = f"sales_{name}"
        return self._stored_or(
            f"raw.{table}", lambda: read_table(self.spark, self.folder, table)
        )

    def raw_feed(self, name: str) -> DataFrame:
        """Return a sales feed as strings, with canonical field names and missing values as null."""
        return staging.raw_sales({name: self.feed(name)}).drop("feed")

    @cached_property
    def raw_sales(self) -> DataFrame:
        return staging.raw_sales({name: self.feed(name) for name in FEED_LAYOUTS})

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self._stored_or(
            "raw.weather",
            lambda: read_table(self.spark, self.folder, "weather_snapshot"),
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self._stored_or(
            "staging.sales", lambda: staging.stage_sales(self.raw_sales)
        )

    def sales_of(self, *fields: str) -> DataFrame:
        """Return staged sales with at least `fields`. Column pruning makes staging cheaper."""
        return self._stored_or(
            "staging.sales", lambda: staging.stage_sales(self.raw_sales, fields)
        )

    def mart_or_sales(self, mart_name: str, *fields: str) -> DataFrame:
        """Return the stored mart or fall back to staged sales, for sums computable from either."""
        return self._stored_or(mart_name, lambda: self.sales_of(*fields))

    def in_one_state(self, *fields: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return a consistent snapshot of sales, store-days and the flavor mart, even mid-rebuild.

        Source tables are staged once for all three.
        """
        with self._warehouse.together() if self._warehouse else nullcontext():
            if self._warehouse and set(MARTS) <= set(self._warehouse.names("mart")):
                return self.sales_of(*fields), self.store_days, self.flavor_band
            required_fields = list(
                dict.fromkeys([*fields, *marts.STORE_DAYS_FIELDS, *marts.FLAVOR_DAY])
            )
            inputs = (
                self.sales_of(*required_fields).select(*required_fields),
                self.weather,
            )
        materialize_jobs = (partial(scratch.materialize, df) for df in inputs)
        sales, weather = run_concurrently(self.spark, *materialize_jobs)
        store_days = scratch.checkpoint(marts.store_days(sales, weather))
        return sales, store_days, marts.flavor_band(sales, weather)

    def sales_with_weather(self, *fields: str) -> DataFrame:
        return marts.with_weather(
            self.sales_of("sale_date", "city", *fields), self.weather
        )

    @cached_property
    def weather(self) -> DataFrame:
        return self._stored_or(
            "staging.weather", lambda: staging.stage_weather(self.raw_weather)
        )

    @cached_property
    def store_days(self) -> DataFrame:
        """The daily mart without `n_customers`, which no report needs and is costly to derive."""
        return self._stored_or(
            "mart.store_daily",
            lambda: marts.store_days(
                self.sales_of(*marts.STORE_DAYS_FIELDS), self.weather
            ),
        ).drop("n_customers")

    @cached_property
    def flavor_band(self) -> DataFrame:
        return self._stored_or(
            "mart.flavor_band",
            lambda: marts.flavor_band(
                self.sales_of(*marts.FLAVOR_BAND_FIELDS), self.weather
            ),
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._stored_or(
            "mart.customers",
            lambda: marts.customers(self.sales_of(*marts.CUSTOMERS_FIELDS)),
        )

    def _stored_or(
        self, table_name: str, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        if self._warehouse and self._warehouse.table(table_name).exists():
            return self._warehouse.read(table_name)
        return fallback()
