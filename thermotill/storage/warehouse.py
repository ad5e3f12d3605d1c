"""File-based warehouse with one folder of tables per layer."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from contextlib import AbstractContextManager, ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermotill.functions import quoting
from thermotill.operators.conform import stack
from thermotill.session import run_concurrently, apply_task_size_defaults
from thermotill.storage import scratch
from thermotill.storage.files import Files
from thermotill.storage.manifest import Manifest
from thermotill.storage.saves import VersionedFolder
from thermotill.storage.table import Table

TABLE_NAME_PATTERN = re.compile(r"([a-z][a-z0-9_]*)\.([a-z][a-z0-9_]*)")

# The date column each table's files are sorted by, enabling data skipping on date range filters.
SORT_COLUMNS = {
    "staging.sales": "sale_date",
    "staging.revised_weather": "weather_date",
    "mart.store_daily": "sale_date",
    "live.store_daily": "sale_date",
    "live.rolling_revenue": "last_day",
    "live.weather": "weather_date",
}

_NAMING_LOCK = threading.Lock()


class Warehouse:
    """A collection of tables named `layer.table` under one root folder.

    Without a root, tables are stored in scratch space until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        apply_task_size_defaults(spark)
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch.new_folder(spark, "warehouse")
        self.manifest = Manifest(spark, self.root)

    def table(self, name: str) -> Table:
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"a table is named like 'mart.store_daily', not {name!r}")
        return Table(
            self.spark, self.manifest, name.replace(".", "/"), SORT_COLUMNS.get(name)
        )

    def together(self) -> AbstractContextManager[None]:
        """Open a transaction that reads a consistent snapshot and commits changes atomically."""
        return self.manifest.together()

    def work_folder(self, name: str) -> str:
        """Return the path of a job's working folder, which is never listed as a table."""
        return f"{self.root}/_work/{name}"

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, creating its layer if needed, and return the stored rows."""
        return self.table(name).replace(df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)

    def names(self, layer: str | None = None) -> list[str]:
        """Return the sorted names of committed tables, optionally limited to one layer."""
        files = Files(self.spark)
        schemas = [layer] if layer else files.folders(self.root)
        names = [
            f"{schema}.{table}"
            for schema in schemas
            for table in files.folders(f"{self.root}/{schema}")
        ]
        return [
            name
            for name in names
            if TABLE_NAME_PATTERN.fullmatch(name) and self.table(name).exists()
        ]

    def row_counts(self, layer: str | None = None) -> DataFrame:
        """Return layer, table_name and n_rows for each table, counted from Parquet footers."""
        with self.together():
            counts = [
                self.read(name).selectExpr(
                    *map(quoting.text, name.split(".")), "count(*)"
                )
                for name in self.names(layer)
            ]
        empty_df = self.spark.range(0).selectExpr("''", "''", "id")
        return stack(
            df.toDF("layer", "table_name", "n_rows") for df in counts or [empty_df]
        )

    def superseded(self) -> list[str]:
        """Return unreferenced folders, which are safe to delete once jobs reading them finish."""
        files = Files(self.spark)
        work_dir = f"{self.root}/_work"
        job_dirs = [f"{work_dir}/{name}" for name in files.folders(work_dir)]
        paths = job_dirs + [
            f"{path}/{name}" for path in job_dirs for name in files.folders(path)
        ]
        outputs = (VersionedFolder(self.spark, path) for path in paths)
        tables = (
            Table(self.spark, self.manifest, name) for name in self.manifest.entries()
        )
        return sorted(
            folder for dataset in (*tables, *outputs) for folder in dataset.superseded()
        )

    def register(self, prefix: str = "", follow: bool = True) -> list[str]:
        """Register each table as the catalog view `prefix` + `layer.table`, for SQL and BI tools.

        With `follow`, the views are refreshed whenever this instance commits a table change.
        """
        if follow:
            self.manifest.after_save.append(
                partial(self.register, prefix, follow=False)
            )
        names = self.names()
        for name in names:
            layer, table = name.split(".")
            schema = quoting.identifier(prefix + layer)
            statement = self.table(name).statement()
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} AS {statement}")
        return [prefix + name for name in names]

    def sql(
        self, statement: str, temp_views: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Query the stored tables, as `layer.table`, and the named DataFrames in `temp_views`.

        The DataFrames are never persisted, and their views are dropped when this returns or raises.
        """
        with _NAMING_LOCK, ExitStack() as cleanup:
            self.register(follow=False)
            for name, df in (temp_views or {}).items():
                df.createTempView(quoting.identifier(name))
                cleanup.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(statement)
