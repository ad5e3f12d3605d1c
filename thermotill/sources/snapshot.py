"""The weather snapshot: the last complete extraction, stored as JSON records."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.fields import WEATHER_LAYOUT
from thermotill.operators.conform import stack
from thermotill.sources import blocks
from thermotill.sources.tables import SCHEMAS
from thermotill.storage.files import Files, escape_glob
from thermotill.storage.saves import VersionedFolder


class Snapshot:
    """A versioned snapshot folder, or an existing read-only JSON file.

    The current snapshot is the only copy of the fallback data, so it must not be overwritten in
    place. Each save writes to its own subfolder and becomes visible only once committed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark)
        self._saves = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._files_by_form())

    def save(self, weather: DataFrame) -> None:
        """Replace the snapshot with the given raw weather rows, written as JSON Lines."""
        records = weather.select(*WEATHER_LAYOUT)
        self._saves.add(records.write.option("ignoreNullFields", False).json)

    def load(self) -> DataFrame:
        """Load the raw weather rows. Each file contains JSON Lines or a single JSON array."""
        paths_by_format = self._files_by_form()
        if not paths_by_format:
            raise FileNotFoundError(f"no weather snapshot at {self.path}")
        return stack(
            self.spark.read.json(
                paths, SCHEMAS["weather_snapshot"], multiLine=is_array, mode="FAILFAST"
            )
            for is_array, paths in paths_by_format.items()
        )

    def _files_by_form(self) -> dict[bool, list[str]]:
        """Group the current snapshot's paths by whether they contain a JSON array."""
        if current_path := self._saves.current():
            return {False: [current_path]}
        if not self._files.exists(self.path):
            return {}
        lines = blocks.read_lines(self.spark, self.path).filter(r"line RLIKE r'\S'")
        is_array_expr = F.expr(
            r"min_by(line RLIKE r'\A\s*\[', struct(block, id)) AS is_array"
        )
        file_formats = lines.groupBy("file_path").agg(is_array_expr)
        groups = (
            file_formats.groupBy("is_array").agg(F.collect_list("file_path")).collect()
        )
        return {
            is_array: [escape_glob(unquote(uri)) for uri in uris]
            for is_array, uris in groups
        }
