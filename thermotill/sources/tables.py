"""Source table readers. Each table is a `NAME.parquet` file or folder in the source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import FEED_LAYOUTS
from thermotill.session import scale_shuffle_partitions
from thermotill.storage.files import Files

_RESPONSE_SCHEMA = "city string, run_date date, http_status int, body string"

# Explicit schemas for readers that must not use schema inference: streaming, JSON and CSV.
SCHEMAS = {
    **{
        f"sales_{feed}": ", ".join(f"{name} string" for name in layout)
        for feed, layout in FEED_LAYOUTS.items()
    },
    "sales_files": "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string",
    "column_aliases": "source_name string, field_name string, priority int",
    "cities": "city string, latitude double, longitude double",
    "geocode_responses": _RESPONSE_SCHEMA,
    "weather_responses": _RESPONSE_SCHEMA,
    "weather_snapshot": (
        "cidade string, data string, temp_max_c double, temp_min_c double, precipitacao_mm double"
    ),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table using its files' schema, so that missing columns can be detected."""
    path = f"{source_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if name.removeprefix("sales_") in FEED_LAYOUTS:
        scale_shuffle_partitions(spark, Files(spark).size_of_matches(path))
    return df


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Return the sales feeds keyed by name, each with its source column names."""
    return {
        feed: read_table(spark, source_dir, f"sales_{feed}") for feed in FEED_LAYOUTS
    }
