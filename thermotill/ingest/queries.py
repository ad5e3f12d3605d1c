"""Entry points for ingesting landed files and feeds with different schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import FIELDS, HISTORY_LAYOUT, RECENT_LAYOUT
from thermotill.functions.quoting import identifier
from thermotill.operators.conform import conform, rename, stack, to_layout
from thermotill.sources.csv_feeds import read_csv, write_csv
from thermotill.sources.tables import read_feeds, read_table
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse


def union_by_name(
    spark: SparkSession,
    source_dir: str,
    unmapped: tuple[str, ...] = ("idade", "genero"),
) -> DataFrame:
    """Union both feeds using a partial column mapping, preserving all rows and unmapped columns."""
    feeds = read_feeds(spark, source_dir)
    mapping = {
        name: field for name, field in RECENT_LAYOUT.items() if name not in unmapped
    }
    renamed = [
        rename(feeds["history"], HISTORY_LAYOUT),
        rename(feeds["recent"], mapping),
    ]
    unioned = stack(renamed, allow_missing=True)
    return unioned.select(
        *map(identifier, dict.fromkeys([*FIELDS, *unmapped, *unioned.columns]))
    )


def csv_drift_export(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the history as CSV with the recent feed's column names and order, and read it back."""
    sales = conform(read_table(spark, source_dir, "sales_history"), HISTORY_LAYOUT)
    output_dir = export_dir or scratch.new_folder(spark, "export")
    path = write_csv(to_layout(sales, RECENT_LAYOUT), output_dir, "sales_history")
    return read_csv(spark, path, marks=())
