"""Incremental loading of raw sales from overlapping or resent exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.fields import FIELDS
from thermotill.ingest.aliases import Aliases, read_by_alias
from thermotill.operators.conform import distinct_rows
from thermotill.operators.joins import null_safe_join
from thermotill.operators.screening import prefilter_by_key
from thermotill.sources import landing
from thermotill.storage import scratch
from thermotill.storage.table import Table
from thermotill.storage.warehouse import Warehouse

DISTINCT_SALES = "raw.distinct_sales"
EXPORTS = "raw.current_exports"
EXPORT_LINES = "raw.current_export_lines"

# Sort key for files with the same name. The highest value is the current version.
VERSION = "struct(landed_at, file_id)"


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Materialize and return the distinct raw sales in `incoming` that are not in `existing`.

    `existing` is prefiltered during the scan, so only rows that may match the batch are shuffled.
    """
    batch = scratch.materialize(distinct_rows(incoming.select(*FIELDS), FIELDS))
    candidates = prefilter_by_key(existing.select(*FIELDS), batch, FIELDS).distinct()
    return scratch.materialize(null_safe_join(batch, candidates, FIELDS, "left_anti"))


def append_new(warehouse: Warehouse, raw_sales: DataFrame) -> DataFrame:
    """Append and return the distinct rows not already in `raw.distinct_sales`."""
    table = warehouse.table(DISTINCT_SALES)
    if not table.exists():
        return table.replace(distinct_rows(raw_sales.select(*FIELDS), FIELDS))
    new_rows = find_new_rows(raw_sales, table.read())
    table.append(new_rows)
    return new_rows


def find_newer_versions(files: DataFrame, versions_table: Table) -> DataFrame:
    """Return the latest file for each export that is new or newer than its stored version.

    The output columns are `file_name`, `landed_at`, `file_id` and `is_resent`.
    """
    incoming = files.groupBy("file_name").agg(F.expr(f"max({VERSION}) AS version"))
    current = versions_table.read() if versions_table.exists() else files.limit(0)
    return (
        incoming.join(
            current.selectExpr("file_name", f"{VERSION} AS current"),
            "file_name",
            "left",
        )
        .filter("current IS NULL OR version > current")
        .selectExpr("file_name", "version.*", "current IS NOT NULL AS is_resent")
    )


def apply_exports(warehouse: Warehouse, files: DataFrame, aliases: Aliases) -> None:
    """Upsert landed files into `raw.current_export_lines`. Files may arrive out of order.

    A newer version of an export replaces all its lines. `raw.current_exports` tracks the version
    of every export, including empty ones, so superseded files are never parsed.
    """
    exports_table = warehouse.table(EXPORTS)
    lines_table = warehouse.table(EXPORT_LINES)
    with warehouse.together():
        accepted = scratch.materialize(find_newer_versions(files, exports_table))
        exports_table.upsert(accepted.drop("is_resent"), ["file_name"])
        csv_texts = files.select("file_id", "csv_text").join(accepted, "file_id")
        parsed = read_by_alias(landing.chunks_of_table(csv_texts), aliases)
        lines = parsed.select("file_id", "record_no", "file_name", *FIELDS)
        lines_table.upsert(lines, ["file_name"], accepted.filter("is_resent"))


def split_first_versions(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into the first version of each export and the resent versions."""
    first_ids = files.groupBy("file_name").agg(
        F.expr(f"min({VERSION}).file_id AS file_id")
    )
    return files.join(first_ids, "file_id", "left_semi"), files.join(
        first_ids, "file_id", "left_anti"
    )
