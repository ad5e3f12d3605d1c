"""Entry points for profiling, audits and defect injection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import HISTORY_LAYOUT
from thermotill.operators.conform import (
    conform,
    nullify_missing_values,
    stack,
    to_layout,
)
from thermotill.plans.layers import Layers
from thermotill.quality import audits, defects, profile, rules
from thermotill.quality.defects import DEFAULT_SEED
from thermotill.sources.csv_feeds import read_csv, write_csv
from thermotill.sources.tables import read_table
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse


def preview_rows(spark: SparkSession, folder: str, n_rows: int = 8) -> DataFrame:
    """Return a few rows of the raw history feed. The cost is independent of the feed's size."""
    return Layers(spark, folder).raw_feed("history").limit(n_rows)


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count day-first dates, missing genders and ages, and outliers in the raw history feed."""
    return profile.profile_defects(Layers(spark, folder).raw_feed("history"))


def dedup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that reached staging and those removed as exact duplicates."""
    return profile.reconcile_duplicates(Layers(spark, folder).raw_sales)


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per field in each raw feed and after staging."""
    return profile.count_missing_values(Layers(spark, folder).raw_sales)


def value_counts(
    spark: SparkSession, folder: str, field: str = "customer_gender"
) -> DataFrame:
    """Return the frequency table of a raw history field, with a row for missing values."""
    return profile.frequencies(Layers(spark, folder).raw_feed("history"), field)


def cell_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw date and number formats, and the parse outcome of each in staging."""
    return profile.profile_cell_formats(Layers(spark, folder).raw_sales)


def suspect_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales flagged for an implausibly high unit count."""
    return Layers(spark, folder).sales.filter("is_suspect")


def surviving_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales that are still duplicated after staging, with counts per source feed."""
    return audits.find_surviving_duplicates(Layers(spark, folder).raw_sales)


def revenue_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose reported revenue differs from units times unit price."""
    return audits.find_revenue_mismatches(Layers(spark, folder).sales)


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose name, age or gender varies across sales."""
    sales = Layers(spark, folder).sales_of("customer_id", *audits.CUSTOMER_ATTRIBUTES)
    return audits.find_attribute_conflicts(sales)


def store_trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return date ranges in which a store has no sales, due to closures or missing exports."""
    return audits.find_trading_gaps(Layers(spark, folder).sales)


def inject_date_formats(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the history feed with one in twenty dates reformatted as dd/MM/yyyy."""
    return defects.mix_date_formats(_read_raw_history(spark, folder), seed=seed)


def inject_blanks(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the history feed with gender or age blanked in one of every 33 rows."""
    return defects.blank_demographics(_read_raw_history(spark, folder), seed=seed)


def inject_outliers(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the history feed with one 500-unit outlier that simulates a data entry error."""
    return defects.inject_outlier(_read_raw_history(spark, folder), seed=seed)


def inject_duplicates(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the history feed with ten rows duplicated, and count each row before and after."""
    history_df = _read_raw_history(spark, folder)
    with_duplicates_df = defects.append_duplicates(history_df, seed=seed)
    stored_df = Warehouse(spark, warehouse_dir).replace(
        "trial.sales_with_copies", with_duplicates_df
    )
    return defects.compare_duplicate_counts(history_df, stored_df)


def export_dirty_history(
    spark: SparkSession,
    folder: str,
    export_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the history feed as CSV with all defects injected, and profile it before and after."""
    history_df = _read_raw_history(spark, folder)
    dirty_df = to_layout(defects.inject_all_defects(history_df, seed), HISTORY_LAYOUT)
    path = write_csv(
        dirty_df, export_dir or scratch.new_folder(spark, "export"), "dirty_history"
    )
    versions = {
        "before": nullify_missing_values(history_df),
        "after": read_csv(spark, path, HISTORY_LAYOUT),
    }
    return stack(
        profile.profile_defects(df).selectExpr(f"'{version}' AS version", "*")
        for version, df in versions.items()
    )


def _read_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return conform(Layers(spark, folder).feed("history"), HISTORY_LAYOUT)
