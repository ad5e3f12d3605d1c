"""Incremental merges into staging and all three marts, with the same result as a full rebuild.

Each load is atomic across all of its tables and idempotent, so replaying it has no effect.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.fields import FEED_LAYOUTS, FIELDS
from thermotill.incremental import marts
from thermotill.incremental.sales import find_newer_versions, find_new_rows
from thermotill.ingest import exports
from thermotill.ingest.aliases import Aliases
from thermotill.operators.conform import stack, to_layout
from thermotill.operators.joins import null_safe_join, filter_by_batch_keys
from thermotill.plans import build, staging
from thermotill.session import run_concurrently
from thermotill.sources import landing
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse

SALES = "staging.sales"


def get_incremental_marts(warehouse: Warehouse) -> dict[str, marts.IncrementalMart]:
    weather = warehouse.read("staging.weather")
    return {
        "mart.store_daily": marts.store_daily(warehouse, weather),
        "mart.flavor_band": marts.flavor_band(warehouse, weather),
        "mart.customers": marts.customers(warehouse),
    }


def initialize_marts(
    warehouse: Warehouse, sales: DataFrame, weather: DataFrame
) -> None:
    """Initialize the marts for incremental merges. Implements `build.MartWriter`.

    Stores the marts' running totals so the first merge does not have to reaggregate all sales.
    """
    daily_args, customer_args = build.gathered_sales(sales)
    with warehouse.together():
        run_concurrently(
            warehouse.spark,
            lambda: marts.store_daily(warehouse, weather).start(*daily_args),
            lambda: marts.flavor_band(warehouse, weather).start(*daily_args),
            lambda: marts.customers(warehouse).start(*customer_args),
        )


def merge_load(
    warehouse: Warehouse, incoming: DataFrame, feed: str = "recent"
) -> DataFrame:
    """Merge a batch that uses the feed's source column names and return the newly staged rows.

    The feed's raw table must exist: it is used to deduplicate against all earlier loads, and new
    rows are appended to it. Any unparseable value fails the load.
    """
    with warehouse.together():
        raw_table = warehouse.table(f"raw.sales_{feed}")
        existing = raw_table.read()
        new_rows = find_new_rows(
            *(staging.raw_sales({feed: df}) for df in (incoming, existing))
        )
        added = scratch.materialize(staging.cast_sales(new_rows))
        if not added.isEmpty():
            _update_marts(warehouse, added)
            raw_rows = existing.limit(0).unionByName(
                to_layout(new_rows, FEED_LAYOUTS[feed]), True
            )
            raw_table.append(raw_rows)
            warehouse.table(SALES).append(added)
    return added


def merge_report(
    warehouse: Warehouse, snapshots: Mapping[str, DataFrame], added: DataFrame
) -> DataFrame:
    """Return the control totals with inserted and updated row counts for each table.

    Inserts are counted against the pre-merge `snapshots`. Updates are the snapshot rows affected
    by `added`.
    """
    marts_by_name = get_incremental_marts(warehouse)
    counts = []
    for name, snapshot in snapshots.items():
        flagged = snapshot.withColumn("is_touched", F.lit(False))
        if mart := marts_by_name.get(name):
            keys = (
                mart.summarize(added)
                .selectExpr(*mart.key, "true AS is_touched")
                .distinct()
            )
            flagged = null_safe_join(snapshot, keys, mart.key, "left")
        counts.append(flagged.agg(F.lit(name), F.count("*"), F.count_if("is_touched")))
    changes = stack(df.toDF("table_name", "n_before", "n_updated") for df in counts)
    totals = build.control_totals(warehouse)
    return totals.join(changes, "table_name").selectExpr(
        *totals.columns, "n_rows - n_before AS n_inserted", "n_updated"
    )


def merge_exports(warehouse: Warehouse, files: DataFrame, aliases: Aliases) -> None:
    """Merge landed files, which must include `csv_text` and may arrive out of order.

    A newer version of an export retracts the older version's sales and quarantined lines, even if
    the newer one is rejected for a missing field. Late-arriving older versions are ignored.
    """
    spark = warehouse.spark
    sales = warehouse.table(SALES)
    versions = sales.companion("exports")
    key = ["file_name"]
    with warehouse.together(), ExitStack() as exit_stack:

        def materialize(df: DataFrame) -> DataFrame:
            return exit_stack.enter_context(scratch.held(spark, df))

        accepted = materialize(find_newer_versions(files, versions))
        csv_texts = files.select("file_id", *key, "csv_text").join(
            accepted, "file_id", "left_semi"
        )
        # Repartition to parse in parallel: a load is often a single Parquet row group (one task).
        csv_texts = csv_texts.repartition(
            spark.sparkContext.defaultParallelism, "file_id"
        )
        valid_chunks = landing.chunks_of_table(csv_texts).filter(
            exports.has_every_field(aliases)
        )
        lines = materialize(exports.checked_lines(valid_chunks, aliases))
        added = materialize(exports.staged(lines))
        resent = accepted.filter("is_resent")
        if resent.isEmpty():
            _update_marts(warehouse, added)
            write_sales = partial(sales.append, added)
        else:
            _update_marts(
                warehouse,
                added,
                materialize(_get_resent_sales(resent, sales.read(), versions.read())),
            )
            write_sales = partial(sales.upsert, added, key, resent)
        sale_dates = added.groupBy(*key).agg(
            F.expr("collect_set(struct(sale_date)) AS days")
        )
        quarantine = warehouse.table(exports.QUARANTINE)
        run_concurrently(
            spark,
            write_sales,
            lambda: quarantine.upsert(exports.quarantined(lines), key, accepted),
            lambda: versions.upsert(accepted.join(sale_dates, key, "left"), key),
        )


def initialize_empty_warehouse(warehouse: Warehouse, raw_weather: DataFrame) -> None:
    """Write the weather data and create empty sales staging and mart tables for `merge_exports`."""
    columns = (f"string(NULL) AS {name}" for name in ("file_name", *FIELDS))
    empty_sales = staging.cast_sales(warehouse.spark.range(0).selectExpr(*columns))
    build.store_model(warehouse, empty_sales, raw_weather)


def _get_resent_sales(
    resent: DataFrame, sales: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the stored sales of resent exports, searching only their recorded sale dates."""
    keys = versions.join(resent, "file_name", "left_semi").selectExpr(
        "file_name", "inline(days)"
    )
    return filter_by_batch_keys(sales, keys, ["file_name", "sale_date"])


def _update_marts(
    warehouse: Warehouse, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Apply added and removed sales to every mart. Must be called before staging is updated."""

    def update_mart(mart: marts.IncrementalMart) -> None:
        mart.adopt(warehouse.read(SALES))
        mart.apply(added, removed)

    updates = (
        partial(update_mart, mart) for mart in get_incremental_marts(warehouse).values()
    )
    run_concurrently(warehouse.spark, *updates)
