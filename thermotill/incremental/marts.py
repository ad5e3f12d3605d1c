"""Incremental mart maintenance: add and retract sales without rescanning the sales history.

Distinct customer counts and favorite stores can't be updated from aggregated mart rows, so each
mart has a companion table of running totals at a finer grain. A load reads the totals for its
affected keys and writes only the totals and mart rows that change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions.picks import row_hash
from thermotill.operators.conform import stack
from thermotill.operators.joins import null_safe_join, filter_by_batch_keys
from thermotill.plans import marts
from thermotill.session import run_concurrently
from thermotill.storage import scratch
from thermotill.storage.table import Table
from thermotill.storage.warehouse import Warehouse

# Track non-null counts so that a sum can be reset to null when its last value is retracted.
RUNNING_TOTALS = (*marts.TOTAL_COLUMNS, "n_counted")
COUNT_COLUMN_BY_MEASURE = {"units": "n_counted", "cents": "n_priced"}


def running_totals(sales: DataFrame, grain: Sequence[str]) -> DataFrame:
    return sales.groupBy(*grain).agg(
        *marts.sales_aggregates(), F.expr("count(units) AS n_counted")
    )


def negate_totals(totals_df: DataFrame) -> DataFrame:
    """Negate the running totals to produce retractions."""
    return totals_df.withColumns({name: -F.col(name) for name in RUNNING_TOTALS})


@dataclass(frozen=True)
class IncrementalMart:
    """A mart `table` with one row per `key`, backed by running totals per `grain`.

    `summarize` aggregates sales into those totals, and `finish` converts totals into mart rows.
    Merge reports include the pre-merge values of the `watched` columns.
    """

    table: Table
    key: Sequence[str]
    grain: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    watched: Sequence[str] = ()

    @property
    def totals(self) -> Table:
        return self.table.companion("totals", self.table.sorted_by)

    def start(self, *sales: DataFrame) -> None:
        """Initialize the mart and its running totals from `sales`, replacing any existing data.

        Sales may be split across DataFrames, as long as no visit spans more than one of them.
        """
        totals_df = scratch.materialize(stack(map(self.summarize, sales)))
        with self.table.manifest.together():
            self.table.replace(self.finish(totals_df))
            self.totals.replace(totals_df)

    def adopt(self, sales: DataFrame) -> None:
        """Backfill the running totals for a mart rebuilt from `sales`, unless they already exist."""
        if not self.totals.exists():
            self.totals.replace(self.summarize(sales))

    def apply(self, added_df: DataFrame, removed_df: DataFrame | None = None) -> None:
        """Add the sales in `added_df`, retract those in `removed_df` and delete rows with none left."""
        delta_df = self.summarize(added_df)
        if removed_df is not None:
            delta_df = delta_df.unionByName(negate_totals(self.summarize(removed_df)))
        with scratch.held(self.table.spark, delta_df) as materialized_df:
            self.add(materialized_df, may_empty=removed_df is not None)

    def merge(self, sales: DataFrame, load: str) -> DataFrame:
        """Idempotently merge a batch of sales identified by `load`, including late-arriving data.

        Returns the affected keys with `action` ('inserted' or 'updated') and `previous_<column>`.
        This updates one mart only; `incremental.warehouse.merge_load` keeps all tables in sync.
        """
        if not self.totals.exists():
            raise FileNotFoundError(f"{self.table.path} was not started for merges")
        load_log = self.table.companion("loads")
        is_current_load = F.col("load") == load
        delta_df = scratch.materialize(self.summarize(sales))
        checksum = delta_df.agg(F.bit_xor(row_hash(delta_df.columns))).first()[0]
        existing_entry = (
            load_log.exists() and load_log.read().filter(is_current_load).first()
        )
        if existing_entry and existing_entry.checksum != checksum:
            raise ValueError(f"load {load!r} was already merged with other sales")
        if not existing_entry:
            audit_columns = {
                "load": F.lit(load),
                "checksum": F.lit(checksum).cast("long"),
            }
            report_df = self._describe(delta_df).withColumns(audit_columns)
            with self.table.manifest.together():
                run_concurrently(
                    self.table.spark,
                    lambda: load_log.append(report_df),
                    lambda: self.add(delta_df),
                )
        return load_log.read().filter(is_current_load).drop("load", "checksum")

    def annotated(self, report_df: DataFrame) -> DataFrame:
        """Join the full mart to its latest merge report, marking unaffected rows as 'kept'."""
        return null_safe_join(
            self.table.read(), report_df, self.key, "left"
        ).withColumns(
            {
                "action": F.expr("coalesce(action, 'kept')"),
                **{
                    f"previous_{name}": F.expr(
                        f"IF(action IS NULL, {name}, previous_{name})"
                    )
                    for name in self.watched
                },
            }
        )

    def add(self, delta_df: DataFrame, may_empty: bool = False) -> None:
        """Add materialized deltas to the running totals and upsert the affected mart rows.

        Set `may_empty` if any deltas are negative, as only those can leave a row without sales.
        """
        existing_df = filter_by_batch_keys(self.totals.read(), delta_df, self.key)
        combined_df = stack(
            [existing_df, delta_df.withColumn("is_changed", F.lit(True))],
            allow_missing=True,
        )
        summed_df = combined_df.groupBy(*self.grain).agg(
            *(F.sum(name).alias(name) for name in RUNNING_TOTALS),
            F.expr("bool_or(is_changed) AS is_changed"),
        )
        nullable_sums = {
            name: F.expr(f"IF({count_col} > 0, {name}, NULL)")
            for name, count_col in COUNT_COLUMN_BY_MEASURE.items()
        }
        with scratch.held(
            self.table.spark, summed_df.withColumns(nullable_sums)
        ) as merged_df:
            remaining_df = merged_df.filter("n_transactions > 0")
            changed_totals_df = remaining_df.filter("is_changed").drop("is_changed")
            affected_keys_df = (
                delta_df.select(*self.key).distinct() if may_empty else None
            )
            with self.table.manifest.together():
                run_concurrently(
                    self.table.spark,
                    lambda: self.totals.upsert(
                        changed_totals_df, self.grain, delta_df if may_empty else None
                    ),
                    lambda: self.table.upsert(
                        self.finish(remaining_df), self.key, affected_keys_df
                    ),
                )

    def _describe(self, delta_df: DataFrame) -> DataFrame:
        previous_columns = (f"{name} AS previous_{name}" for name in self.watched)
        existing_df = filter_by_batch_keys(self.table.read(), delta_df, self.key)
        matched_df = existing_df.selectExpr(
            *self.key, "'updated' AS action", *previous_columns
        )
        affected_keys_df = delta_df.select(*self.key).distinct()
        return null_safe_join(affected_keys_df, matched_df, self.key, "left").fillna(
            {"action": "inserted"}
        )


def store_daily(warehouse: Warehouse, weather_df: DataFrame) -> IncrementalMart:
    """`mart.store_daily`. A merge reads the totals of only the days that its sales fall on."""

    def build_mart_rows(visits_df: DataFrame) -> DataFrame:
        return marts.build_store_daily_mart(
            marts.store_day_totals(visits_df), weather_df
        )

    table = warehouse.table("mart.store_daily")
    aggregate_sales = partial(running_totals, grain=marts.VISIT)
    return IncrementalMart(
        table, marts.STORE_DAY, marts.VISIT, aggregate_sales, build_mart_rows
    )


def flavor_band(
    warehouse: Warehouse, weather_df: DataFrame, table_name: str = "mart.flavor_band"
) -> IncrementalMart:
    """Return the incremental flavor mart, whose running totals have the same grain as the mart.

    Sales are pre-aggregated before the weather join.
    """

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        daily_totals_df = marts.with_weather(
            running_totals(sales, marts.FLAVOR_DAY), weather_df
        )
        return daily_totals_df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in RUNNING_TOTALS)
        )

    key = marts.FLAVOR_BAND
    return IncrementalMart(
        warehouse.table(table_name), key, key, aggregate_sales, marts.finish_flavor_band
    )


def customers(warehouse: Warehouse) -> IncrementalMart:
    """`mart.customers`. A merge reports each customer's previous favorite store."""

    def build_mart_rows(totals_df: DataFrame) -> DataFrame:
        by_customer_store = totals_df.groupBy(*marts.CUSTOMER_STORE)
        return marts.build_customer_mart(
            by_customer_store.agg(*marts.rollup_aggregates(), marts.any_customer_name())
        )

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        return running_totals(sales.filter("customer_id IS NOT NULL"), grain)

    table = warehouse.table("mart.customers")
    grain = (*marts.CUSTOMER_STORE, "customer_name")
    return IncrementalMart(
        table,
        ["customer_id"],
        grain,
        aggregate_sales,
        build_mart_rows,
        watched=["favorite_store"],
    )
