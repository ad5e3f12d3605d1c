"""Declarative rules for warehouse tables: not-null, check, foreign key and unique constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.operators.conform import stack
from thermotill.operators.joins import null_safe_join
from thermotill.operators.screening import prefilter_by_key
from thermotill.storage import scratch
from thermotill.storage.warehouse import Warehouse

FINDINGS = "quality.findings"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. `breaking` returns the rows of `table` that violate it.

    Rows with a null in a checked column pass, except under `not_null_rule`.
    """

    name: str
    table: str
    breaking: Callable[[DataFrame, Warehouse], DataFrame]


def not_null_rule(name: str, table: str, *columns: str) -> Rule:
    return check_rule(
        name, table, " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )


def check_rule(name: str, table: str, condition: str) -> Rule:
    """Build a rule from a row-level SQL condition, such as a range check."""
    return Rule(name, table, lambda df, _: df.filter(f"NOT ({condition})"))


def foreign_key_rule(
    name: str, table: str, column: str, target: str | DataFrame
) -> Rule:
    """Build a rule requiring each value to exist in the same column of a target table or DataFrame.

    Distinct keys are looked up first to avoid shuffling rows that have a match.
    """

    def find_violations(df: DataFrame, warehouse: Warehouse) -> DataFrame:
        reference_df = warehouse.read(target) if isinstance(target, str) else target
        keys_df = df.select(column).dropna().distinct()
        orphan_keys_df = scratch.materialize(
            keys_df.join(reference_df.select(column), column, "left_anti")
        )
        return prefilter_by_key(df, orphan_keys_df, [column]).join(
            orphan_keys_df, column, "left_semi"
        )

    return Rule(name, table, find_violations)


def unique(name: str, table: str, *key: str) -> Rule:
    """Build a uniqueness rule that flags every row sharing its key with another."""

    def find_violations(df: DataFrame, _: Warehouse) -> DataFrame:
        duplicate_keys_df = (
            df.dropna(subset=key).groupBy(*key).count().filter("count > 1")
        )
        return null_safe_join(df, duplicate_keys_df, key, "left_semi")

    return Rule(name, table, find_violations)


def standard_rules(cities: DataFrame) -> list[Rule]:
    sales_table = "staging.sales"
    return [
        not_null_rule(
            "sale_complete", sales_table, "sale_date", "store_id", "city", "revenue"
        ),
        check_rule("units_in_range", sales_table, "units BETWEEN 1 AND 50"),
        foreign_key_rule("city_listed", sales_table, "city", cities),
        foreign_key_rule(
            "customer_in_mart", sales_table, "customer_id", "mart.customers"
        ),
        check_rule(
            "temperatures_ordered", "staging.weather", "temp_min_c <= temp_max_c"
        ),
        unique("store_day_unique", "mart.store_daily", "sale_date", "store_id"),
    ]


def validate(warehouse: Warehouse, rules: Sequence[Rule]) -> DataFrame:
    """Return the checked and violating row counts per rule. Violations never fail the job.

    `quality.findings` is overwritten with the violating rows as JSON, one record per row and
    violated rule.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "there must be at least one rule, and each must have a name of its own"
        )
    findings, row_counts = [], []
    with warehouse.together():
        for rule in rules:
            df = warehouse.read(rule.table)
            labels = F.lit(rule.name).alias("rule_name"), F.lit(rule.table).alias(
                "table_name"
            )
            row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
                "row"
            )
            findings.append(rule.breaking(df, warehouse).select(*labels, row_json))
            row_counts.append(df.agg(*labels, F.expr("count(*) AS n_rows")))
        stored_df = warehouse.replace(FINDINGS, stack(findings))
    violation_counts_df = stored_df.groupBy("rule_name").agg(
        F.expr("count(*) AS n_broken")
    )
    summary_df = (
        stack(row_counts)
        .join(violation_counts_df, "rule_name", "left")
        .fillna({"n_broken": 0})
    )
    return summary_df.withColumn("passes", F.col("n_broken") == 0)
