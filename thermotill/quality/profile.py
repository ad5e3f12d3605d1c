"""Data profiling metrics for raw feeds and their staged output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.fields import FEED_LAYOUTS, FIELDS
from thermotill.functions import cells, quoting
from thermotill.operators.ranking import order_by_score_desc, with_row_number
from thermotill.operators.screening import split_duplicate_candidates
from thermotill.plans import staging


def profile_defects(raw_feed: DataFrame) -> DataFrame:
    """Count rows, day-first dates, missing genders and ages, and outliers, including duplicates."""
    return raw_feed.withColumn("units", cells.WHOLE_NUMBER.strict("units")).selectExpr(
        "count(*) AS n_rows",
        f"count_if(sale_date LIKE '{cells.DAY_FIRST_LIKE_PATTERN}') AS n_day_first",
        "count_if(customer_gender IS NULL) AS n_missing_gender",
        "count_if(customer_age IS NULL) AS n_missing_age",
        f"count_if(units > {staging.MAX_PLAUSIBLE_UNITS}) AS n_outliers",
    )


def reconcile_duplicates(
    raw: DataFrame, feeds: Sequence[str] = tuple(FEED_LAYOUTS)
) -> DataFrame:
    """Count raw rows, staged rows and removed duplicates per feed, plus a 'total' row."""
    feed_counts_df = (
        _count_occurrences(raw)
        .groupBy("feed")
        .agg(F.expr("sum(n_copies) AS n_raw"), F.expr("count(*) AS n_staged"))
    )
    conditions = {feed: f"feed = {quoting.text(feed)}" for feed in feeds} | {
        "total": "true"
    }
    row_exprs = (
        f"""named_struct('feed', {quoting.text(name)},
            'n_raw', {_conditional_sum_sql('n_raw', condition)}, 'n_staged', {_conditional_sum_sql('n_staged', condition)})"""
        for name, condition in conditions.items()
    )
    return _build_summary_rows(feed_counts_df, row_exprs).selectExpr(
        "*", "n_raw - n_staged AS n_removed"
    )


def count_missing_values(
    raw: DataFrame, feeds: Sequence[str] = tuple(FEED_LAYOUTS)
) -> DataFrame:
    """Count rows and nulls per field for each raw feed and for the 'staged' table.

    Raw counts are weighted by each distinct row's occurrences, so one pass covers all datasets.
    """
    raw_null_counts = {
        f"raw_{field}": F.expr(f"IF({field} IS NULL, n_copies, 0)") for field in FIELDS
    }
    feed_counts_df = (
        staging.cast_sales(_count_occurrences(raw).withColumns(raw_null_counts))
        .groupBy("feed")
        .agg(
            F.expr("sum(n_copies) AS raw_rows"),
            F.expr("count(*) AS staged_rows"),
            *(F.expr(f"sum(raw_{field}) AS raw_{field}") for field in FIELDS),
            *(
                F.expr(f"count(*) - count({field}) AS staged_{field}")
                for field in FIELDS
            ),
        )
    )
    datasets = [(feed, "raw", f"feed = {quoting.text(feed)}") for feed in feeds]
    row_exprs = (
        f"""named_struct('dataset', {quoting.text(name)}, 'field_name', '{field}',
            'n_rows', {_conditional_sum_sql(f'{layer}_rows', condition)},
            'n_missing', {_conditional_sum_sql(f'{layer}_{field}', condition)})"""
        for name, layer, condition in [*datasets, ("staged", "staged", "true")]
        for field in FIELDS
    )
    return _build_summary_rows(feed_counts_df, row_exprs)


def profile_cell_formats(raw: DataFrame) -> DataFrame:
    """Profile value patterns ('99/99/9999') and their parse outcomes per feed and typed field.

    The `outcome` is 'typed', 'nulled' where staging silently drops the value, or 'fault' where it
    would fail. Only distinct values are parsed, and malformed values never fail this profile.
    """
    parsers = staging.VALIDATED_FIELDS | {"customer_age": cells.WHOLE_NUMBER}
    outcomes = [
        F.when(
            F.expr(f"field_name = '{field}'"),
            F.when(F.isnotnull(parser.lenient("cell")), "typed")
            .when(
                parser.is_fault("cell") & (field in staging.VALIDATED_FIELDS), "fault"
            )
            .otherwise("nulled"),
        )
        for field, parser in parsers.items()
    ]
    return (
        raw.unpivot("feed", list(parsers), "field_name", "cell")
        .filter("cell IS NOT NULL")
        .groupBy("feed", "field_name", "cell")
        .count()
        .withColumns(
            {"pattern": cells.pattern("cell"), "outcome": F.coalesce(*outcomes)}
        )
        .groupBy("feed", "field_name", "pattern", "outcome")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("min(cell) AS example"))
    )


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """Count each value of a column, including null, and rank by descending frequency."""
    counts_df = df.groupBy(column).agg(F.expr("count(*) AS n_rows"))
    ranked_df = with_row_number(
        counts_df, order_by_score_desc("n_rows", column), "frequency_rank"
    )
    return ranked_df.withColumn("frequency_rank", F.expr("CAST(frequency_rank AS INT)"))


def _count_occurrences(raw: DataFrame) -> DataFrame:
    unique_df, candidates_df = split_duplicate_candidates(raw.select("feed", *FIELDS))
    counts_df = candidates_df.groupBy("feed", *FIELDS).agg(
        F.expr("count(*) AS n_copies")
    )
    return unique_df.selectExpr("*", "1L AS n_copies").unionByName(counts_df)


def _conditional_sum_sql(column: str, condition: str) -> str:
    return f"coalesce(sum(IF({condition}, {column}, 0)), 0)"


def _build_summary_rows(
    feed_counts_df: DataFrame, row_exprs: Iterable[str]
) -> DataFrame:
    """Return one row per struct of aggregates, even if a feed or the entire input is empty."""
    return feed_counts_df.selectExpr(
        f"array({', '.join(row_exprs)}) AS rows"
    ).selectExpr("inline(rows)")
