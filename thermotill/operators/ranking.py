"""Ranking, top-N and group shares that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.operators.joins import null_safe_join
from thermotill.storage import scratch


def order_by_score_desc(score_col: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order of score descending, then tiebreakers ascending, with nulls last."""
    return [F.desc_nulls_last(score_col), *map(F.asc_nulls_last, tiebreakers)]


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, position_col: str
) -> DataFrame:
    """Return the top n rows, numbered from 1. Each task keeps n rows; the window sees only n."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(
        position_col, F.row_number().over(Window.orderBy(*order_by))
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position_col: str,
) -> DataFrame:
    """Return the top n rows of each group, numbered from 1.

    For n up to 1,000, Spark limits each group to n rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(f"{position_col} <= {n}")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], position_col: str
) -> DataFrame:
    """Add a global, consecutive, 1-based row number in the given sort order.

    Sorted range partitions are numbered in parallel, then offset by the row counts of the
    preceding partitions. Only one row per partition is collected. The checkpoint fixes the
    partition boundaries, which Spark would otherwise resample on every action or retry.
    """
    sorted_df = scratch.checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding + 1 - first_id
        n_preceding += n_rows
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.withColumn(position_col, F.expr(f"_id + {offset_sql}")).drop(
        "_range", "_id"
    )


def rank_distinct_scores(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Return each distinct non-null score with its rank (1 + the number of higher-scoring rows)."""
    # Salt the sort key with a row hash to spread frequent scores across range partitions.
    scores = df.filter(f"{score_col} IS NOT NULL").selectExpr(
        score_col, "xxhash64(*) AS _spread"
    )
    numbered = with_row_number(
        scores, order_by_score_desc(score_col, "_spread"), rank_col
    )
    return numbered.groupBy(score_col).agg(F.min(rank_col).alias(rank_col))


def with_group_share(
    df: DataFrame, group_cols: Sequence[str], value_col: str, share_col: str
) -> DataFrame:
    """Add each row's share of its group total, or null if the value is null or the total is 0."""
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    joined = null_safe_join(df, totals, group_cols, "left")
    return joined.withColumn(share_col, F.try_divide(value_col, "_total")).drop(
        "_total"
    )
