"""Join helpers without strategy hints, so Spark broadcasts a side only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.operators.screening import prefilter_by_key


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's key columns.

    Also use this to join rows to their own group's aggregates. Spark reshuffles both sides of a
    null-safe join, even one already grouped by the key, and adaptive query execution needs that
    shuffle to split a skewed key across tasks.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"{quoting.identifier(name)} <=> {quoting.identifier(alias)}"
        for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def align_to_labels(
    totals: DataFrame, label_col: str, labels: Sequence[str], position_col: str
) -> DataFrame:
    """Return one row per label, in order and numbered from 1, with nulls for unmatched labels."""
    labels_df = totals.sparkSession.sql(
        f"SELECT label AS {label_col}, at + 1 AS {position_col}"
        f" FROM posexplode(array({quoting.string_literals(labels)})) AS labels(at, label)"
    )
    return (
        labels_df.join(totals, label_col, "left")
        .orderBy(position_col)
        .limit(len(labels))
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in `batch`, which should already be materialized.

    The batch's distinct dates, which have low cardinality, are pushed down to the scan as a
    filter. Most remaining unmatched rows are dropped before the join's shuffle.
    """
    for date_col in (
        name for name, dtype in batch.select(*join_keys).dtypes if dtype == "date"
    ):
        dates = [value for (value,) in batch.select(date_col).distinct().collect()]
        date_filter = F.col(date_col).isin(list(filter(None, dates)))
        target = target.filter(
            date_filter | F.isnull(date_col) if None in dates else date_filter
        )
    candidates = prefilter_by_key(target, batch, join_keys)
    return null_safe_join(
        candidates, batch.select(*join_keys).distinct(), join_keys, "left_semi"
    )
