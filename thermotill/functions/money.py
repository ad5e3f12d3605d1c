"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles but summed as integer cents. Totals are therefore independent of row
order and partitioning, partial aggregates can be merged, and the aggregation buffer is a plain
long. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_cents_sql(amount: str) -> str:
    # The decimal cast is slow, so use it only near a half-cent tie or for very large amounts.
    scaled = f"({amount}) * 100"
    return (
        f"IF(abs({amount}) < 1e12 AND abs({scaled} - rint({scaled})) < 0.4,"
        f" CAST(rint({scaled}) AS BIGINT),"
        f" CAST(CAST({amount} AS DECIMAL(19, 2)) * 100 AS BIGINT))"
    )


def _mean_sql(total_cents: str, count: str) -> str:
    magnitude = f"(2 * abs({total_cents}) + ({count})) DIV (2 * nullif({count}, 0))"
    return f"IF(({total_cents}) < 0, -1, 1) * ({magnitude}) / 100D"


def cents(amount: str) -> Column:
    """Convert an amount to integer cents."""
    return F.expr(_to_cents_sql(amount))


def from_cents(amount_cents: str) -> Column:
    """Convert integer cents to an amount."""
    return F.expr(f"({amount_cents}) / 100D")


def total(amount: str) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or null if there are none."""
    return from_cents(f"sum({_to_cents_sql(amount)})")


def mean(amount: str) -> Column:
    """Aggregate: return the mean of non-null amounts rounded to cents, or null if there are none."""
    return F.expr(_mean_sql(f"sum({_to_cents_sql(amount)})", f"count({amount})"))


def mean_from_cents(total_cents: str, count: str) -> Column:
    """Compute the mean amount from `total_cents` and `count`, rounded to cents."""
    return F.expr(_mean_sql(total_cents, count))


def line_total(units: str, unit_price: str) -> Column:
    """Multiply units by unit price in exact decimal arithmetic, rounding to cents once.

    A double has at most 17 significant digits. Each decimal type preserves them all for its price
    range and leaves room for a 32-bit factor within Spark's maximum precision of 38 digits.
    """
    high_scale_total, low_scale_total = (
        f"round(CAST({units} AS INT) * CAST({unit_price} AS DECIMAL(27, {scale})), 2)"
        for scale in (17, 7)
    )
    return F.expr(f"IF(abs({unit_price}) < 1e9, {high_scale_total}, {low_scale_total})")
