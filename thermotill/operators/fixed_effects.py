"""Least squares with two-way (unit and day) fixed effects on an unbalanced panel.

By the Frisch-Waugh-Lovell theorem, the slope needs only the residual of x after partialling out
the fixed effects. Unit effects are removed by demeaning within each unit. The day effects then
form a linear system with one unknown per day, solved by conjugate gradients. Each iteration is one
aggregation over the units, and nothing larger than per-day totals is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.storage import scratch

# Both tolerances are relative to the sum of squares of x.
CONVERGENCE_TOLERANCE = 1e-22
COLLINEARITY_TOLERANCE = 1e-12


class TwoWayFit(NamedTuple):
    n_rows: int
    n_units: int
    n_days: int
    slope: float | None


def two_way_slope(
    df: DataFrame, unit_col: str, day_col: str, x_col: str, y_col: str
) -> TwoWayFit:
    """Fit y = unit effect + day effect + slope * x on rows where all four columns are non-null.

    The slope is None if x is collinear with the fixed effects, as with a single unit or day.
    """
    panel = df.selectExpr(
        f"{unit_col} unit", f"unix_date({day_col}) day", f"{x_col} x", f"{y_col} y"
    ).dropna()
    moments = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    unit_day_totals = scratch.checkpoint(
        panel.groupBy("unit", "day").agg(
            *(F.expr(f"sum({expr}) {name}") for name, expr in moments.items())
        )
    )
    days = sorted(day for (day,) in unit_day_totals.select("day").distinct().collect())
    if not days:
        return TwoWayFit(0, 0, 0, None)

    # collect_list is bounded to one entry per calendar day, regardless of the unit's row count.
    day_index_sql = f"int(array_position(array({', '.join(map(str, days))}), day)) - 1"
    unit_totals = scratch.checkpoint(
        unit_day_totals.groupBy("unit").agg(
            F.expr(f"collect_list(struct({day_index_sql} AS at, n, x, y)) AS cells"),
            *(F.expr(f"sum({name}) AS {name}") for name in moments),
        )
    )
    n_units, n_rows, sum_xx, within_xx, within_xy = unit_totals.selectExpr(
        "count(*)", "sum(n)", "sum(xx)", "sum(xx - x * x / n)", "sum(xy - x * y / n)"
    ).first()
    day_counts, day_x, day_y = _sums_per_day(
        unit_totals, "c.n", "c.x - c.n * x / n", "c.y - c.n * y / n"
    )

    def sum_demeaned_effects(effects: np.ndarray) -> np.ndarray:
        effect_sql = f"{quoting.double_array_literal(effects)}[c.at]"
        unit_mean = F.expr(
            f"aggregate(cells, 0D, (total, c) -> total + c.n * {effect_sql}) / n"
        )
        return _sums_per_day(
            unit_totals.withColumn("mean", unit_mean), f"c.n * ({effect_sql} - mean)"
        )[0]

    day_effects = _conjugate_gradients(
        sum_demeaned_effects, day_x, day_counts, CONVERGENCE_TOLERANCE * sum_xx
    )
    residual_xx = within_xx - day_effects @ day_x
    if not residual_xx > COLLINEARITY_TOLERANCE * sum_xx:
        return TwoWayFit(n_rows, n_units, len(days), None)
    return TwoWayFit(
        n_rows,
        n_units,
        len(days),
        float((within_xy - day_effects @ day_y) / residual_xx),
    )


def _sums_per_day(unit_totals: DataFrame, *exprs: str) -> np.ndarray:
    """Return a vector of daily sums per SQL expression over a unit and its unit-day struct `c`."""
    by_day = unit_totals.selectExpr("*", "explode(cells) AS c").groupBy("c.at")
    sums = by_day.agg(*(F.expr(f"sum({expr})") for expr in exprs)).collect()
    return np.array(sorted(sums), dtype=float).T[1:]


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / preconditioner
    error = residual @ direction
    for _ in range(10 * len(rhs)):
        if not error > tolerance:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError("the day levels did not converge")
