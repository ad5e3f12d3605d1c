"""Single-predictor regressions, fitted per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 200


def _non_null_pair_filter(y: str, x: str) -> str:
    return f"FILTER (WHERE ({y}) IS NOT NULL AND ({x}) IS NOT NULL)"


def _has_variance(value: str, pair_filter: str) -> str:
    # Comparing min and max is exact, whereas rounding can give a constant column nonzero variance.
    return f"min({value}) {pair_filter} < max({value}) {pair_filter}"


def slope(y: str, x: str) -> Column:
    """Aggregate: return the least-squares slope; null unless x varies, exactly 0 for constant y."""
    pair_filter = _non_null_pair_filter(y, x)
    return F.expr(
        f"""CASE WHEN {_has_variance(x, pair_filter)}
            THEN IF({_has_variance(y, pair_filter)}, nanvl(regr_slope({y}, {x}), NULL), 0D) END"""
    )


def correlation(y: str, x: str) -> Column:
    """Aggregate: return the Pearson correlation; null on zero variance, where `corr` would fail."""
    pair_filter = _non_null_pair_filter(y, x)
    pearson_r = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return F.expr(
        f"""CASE WHEN {_has_variance(x, pair_filter)} AND {_has_variance(y, pair_filter)} AND abs({pearson_r}) < 2
            THEN greatest(-1D, least(1D, {pearson_r})) END"""
    )


def slope_error(y: str, x: str) -> Column:
    """Aggregate: return the standard error of `slope`.

    The result is null if x is constant or there are fewer than three points.
    """
    n, sxx, sxy, syy = (
        f"regr_{name}({y}, {x})" for name in ("count", "sxx", "sxy", "syy")
    )
    return F.expr(
        f"""CASE WHEN {_has_variance(x, _non_null_pair_filter(y, x))} AND {n} > 2
            THEN sqrt(greatest({syy} - {sxy} * {sxy} / {sxx}, 0) / ({n} - 2) / {sxx}) END"""
    )


def poisson_slope(points: str, target_mean: str) -> Column:
    """Return the maximum-likelihood slope b of a Poisson regression with mean exp(a + b * x).

    `points` is an array of structs (x, n): the distinct predictor values, scaled to [0, 1], and
    the number of observations of each. `target_mean` is the mean of x weighted by the response.

    With a profiled out, b is the value at which the mean of x weighted by n * exp(b * x) equals
    `target_mean`. That mean increases with b, so every iteration narrows a bracket around the root.
    The solver takes a Newton step if it stays inside the bracket and falls back to bisection
    otherwise. It raises an error if it does not converge.
    """
    weight = "p.n * exp(s.b * p.x - greatest(s.b, 0D))"
    deviation = f"(p.x - ({target_mean}))"
    newton_step = "(-m.first / greatest(m.second - m.first * m.first / m.weight, 1e-12 * m.weight))"
    has_converged = f"abs({newton_step}) < 1e-10 * (1 + abs(s.b))"
    return F.expr(
        f"""aggregate(
            sequence(1, {MAX_NEWTON_STEPS}),
            named_struct('b', 0D, 'low', -1e15, 'high', 1e15, 'done', false),
            (s, unused) -> IF(s.done, s, aggregate(
                transform({points}, p -> named_struct('w', {weight}, 'd', {deviation})),
                named_struct('weight', 0D, 'first', 0D, 'second', 0D),
                (m, t) -> named_struct(
                    'weight', m.weight + t.w,
                    'first', m.first + t.w * t.d,
                    'second', m.second + t.w * t.d * t.d),
                m -> named_struct(
                    'b', CASE
                        WHEN {has_converged} OR (s.b + {newton_step} > s.low AND s.b + {newton_step} < s.high)
                        THEN s.b + {newton_step}
                        ELSE (s.b + IF(m.first > 0, s.low, s.high)) / 2 END,
                    'low', IF(m.first < 0, s.b, s.low),
                    'high', IF(m.first > 0, s.b, s.high),
                    'done', {has_converged}))),
            s -> IF(s.done, s.b, raise_error('a Poisson regression did not converge')))"""
    )
