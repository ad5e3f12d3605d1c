"""Forecast daily revenue as a per-store baseline level times a weekday and weather factor."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import money, quoting
from thermotill.operators.joins import null_safe_join
from thermotill.plans.marts import STORE_DAY
from thermotill.storage import scratch

_SCALED_TEMPERATURE = "(least(greatest(temp_max_c, -15), 55) - 25) / 10"

FEATURES = {
    "warmth": _SCALED_TEMPERATURE,
    "warmth_squared": f"pow({_SCALED_TEMPERATURE}, 2)",
    "is_wet": "IF(precip_mm >= 1, 1D, 0D)",
    **{
        f"weekday_{day}": f"IF(weekday(sale_date) = {day}, 1D, 0D)"
        for day in range(1, 7)
    },
}

# Clamp predictions to within a factor of e^3 (about 20) of the store's baseline level.
MAX_LOG_FACTOR = 3


def forecast_revenue(store_days: DataFrame, last_training_day: date) -> DataFrame:
    """Train on data through `last_training_day` and return later days with `predicted_revenue`.

    The factor is shared by all stores. A store's level is the median of its revenue divided by the
    factor, which is robust to data entry errors. Stores without history get the mean level.
    """
    valid_df = store_days.dropna(subset=["store_id", "temp_max_c", "revenue"])
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    features_df = scratch.checkpoint(
        valid_df.selectExpr(*STORE_DAY, "revenue", *feature_exprs)
    )
    is_training = f"sale_date <= DATE'{last_training_day}'"

    factor = _fit_factor_sql(features_df.filter(is_training))
    level = F.expr(f"greatest(approx_percentile(revenue / {factor}, 0.5), 0D) AS level")
    levels = scratch.checkpoint(
        features_df.filter(is_training).groupBy("store_id").agg(level)
    )
    mean_level = levels.agg(money.mean("level")).first()[0] or 0
    prediction = f"round(coalesce(level, {quoting.double(mean_level)}) * {factor}, 2)"
    scoring_df = null_safe_join(
        features_df.filter(f"NOT {is_training}"), levels, ["store_id"], "left"
    )
    return scoring_df.selectExpr(
        *STORE_DAY, "revenue", f"{prediction} AS predicted_revenue"
    )


def _fit_factor_sql(training_df: DataFrame) -> str:
    """Regress log revenue on the features, both centred per store, and return the factor as SQL."""
    labelled = training_df.filter("revenue > 0").selectExpr(
        "store_id", "ln(revenue) AS label", *FEATURES
    )
    if labelled.isEmpty():
        return "1D"
    store_means = labelled.groupBy("store_id").agg(
        *(F.expr(f"avg({name}) AS mean_{name}") for name in ("label", *FEATURES))
    )
    deviations = F.expr(
        f"array({', '.join(f'{name} - mean_{name}' for name in FEATURES)})"
    )
    centred = null_safe_join(labelled, store_means, ["store_id"]).select(
        F.expr("label - mean_label AS label"),
        array_to_vector(deviations).alias("features"),
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    # Round to remove floating-point noise from summation order.
    weights = (
        regression.fit(scratch.checkpoint(centred)).coefficients.toArray().round(6)
    )
    terms = (
        f"{quoting.double(weight)} * {name}" for name, weight in zip(FEATURES, weights)
    )
    return f"exp(least(greatest({' + '.join(terms)}, -{MAX_LOG_FACTOR}), {MAX_LOG_FACTOR}))"
