"""Repeat-purchase prediction and customer segmentation."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.operators import kmeans
from thermotill.storage import scratch

LOOKBACK_DAYS = (14, 28, 56)

# Fixed lookback windows and ratios are comparable across cutoff dates, unlike cumulative totals.
RETURN_FEATURES = (
    *(f"log1p(visits_{days})" for days in LOOKBACK_DAYS),
    "log1p(days_away)",
    "log1p(days_away * visits / (days_known + 14))",
)

SEGMENT_FEATURES = {"frequency": "ln(n_purchases)", "spending": "ln(avg_ticket)"}


def predict_return_probabilities(
    sales: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each existing customer's probability of buying within the horizon after `cutoff`.

    A logistic regression is trained on a snapshot from one horizon earlier, so no data after the
    cutoff leaks into its features or labels. `returned` holds the actual outcome.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    visits = sales.dropna(subset=["customer_id", "sale_date"]).groupBy(
        "customer_id", "sale_date"
    )
    # Count at most one visit per customer per day. Repartition by customer first so that each
    # task holds aggregation state for its own customers instead of nearly all of them.
    snapshots = scratch.checkpoint(
        visits.count()
        .repartition("customer_id")
        .selectExpr(
            "*", f"explode(array(DATE'{training_cutoff}', DATE'{cutoff}')) AS as_of"
        )
        .selectExpr("*", "datediff(as_of, sale_date) AS days_ago")
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("sum(count) FILTER (WHERE days_ago >= 0) AS n_past_purchases"),
            F.expr(f"bool_or(days_ago BETWEEN -{horizon_days} AND -1) AS returned"),
            F.expr("count_if(days_ago >= 0) AS visits"),
            F.expr("min(days_ago) FILTER (WHERE days_ago >= 0) AS days_away"),
            F.expr("max(days_ago) AS days_known"),
            *(
                F.expr(f"count_if(days_ago BETWEEN 0 AND {days - 1}) AS visits_{days}")
                for days in LOOKBACK_DAYS
            ),
        )
        .filter("visits > 0")
    )
    log_odds = _fit_log_odds(snapshots.filter(f"as_of = DATE'{training_cutoff}'"))
    probability = f"1 / (1 + exp(-({log_odds}))) AS probability"
    scoring_df = snapshots.filter(f"as_of = DATE'{cutoff}'")
    return scoring_df.selectExpr(
        "customer_id", "n_past_purchases", "returned", probability
    )


def segment_customers(customers: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster the customer mart by the standardized logarithms of purchases and average ticket.

    Segments are numbered by ascending purchase frequency. Customers without a positive average
    ticket get a null segment.
    """
    log_exprs = (
        f"IF(avg_ticket > 0, {expr}, NULL) AS {name}"
        for name, expr in SEGMENT_FEATURES.items()
    )
    features_df = scratch.checkpoint(
        customers.selectExpr("customer_id", "n_purchases", "avg_ticket", *log_exprs)
    )
    scaling_params = features_df.selectExpr(
        *(
            f"""IF(min({name}) < max({name}),
                   array(avg({name}), 1 / stddev_pop({name})), array(0, 0))"""
            for name in SEGMENT_FEATURES
        )
    ).first()
    # Round to ten significant digits to remove floating-point noise from summation order.
    standardized = features_df.withColumns(
        {
            name: F.expr(f"({name} - {mean:.9e}) * {scale:.9e}")
            for name, (mean, scale) in zip(SEGMENT_FEATURES, scaling_params)
        }
    )
    feature_columns = list(SEGMENT_FEATURES)
    centroids = kmeans.fit_standardized(standardized, feature_columns, k, seed)
    segment = (
        kmeans.nearest_centroid(feature_columns, centroids)
        if len(centroids)
        else F.expr("int(NULL)")
    )
    return standardized.withColumn("segment", segment).drop(*feature_columns)


def _fit_log_odds(training_df: DataFrame) -> str:
    """Fit the repeat-purchase log odds as SQL, using a smoothed constant if a class is missing."""
    n_returned, n_churned = training_df.selectExpr(
        "count_if(returned)", "count_if(NOT returned)"
    ).first()
    if not (n_returned and n_churned):
        return quoting.double(math.log((n_returned + 1) / (n_churned + 1)))
    features = array_to_vector(F.expr(f"array({', '.join(RETURN_FEATURES)})"))
    labelled = training_df.select(
        F.expr("double(returned) AS label"), features.alias("features")
    )
    model = LogisticRegression(regParam=1e-3).fit(labelled)
    weights = [model.intercept, *model.coefficients]
    return " + ".join(
        f"{quoting.double(round(weight, 6))} * {feature}"
        for weight, feature in zip(weights, ("1", *RETURN_FEATURES))
    )
