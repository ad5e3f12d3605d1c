"""Temperature effect models that go beyond a per-store linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting, regression
from thermotill.operators import kmeans
from thermotill.operators.fixed_effects import two_way_slope


def chain_effect(store_days: DataFrame) -> DataFrame:
    """Return one row with the revenue slope per degree, using store and date fixed effects."""
    fit = two_way_slope(store_days, "store_id", "sale_date", "temp_max_c", "revenue")
    return store_days.sparkSession.sql(
        """SELECT bigint(:n_rows) AS n_days, bigint(:n_units) AS n_stores,
                  bigint(:n_days) AS n_dates, double(:slope) AS slope""",
        args=fit._asdict(),
    )


def uplift_per_degree(store_days: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate the factor by which each store's daily transactions grow per degree.

    Fits a Poisson regression per store. The likelihood depends only on the store's temperature
    histogram, which has one entry per distinct reading, so all stores are fitted in parallel in a
    single pass instead of with a shuffle per iteration.
    """
    histograms = (
        store_days.dropna(subset=["store_id", "temp_max_c"])
        .groupBy("store_id", F.expr("temp_max_c AS temp"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(n_transactions) AS sales"))
        .groupBy("store_id")
        .agg(
            F.expr("sum(n) AS n_days"),
            F.expr("min(temp) AS coldest"),
            F.expr("max(temp) - min(temp) AS span"),
            F.expr("sum(temp * sales) / sum(sales) AS temp_of_mean_sale"),
            F.expr("collect_list(struct(temp, n)) AS histogram"),
        )
    )
    slope = regression.poisson_slope(
        "transform(histogram, bar -> struct((bar.temp - coldest) / span AS x, bar.n AS n))",
        "(temp_of_mean_sale - coldest) / span",
    )
    factor = F.when(
        F.expr(f"n_days >= {min_days} AND span > 0"), F.exp(slope / F.col("span"))
    )
    return histograms.select("store_id", "n_days", factor.alias("factor_per_degree"))


def fit_bands(
    weather: DataFrame, initial_centroids: Sequence[float] = (15, 21, 27, 33)
) -> DataFrame:
    """Cluster daily maximum temperatures into bands with k-means, ordered from cold to hot."""
    centroids, n_days = kmeans.fit_kmeans_1d(
        weather, "temp_max_c", sorted(initial_centroids)
    )
    return weather.sparkSession.sql(
        f"""SELECT at + 1 AS band_order, centre_c,
                   bigint(array({', '.join(map(str, n_days))})[at]) AS n_days,
                   (centre_c + get({quoting.double_array_literal(centroids)}, at + 1)) / 2 AS upper_edge_c
            FROM posexplode({quoting.double_array_literal(centroids)}) AS bands(at, centre_c)"""
    )
