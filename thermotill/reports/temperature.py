"""Reports on how temperature affects store revenue. Most read the daily mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions import money, quoting, regression
from thermotill.functions.bands import TEMPERATURE_BANDS, Bands
from thermotill.operators.joins import align_to_labels, null_safe_join
from thermotill.operators.ranking import order_by_score_desc, with_row_number
from thermotill.operators.sampling import sample_per_group
from thermotill.plans import marts
from thermotill.storage import scratch

HAS_TEMP_AND_REVENUE = "temp_max_c IS NOT NULL AND revenue IS NOT NULL"
PIVOT_COLUMNS = dict(
    zip(TEMPERATURE_BANDS.labels, ("revenue_cold", "revenue_mild", "revenue_hot"))
)


def scatter_points(store_days: DataFrame) -> DataFrame:
    """Return the store-days with non-null temperature and revenue."""
    return store_days.filter(HAS_TEMP_AND_REVENUE).select(
        *marts.STORE_DAY, "temp_max_c", "revenue"
    )


def sample_points(
    store_days: DataFrame, n_per_band: int = 500, seed: int = 0
) -> DataFrame:
    """Sample points uniformly within each band, with the band's total count in `n_band_days`."""
    points = store_days.filter(HAS_TEMP_AND_REVENUE).select(
        *marts.STORE_DAY, "temp_max_c", "revenue", "temp_band"
    )
    return sample_per_group(
        scratch.checkpoint(points),
        ["temp_band"],
        marts.STORE_DAY,
        n_per_band,
        seed,
        "n_band_days",
    )


def effect_per_store(store_days: DataFrame) -> DataFrame:
    """Regress revenue on temperature per store, returning slope, correlation and rank by slope."""
    fits = store_days.groupBy("store_id").agg(
        F.expr(f"count_if({HAS_TEMP_AND_REVENUE}) AS n_days"),
        regression.slope("revenue", "temp_max_c").alias("slope"),
        regression.correlation("revenue", "temp_max_c").alias("correlation"),
    )
    # Round to six decimals so that floating-point error doesn't break ties between equal slopes.
    rounded = fits.withColumn("compared", F.round("slope", 6))
    return with_row_number(
        rounded, order_by_score_desc("compared", "store_id"), "place"
    ).selectExpr(
        "* EXCEPT (compared, place)",
        "IF(slope IS NULL, NULL, CAST(place AS INT)) AS effect_rank",
    )


def effect_confidence(
    store_days: DataFrame, min_days: int = 10, t_cutoff: float = 2
) -> DataFrame:
    """Return each store's slope, its standard error and whether revenue 'rises' or 'falls'.

    The steepest slopes often come from stores with few observations. The verdict is 'unclear' with
    fewer than `min_days` days, or if the slope is within `t_cutoff` standard errors of zero.
    """
    is_significant = f"n_days >= {min_days} AND abs(slope) > {quoting.double(t_cutoff)} * slope_error"
    return (
        store_days.groupBy("store_id")
        .agg(
            F.expr(f"count_if({HAS_TEMP_AND_REVENUE}) AS n_days"),
            regression.slope("revenue", "temp_max_c").alias("slope"),
            regression.slope_error("revenue", "temp_max_c").alias("slope_error"),
        )
        .selectExpr(
            "*",
            f"IF({is_significant}, IF(slope > 0, 'rises', 'falls'), 'unclear') AS verdict",
        )
    )


def find_anomalies(
    store_days: DataFrame, z_cutoff: float = 3, min_rmse: float = 0.01
) -> DataFrame:
    """Return store-days whose absolute residual exceeds `z_cutoff` times the store's RMSE.

    Revenue is regressed on temperature per store, and the RMSE is computed from the residuals.
    Deriving it from the fit's sums of squares would save a pass, but suffers from catastrophic
    cancellation when the fit is close.
    """
    points = scratch.checkpoint(
        scatter_points(store_days).filter("store_id IS NOT NULL")
    )
    fits = points.groupBy("store_id").agg(
        regression.slope("revenue", "temp_max_c").alias("slope"),
        F.expr("avg(temp_max_c) AS mean_temp"),
        F.expr("avg(revenue) AS mean_revenue"),
    )
    predictions = null_safe_join(points, fits, ["store_id"]).select(
        *points.columns,
        F.expr("mean_revenue + slope * (temp_max_c - mean_temp) expected_revenue"),
    )
    store_rmse = (
        predictions.groupBy("store_id")
        .agg(F.expr("sqrt(avg(pow(revenue - expected_revenue, 2))) AS spread"))
        .filter(f"spread >= {quoting.double(min_rmse)}")
    )
    return (
        null_safe_join(predictions, store_rmse, ["store_id"])
        .selectExpr(
            "* EXCEPT (spread)",
            "try_divide(revenue - expected_revenue, spread) AS score",
        )
        .filter(f"abs(score) > {quoting.double(z_cutoff)}")
    )


def adjusted_growth(
    store_days: DataFrame, min_daily_revenue: float = 0.005
) -> DataFrame:
    """Return weekly revenue adjusted to each store's mean temperature, with its growth factor.

    Growth compares adjusted revenue per trading day with the previous calendar week, and is null if
    that week is missing or averaged less than `min_daily_revenue`. The adjustment is linear, so it
    can be computed from weekly sums.
    """
    points = scratch.checkpoint(
        scatter_points(store_days).filter("store_id IS NOT NULL")
    )
    fits = points.groupBy("store_id").agg(
        F.coalesce(regression.slope("revenue", "temp_max_c"), F.lit(0.0)).alias(
            "slope"
        ),
        F.expr("avg(temp_max_c) AS usual"),
    )
    weekly = points.groupBy(
        "store_id", F.trunc("sale_date", "week").alias("week_start")
    ).agg(
        F.expr(
            "bigint(bit_count(bit_or(shiftleft(1, weekday(sale_date))))) AS n_dates"
        ),
        money.total("revenue").alias("revenue"),
        F.expr("sum(temp_max_c) AS degrees"),
        F.expr("count(*) AS n_points"),
    )
    adjusted = null_safe_join(weekly, fits, ["store_id"]).selectExpr(
        *("store_id", "week_start", "n_dates", "revenue"),
        "revenue - slope * (degrees - n_points * usual) AS adjusted_revenue",
    )
    week_window = Window.partitionBy("store_id").orderBy("week_start")
    daily_avg = F.col("adjusted_revenue") / F.col("n_dates")
    previous_avg = F.lag(daily_avg).over(week_window)
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    growth = F.when(
        is_consecutive & (previous_avg >= min_daily_revenue), daily_avg / previous_avg
    )
    return adjusted.withColumn("growth_factor", growth)


def outlier_impact(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute store revenue and temperature slope with and without suspect sales, in one pass."""
    store_days = sales.groupBy(*marts.STORE_DAY).agg(
        F.expr("count_if(is_suspect) AS n_suspect"),
        money.total("revenue").alias("all_sales"),
        money.total("IF(is_suspect, NULL, revenue)").alias("clean_sales"),
    )
    return (
        marts.with_weather(store_days, weather)
        .groupBy("store_id")
        .agg(
            F.expr("sum(n_suspect) AS n_suspect"),
            money.total("all_sales").alias("revenue"),
            money.total("clean_sales").alias("clean_revenue"),
            regression.slope("all_sales", "temp_max_c").alias("slope"),
            regression.slope("clean_sales", "temp_max_c").alias("clean_slope"),
        )
    )


def store_band_averages(store_days: DataFrame) -> DataFrame:
    """Return the trading day count and mean daily revenue per store and band."""
    return store_days.groupBy("store_id", "temp_band").agg(
        F.expr("count(*) AS n_days"), money.mean("revenue").alias("avg_daily_revenue")
    )


def rain_effect(store_days: DataFrame, wet_threshold_mm: float = 1) -> DataFrame:
    """Compare mean revenue on wet and dry days per store, by band to control for temperature."""
    is_wet = f"precip_mm >= {quoting.double(wet_threshold_mm)}"
    return (
        store_days.filter(f"{HAS_TEMP_AND_REVENUE} AND precip_mm IS NOT NULL")
        .groupBy("store_id", "temp_band")
        .agg(
            F.expr(f"count_if({is_wet}) AS n_wet_days"),
            F.expr(f"count_if(NOT {is_wet}) AS n_dry_days"),
            money.mean(f"IF({is_wet}, revenue, NULL)").alias("avg_wet_revenue"),
            money.mean(f"IF({is_wet}, NULL, revenue)").alias("avg_dry_revenue"),
        )
        .selectExpr("*", "round(avg_wet_revenue - avg_dry_revenue, 2) AS difference")
    )


def band_totals(store_days: DataFrame, bands: Bands = TEMPERATURE_BANDS) -> DataFrame:
    """Return the day count, total revenue and mean daily revenue per band.

    Empty bands are included, and `band_order` runs from cold to hot.
    """
    totals = store_days.groupBy(bands.of("temp_max_c").alias("temp_band")).agg(
        F.expr("count(*) AS n_days"),
        money.total("revenue").alias("revenue"),
        money.mean("revenue").alias("avg_daily_revenue"),
    )
    all_bands = align_to_labels(totals, "temp_band", bands.all_labels, "band_order")
    return all_bands.fillna({"n_days": 0})


def city_band_matrix(
    store_days: DataFrame, columns: Mapping[str, str] = PIVOT_COLUMNS
) -> DataFrame:
    """Pivot revenue by band for each non-null city. `columns` maps band labels to column names.

    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    agg_exprs = [
        money.total(f"IF(temp_band = {quoting.text(band)}, revenue, NULL)").alias(name)
        for band, name in columns.items()
    ]
    return store_days.filter("city IS NOT NULL").groupBy("city").agg(*agg_exprs)


def top_city_in_band(
    store_days: DataFrame, band: str = TEMPERATURE_BANDS.labels[-1]
) -> DataFrame:
    """Return the city with the highest revenue in the given temperature band."""
    return (
        store_days.filter(f"temp_band = {quoting.text(band)}")
        .groupBy("city")
        .agg(money.total("revenue").alias("revenue"))
        .orderBy(*order_by_score_desc("revenue", "city"))
        .limit(1)
    )
