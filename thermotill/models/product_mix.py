"""Estimate the product mix by temperature."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.operators.ranking import with_group_share
from thermotill.plans.marts import with_weather
from thermotill.storage import scratch


def product_probabilities(
    sales: DataFrame,
    weather: DataFrame,
    last_training_day: date,
    bandwidth: int = 4,
    prior_sales: int = 20,
) -> DataFrame:
    """Estimate product probabilities per whole degree from sales through `last_training_day`.

    Counts are smoothed with a triangular kernel of radius `bandwidth`, plus a prior of
    `prior_sales` pseudocounts distributed like the overall mix. This stabilizes estimates for rare
    and unseen temperatures and avoids zero probabilities. After one pass over the sales, all work
    is on a degree-by-product table.
    """
    daily = (
        sales.filter("product IS NOT NULL")
        .groupBy("sale_date", "city", "product")
        .count()
    )
    counts = scratch.checkpoint(
        with_weather(daily, weather)
        .dropna(subset=["temp_max_c"])
        .groupBy(F.expr("int(floor(temp_max_c)) AS degree"), "product")
        .agg(F.expr(f"sum(IF(sale_date <= DATE'{last_training_day}', count, 0)) AS n"))
    )
    degrees = counts.agg(F.collect_set("degree")).scalar()
    prior = f"{prior_sales} / {counts.agg(F.sum('n')).first()[0] or 1}"
    bin_weight = f"greatest(1 - abs(bar.degree - degree) / {bandwidth}, 0) + {prior}"
    weights = (
        counts.filter("n > 0")
        .groupBy("product")
        .agg(F.expr("sort_array(collect_list(struct(degree, n))) AS histogram"))
        .withColumn("degrees", degrees)
        .selectExpr("explode(degrees) AS degree", "product", "histogram")
        .selectExpr(
            "degree",
            "product",
            "coalesce(try_element_at(map_from_entries(histogram), degree), 0) AS n_training_sales",
            f"aggregate(histogram, 0D, (total, bar) -> total + bar.n * ({bin_weight})) AS weight",
        )
    )
    return with_group_share(weights, ["degree"], "weight", "probability").drop("weight")
