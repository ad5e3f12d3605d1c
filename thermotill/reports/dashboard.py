"""The five datasets behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import money
from thermotill.operators.conform import stack
from thermotill.reports import customers, products, stores, temperature
from thermotill.storage.warehouse import Warehouse

SALES_FIELDS = ("customer_id", "store_id", "revenue")

# The column of each dataset whose sum serves as its control total.
CONTROL_COLUMNS = {
    "revenue_by_city": "revenue",
    "revenue_vs_temperature": "revenue",
    "store_band_avg_revenue": "n_days",
    "flavor_mix_by_band": "units",
    "customer_store_ticket": "revenue",
}


def publish(
    warehouse: Warehouse,
    sales: DataFrame,
    store_daily: DataFrame,
    flavor_band: DataFrame,
) -> None:
    """Atomically replace the tables of the `dashboard` layer. Only one of them scans `sales`."""
    with warehouse.together():
        warehouse.replace_all(
            {
                "dashboard.revenue_by_city": stores.city_revenue(store_daily),
                "dashboard.revenue_vs_temperature": temperature.scatter_points(
                    store_daily
                ),
                "dashboard.store_band_avg_revenue": temperature.store_band_averages(
                    store_daily
                ),
                "dashboard.flavor_mix_by_band": products.flavor_mix(flavor_band),
                "dashboard.customer_store_ticket": customers.ticket_per_store(sales),
            }
        )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each stored dataset."""
    return stack(
        warehouse.read(f"dashboard.{dataset}").agg(
            F.expr(f"'{dataset}' AS dataset"),
            F.expr("count(*) AS n_rows"),
            money.total(f"double({column})").alias("control_total"),
        )
        for dataset, column in CONTROL_COLUMNS.items()
    )
