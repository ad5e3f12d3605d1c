"""DuckDB reference queries that give the expected results of `incremental.queries` in tests."""

from __future__ import annotations

from thermotill.ingest.sql import ALIAS_MAPPED_LINES
from thermotill.plans.sql import (
    ALL_FIELDS,
    MART_CUSTOMERS,
    MART_STORE_DAILY,
    STAGE_WEATHER,
    STAGED_HISTORY,
    STAGED_SALES_BY_FEED,
    TRANSFORM_WAREHOUSE,
    band,
    control_totals,
    customers,
    enriched_sales_sql,
    feed_sql,
    store_daily,
)
from thermotill.weather.sql import FETCHED_DAYS, build_latest_readings_query


def _count_shared_keys_sql(key: str, condition: str = "true") -> str:
    return f"""(
        SELECT count(*) FROM (
            SELECT {key} FROM ({enriched_sales_sql(STAGED_SALES_BY_FEED)})
            WHERE {condition} GROUP BY {key} HAVING count(DISTINCT feed) = 2))"""


MERGE_WAREHOUSE = f"""
    SELECT merged.*, merged.n_rows - earlier.n_rows AS n_inserted,
        CASE merged.table_name
            WHEN 'mart.store_daily' THEN {_count_shared_keys_sql("sale_date, store_id, city")}
            WHEN 'mart.flavor_band' THEN {_count_shared_keys_sql("product, flavor, temp_band")}
            WHEN 'mart.customers' THEN {_count_shared_keys_sql("customer_id", "customer_id IS NOT NULL")}
            ELSE 0 END AS n_updated
    FROM ({TRANSFORM_WAREHOUSE}) merged
    JOIN ({control_totals(STAGED_HISTORY)}) earlier USING (table_name)"""

MERGE_STORE_DAILY = f"""
    SELECT mart.*,
        CASE WHEN earlier.n_transactions = mart.n_transactions THEN 'kept'
            WHEN earlier.n_transactions < mart.n_transactions THEN 'updated'
            ELSE 'inserted' END AS action
    FROM ({MART_STORE_DAILY}) mart
    LEFT JOIN ({store_daily(STAGED_HISTORY)}) earlier
        ON mart.sale_date IS NOT DISTINCT FROM earlier.sale_date
        AND mart.store_id IS NOT DISTINCT FROM earlier.store_id
        AND mart.city IS NOT DISTINCT FROM earlier.city"""

MERGE_CUSTOMERS = f"""
    SELECT mart.*,
        CASE WHEN earlier.n_purchases = mart.n_purchases THEN 'kept'
            WHEN earlier.n_purchases < mart.n_purchases THEN 'updated'
            ELSE 'inserted' END AS action,
        earlier.favorite_store AS previous_favorite_store
    FROM ({MART_CUSTOMERS}) mart
    LEFT JOIN ({customers(STAGED_HISTORY)}) earlier USING (customer_id)"""

APPEND_NEW_SALES = f"{feed_sql('recent')} EXCEPT {feed_sql('history')}"

REPLACE_RESENT_FILES = f"""
    SELECT file_id, record_no, file_name, {ALL_FIELDS}
    FROM ({ALIAS_MAPPED_LINES})
    JOIN (
        SELECT DISTINCT ON (file_name) file_name, file_id
        FROM sales_files
        ORDER BY landed_at DESC, file_id DESC) USING (file_id)"""

UPSERT_WEATHER = build_latest_readings_query(
    f"({FETCHED_DAYS}) UNION ALL BY NAME ({STAGE_WEATHER})"
)

REBAND_REVISED_WEATHER = f"""
    SELECT sale_date, store_id, mart.city, revenue,
        mart.temp_max_c AS old_temp_max_c, revised.temp_max_c AS new_temp_max_c,
        temp_band AS old_band, {band("revised.temp_max_c")} AS new_band
    FROM ({MART_STORE_DAILY}) mart
    JOIN ({UPSERT_WEATHER}) revised ON mart.city = revised.city AND sale_date = weather_date
    WHERE old_band <> new_band"""
