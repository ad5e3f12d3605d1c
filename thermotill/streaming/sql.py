"""DuckDB reference queries that tests compare with the final tables of `streaming.queries`."""

from __future__ import annotations

from thermotill.ingest.sql import ALIAS_MAPPED_LINES
from thermotill.plans import sql as batch
from thermotill.weather.sql import FETCHED_DAYS, build_latest_readings_query

STREAM_FILE_INGEST = ALIAS_MAPPED_LINES

STREAM_STAGE_SALES = batch.STAGE_SALES

STREAM_STORE_DAILY = batch.MART_STORE_DAILY

STREAM_CUSTOMERS = batch.MART_CUSTOMERS

STREAM_FLAVOR_BAND = batch.MART_FLAVOR_BAND

STREAM_WEATHER_LATEST = build_latest_readings_query(FETCHED_DAYS)

STREAM_SUSPECT_ALERTS = f"""
    SELECT {batch.ALL_FIELDS}
    FROM ({batch.STAGED_SALES_BY_FEED})
    WHERE feed = 'recent' AND units > 50"""

STREAM_ROLLING_REVENUE = f"""
    SELECT store_id, last_day, count(*) AS n_transactions, sum(units)::BIGINT AS units,
        {batch.total("revenue")} AS revenue
    FROM (SELECT *, sale_date + unnest(range(7))::INTEGER AS last_day FROM ({batch.STAGE_SALES}))
    WHERE store_id IS NOT NULL AND last_day IS NOT NULL
    GROUP BY ALL"""
