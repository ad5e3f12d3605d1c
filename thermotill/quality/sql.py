"""DuckDB reference queries that give the expected results of `quality.queries` in tests."""

from __future__ import annotations

from thermotill.fields import FIELDS
from thermotill.plans.sql import (
    ALL_FIELDS,
    MART_CUSTOMERS,
    MART_STORE_DAILY,
    RAW_SALES,
    STAGE_SALES,
    STAGE_WEATHER,
    STAGED_SALES_BY_FEED,
    cents,
    day,
    feed_sql,
    number,
    whole,
)

_DATASETS = {
    "history": feed_sql("history"),
    "recent": feed_sql("recent"),
    "staged": STAGE_SALES,
}

QUALITY_PROFILE = f"""
    SELECT count(*) AS n_rows,
        count(*) FILTER (regexp_full_match(sale_date, '(?s)../../....')) AS n_day_first,
        count(*) - count(customer_gender) AS n_missing_gender,
        count(*) - count(customer_age) AS n_missing_age,
        count(*) FILTER ({whole("units")} > 50) AS n_outliers
    FROM ({_DATASETS["history"]})"""

_FEED_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS n_raw, count(DISTINCT [{ALL_FIELDS}]) AS n_staged
        FROM ({_DATASETS[feed]})"""
    for feed in ("history", "recent")
)

DEDUP_RECONCILIATION = f"""
    SELECT coalesce(feed, 'total') AS feed, sum(n_raw)::BIGINT AS n_raw,
        sum(n_staged)::BIGINT AS n_staged, sum(n_raw - n_staged)::BIGINT AS n_removed
    FROM ({_FEED_ROW_COUNTS})
    GROUP BY ROLLUP (feed)"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, unnest({list(FIELDS)}) AS field_name, count(*) AS n_rows,
            unnest([{", ".join(f"count(*) - count({field})" for field in FIELDS)}]) AS n_missing
        FROM ({source_sql})"""
    for dataset, source_sql in _DATASETS.items()
)

VALUE_COUNTS = f"""
    SELECT customer_gender, count(*) AS n_rows,
        row_number() OVER (ORDER BY count(*) DESC, customer_gender)::INTEGER AS frequency_rank
    FROM ({_DATASETS["history"]})
    GROUP BY customer_gender"""

SUSPECT_SALES = f"SELECT * FROM ({STAGE_SALES}) WHERE units > 50"

SURVIVING_DUPLICATES = f"""
    SELECT {ALL_FIELDS},
        count(*) FILTER (feed = 'history') AS n_history,
        count(*) FILTER (feed = 'recent') AS n_recent
    FROM ({STAGED_SALES_BY_FEED})
    GROUP BY ALL
    HAVING count(*) > 1"""

REVENUE_MISMATCH_AUDIT = f"""
    SELECT sale_date, store_id, customer_id, product, units, unit_price, revenue,
        due::DOUBLE / 100 AS expected_revenue, (paid - due)::DOUBLE / 100 AS difference
    FROM (
        SELECT *, {cents("revenue")} AS paid,
            {cents("units * unit_price::VARCHAR::DECIMAL(28, 17)")} AS due
        FROM ({STAGE_SALES}))
    WHERE paid <> due"""

CUSTOMER_ATTRIBUTE_CONFLICTS = f"""
    SELECT customer_id, field_name, count(*) AS n_values,
        first(seen ORDER BY n_rows DESC, seen) AS commonest_value, max(n_rows) AS n_commonest
    FROM (
        SELECT customer_id, field_name, seen, count(*) AS n_rows
        FROM (
            SELECT customer_id, customer_name, customer_gender,
                customer_age::VARCHAR AS customer_age
            FROM ({STAGE_SALES})
            WHERE customer_id IS NOT NULL)
        UNPIVOT (seen FOR field_name IN (customer_name, customer_age, customer_gender))
        GROUP BY ALL)
    GROUP BY customer_id, field_name
    HAVING count(*) > 1"""

CELL_FORMAT_AUDIT = rf"""
    SELECT feed, field_name,
        cell.regexp_replace('\p{{Ll}}+', 'a', 'g').regexp_replace('\p{{Lu}}', 'A', 'g')
            .regexp_replace('[0-9]', '9', 'g') AS pattern,
        CASE WHEN field_name = 'sale_date' AND {day("cell")} IS NOT NULL
                OR field_name IN ('units', 'customer_age') AND {whole("cell")} IS NOT NULL
                OR field_name IN ('unit_price', 'revenue')
                    AND {number("cell", "DOUBLE")} IS NOT NULL
            THEN 'typed'
            WHEN field_name = 'customer_age' OR field_name = 'sale_date'
                AND NOT regexp_full_match(cell, '(?s)....-..-..|../../....')
            THEN 'nulled'
            ELSE 'fault' END AS outcome,
        count(*) AS n_rows, min(cell) AS example
    FROM ({RAW_SALES})
    UNPIVOT (cell FOR field_name IN (sale_date, customer_age, units, unit_price, revenue))
    GROUP BY ALL"""

STORE_TRADING_GAPS = f"""
    WITH days AS (
        SELECT DISTINCT store_id, sale_date AS day FROM ({STAGE_SALES}) WHERE day IS NOT NULL)
    SELECT shut.store_id, shut.day + 1 AS first_missing_day, opened.day - 1 AS last_missing_day,
        (opened.day - shut.day - 1)::INTEGER AS n_days
    FROM days shut
    ASOF JOIN days opened ON shut.store_id = opened.store_id AND shut.day < opened.day
    WHERE n_days > 0"""

_RULE_VIOLATIONS = [
    (
        "sale_complete",
        "staging.sales",
        STAGE_SALES,
        "sale_date IS NULL OR store_id IS NULL OR city IS NULL OR revenue IS NULL",
    ),
    ("units_in_range", "staging.sales", STAGE_SALES, "units < 1 OR units > 50"),
    (
        "city_listed",
        "staging.sales",
        STAGE_SALES,
        "city IS NOT NULL AND city NOT IN (SELECT city FROM cities)",
    ),
    (
        "customer_in_mart",
        "staging.sales",
        STAGE_SALES,
        "customer_id IS NOT NULL"
        f" AND customer_id NOT IN (SELECT customer_id FROM ({MART_CUSTOMERS}))",
    ),
    (
        "temperatures_ordered",
        "staging.weather",
        STAGE_WEATHER,
        "temp_min_c > temp_max_c",
    ),
    (
        "store_day_unique",
        "mart.store_daily",
        MART_STORE_DAILY,
        "count(sale_date::VARCHAR || store_id) OVER (PARTITION BY sale_date, store_id) > 1",
    ),
]

VALIDATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, '{table}' AS table_name, count(*) AS n_rows,
        count(*) FILTER (is_broken) AS n_broken, n_broken = 0 AS passes
    FROM (SELECT {condition} AS is_broken FROM ({source_sql}))"""
    for rule, table, source_sql, condition in _RULE_VIOLATIONS
)
