"""DuckDB reference queries that derive the staging tables and marts from the source tables.

The tests run these queries to validate the Spark results against a second engine. The `sql`
modules of the other packages build on them.
"""

from __future__ import annotations

from thermotill.fields import FEED_LAYOUTS, FIELDS
from thermotill.functions.cells import NULL_MARKERS

ALL_FIELDS = ", ".join(FIELDS)
MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))


def cents(amount: str) -> str:
    return f"(({amount})::VARCHAR::DECIMAL(24, 2) * 100)::HUGEINT"


def total(amount: str) -> str:
    return f"(sum({cents(amount)})::DOUBLE / 100)"


def rounded_division_sql(numerator: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    return (
        f"(sign({numerator}) * ((2 * abs({numerator}) + {divisor}) // (2 * {divisor})))"
    )


def mean(amount: str) -> str:
    return f"({rounded_division_sql(f'sum({cents(amount)})', f'count({amount})')}::DOUBLE / 100)"


def band(temperature: str) -> str:
    return f"if({temperature} < 20, '< 20C', if({temperature} < 28, '20-28C', '> 28C'))"


def number(column: str, sql_type: str) -> str:
    is_numeric = (
        f"regexp_full_match(trim({column}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    )
    return f"if({is_numeric}, try_cast(trim({column}, ' ') AS {sql_type}), NULL)"


def whole(column: str) -> str:
    return f"try_cast({number(column, 'DECIMAL(38, 0)')} AS INTEGER)"


def day(column: str) -> str:
    has_date_format = (
        f"regexp_full_match({column}, '\\d{{4}}-\\d\\d-\\d\\d|\\d\\d/\\d\\d/\\d{{4}}')"
    )
    return f"if({has_date_format}, try_strptime({column}, ['%Y-%m-%d', '%d/%m/%Y'])::DATE, NULL)"


def feed_sql(feed: str) -> str:
    layout = FEED_LAYOUTS[feed].items()
    select_list = ", ".join(
        f"if({name} IN ({MISSING_MARKERS_SQL}), NULL, {name}) {field}"
        for name, field in layout
    )
    return f"SELECT {ALL_FIELDS} FROM (SELECT {select_list} FROM sales_{feed})"


def typed(raw_sql: str) -> str:
    return f"""
    SELECT *, units > 50 AS is_suspect
    FROM (
        SELECT * REPLACE (
            {day("sale_date")} AS sale_date,
            {whole("customer_age")} AS customer_age,
            {whole("units")} AS units,
            {number("unit_price", "DOUBLE")} AS unit_price,
            {number("revenue", "DOUBLE")} AS revenue)
        FROM ({raw_sql}))"""


def enriched_sales_sql(sales: str) -> str:
    return f"""
    SELECT sales.*, temp_max_c, temp_min_c, precip_mm,
        weather_date IS NOT NULL AS has_weather, {band("temp_max_c")} AS temp_band
    FROM ({sales}) sales
    LEFT JOIN ({STAGE_WEATHER}) weather ON sales.city = weather.city AND sale_date = weather_date"""


def store_daily(sales: str) -> str:
    return f"""
    SELECT sale_date, store_id, city, count(*) AS n_transactions,
        count(DISTINCT customer_id) AS n_customers, sum(units)::BIGINT AS units,
        {total("sale.revenue")} AS revenue, {mean("sale.revenue")} AS avg_ticket,
        temp_max_c, temp_min_c, precip_mm, temp_band
    FROM ({enriched_sales_sql(sales)}) sale
    GROUP BY ALL"""


def flavor_band(sales: str) -> str:
    return f"""
    SELECT product, flavor, temp_band, sum(units)::BIGINT AS units, {total("revenue")} AS revenue
    FROM ({enriched_sales_sql(sales)})
    GROUP BY ALL"""


def customers(sales: str) -> str:
    return f"""
    SELECT customer_id, min(customer_name) AS customer_name,
        first(store_id ORDER BY n_in_store DESC, store_id NULLS LAST) AS favorite_store,
        count(*) AS n_purchases,
        {total("sale.revenue")} AS revenue, {mean("sale.revenue")} AS avg_ticket
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id, store_id) AS n_in_store
        FROM ({sales})
        WHERE customer_id IS NOT NULL) sale
    GROUP BY customer_id"""


def control_totals(sales: str) -> str:
    return f"""
    SELECT 'staging.sales' AS table_name, count(*) AS n_rows, count(*) AS n_sales,
        sum(units)::BIGINT AS units, {total("revenue")} AS revenue
    FROM ({sales})
    UNION ALL
    SELECT 'staging.weather', count(*), NULL, NULL, NULL FROM weather_snapshot
    UNION ALL
    SELECT 'mart.store_daily', count(*), sum(n_transactions)::BIGINT, sum(units)::BIGINT,
        {total("revenue")}
    FROM ({store_daily(sales)})
    UNION ALL
    SELECT 'mart.flavor_band', count(*), NULL, sum(units)::BIGINT, {total("revenue")}
    FROM ({flavor_band(sales)})
    UNION ALL
    SELECT 'mart.customers', count(*), sum(n_purchases)::BIGINT, NULL, {total("revenue")}
    FROM ({customers(sales)})"""


RAW_SALES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, * FROM ({feed_sql(feed)})" for feed in FEED_LAYOUTS
)

STAGED_SALES_BY_FEED = typed(f"SELECT DISTINCT * FROM ({RAW_SALES})")

STAGE_SALES = f"SELECT * EXCLUDE (feed) FROM ({STAGED_SALES_BY_FEED})"

STAGED_HISTORY = typed(f"SELECT DISTINCT * FROM ({feed_sql('history')})")

STAGE_WEATHER = """
    SELECT cidade AS city, data::DATE AS weather_date, temp_max_c, temp_min_c,
        precipitacao_mm AS precip_mm
    FROM weather_snapshot"""

ENRICH_WITH_WEATHER = enriched_sales_sql(STAGE_SALES)

MART_STORE_DAILY = store_daily(STAGE_SALES)

MART_FLAVOR_BAND = flavor_band(STAGE_SALES)

MART_CUSTOMERS = customers(STAGE_SALES)

SALES_DISTINCT_ACROSS_FEEDS = typed(f"{feed_sql('history')} UNION {feed_sql('recent')}")

TRANSFORM_WAREHOUSE = control_totals(STAGE_SALES)
