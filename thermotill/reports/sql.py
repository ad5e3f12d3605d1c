"""DuckDB reference queries that give the expected results of `reports.queries` in tests."""

from __future__ import annotations

from thermotill.plans.sql import (
    ENRICH_WITH_WEATHER,
    MART_CUSTOMERS,
    MART_FLAVOR_BAND,
    MART_STORE_DAILY,
    STAGE_SALES,
    cents,
    rounded_division_sql,
    mean,
    store_daily,
    total,
)


def _store_regression_sql(store_days_sql: str) -> str:
    return f"""
    SELECT store_id, count(x) AS n_days,
        if(count(DISTINCT x) > 1, if(count(DISTINCT y) > 1, regr_slope(y, x), 0), NULL) AS slope,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
    FROM (
        SELECT store_id, temp_max_c + 0 * revenue AS x, revenue + 0 * temp_max_c AS y
        FROM ({store_days_sql}))
    GROUP BY store_id"""


_SPENDING_AGGREGATES = (
    f"{total('sale.revenue')} AS revenue, {mean('sale.revenue')} AS avg_ticket"
)

TEMPERATURE_EFFECT = f"""
    SELECT *,
        if(slope IS NULL, NULL, row_number() OVER (ORDER BY round(slope, 6) DESC, store_id))
            ::INTEGER AS effect_rank
    FROM ({_store_regression_sql(MART_STORE_DAILY)})"""

STORE_BAND_AVG_REVENUE = f"""
    SELECT store_id, temp_band, count(*) AS n_days, {mean("revenue")} AS avg_daily_revenue
    FROM ({MART_STORE_DAILY})
    GROUP BY ALL"""

REVENUE_VS_TEMPERATURE = f"""
    SELECT sale_date, store_id, city, temp_max_c, revenue
    FROM ({MART_STORE_DAILY})
    WHERE temp_max_c IS NOT NULL AND revenue IS NOT NULL"""

TEMPERATURE_EFFECT_CONFIDENCE = f"""
    SELECT line.store_id, n_days, slope,
        if(n_days > 2 AND slope IS NOT NULL,
           sqrt(var_pop(revenue - slope * temp_max_c) / var_pop(temp_max_c) / (n_days - 2)),
           NULL) AS slope_error,
        CASE WHEN n_days >= 10 AND slope > 2 * slope_error THEN 'rises'
            WHEN n_days >= 10 AND slope < -2 * slope_error THEN 'falls'
            ELSE 'unclear' END AS verdict
    FROM ({_store_regression_sql(MART_STORE_DAILY)}) line
    LEFT JOIN ({REVENUE_VS_TEMPERATURE}) point ON line.store_id IS NOT DISTINCT FROM point.store_id
    GROUP BY line.store_id, n_days, slope"""

REVENUE_BY_BAND = f"""
    SELECT temp_band, band_order, {total("revenue")} AS revenue
    FROM (VALUES ('< 20C', 1), ('20-28C', 2), ('> 28C', 3)) bands(temp_band, band_order)
    LEFT JOIN ({MART_STORE_DAILY}) USING (temp_band)
    GROUP BY ALL"""

CUSTOM_BANDS = f"""
    SELECT temp_band, band_order, count(days.band_no) AS n_days,
        {total("days.revenue")} AS revenue, {mean("days.revenue")} AS avg_daily_revenue
    FROM (VALUES ('cold', 1), ('mild', 2), ('warm', 3), ('hot', 4), ('unknown', 5))
        bands(temp_band, band_order)
    LEFT JOIN (
        SELECT revenue,
            if(temp_max_c IS NULL, 5, 1 + len([e FOR e IN [18, 24, 30] IF temp_max_c >= e]))
                AS band_no
        FROM ({MART_STORE_DAILY})) days ON band_no = band_order
    GROUP BY ALL"""

CITY_BAND_PIVOT = f"""
    SELECT city,
        {total("if(temp_band = '< 20C', revenue, NULL)")} AS revenue_cold,
        {total("if(temp_band = '20-28C', revenue, NULL)")} AS revenue_mild,
        {total("if(temp_band = '> 28C', revenue, NULL)")} AS revenue_hot
    FROM ({MART_STORE_DAILY})
    WHERE city IS NOT NULL
    GROUP BY city"""

TOP_CITY_ON_HOT_DAYS = f"""
    SELECT city, {total("revenue")} AS revenue
    FROM ({MART_STORE_DAILY})
    WHERE temp_band = '> 28C'
    GROUP BY city
    ORDER BY 2 DESC, city
    LIMIT 1"""

RAIN_EFFECT = f"""
    SELECT store_id, temp_band,
        count(*) FILTER (precip_mm >= 1) AS n_wet_days,
        count(*) FILTER (precip_mm < 1) AS n_dry_days,
        {mean("if(precip_mm >= 1, revenue, NULL)")} AS avg_wet_revenue,
        {mean("if(precip_mm < 1, revenue, NULL)")} AS avg_dry_revenue,
        ({cents("avg_wet_revenue")} - {cents("avg_dry_revenue")})::DOUBLE / 100 AS difference
    FROM ({MART_STORE_DAILY})
    WHERE temp_max_c + precip_mm + revenue IS NOT NULL
    GROUP BY store_id, temp_band"""

STORE_DAY_ANOMALIES = f"""
    WITH fitted AS (
        SELECT *,
            regr_intercept(revenue, temp_max_c) OVER store
                + regr_slope(revenue, temp_max_c) OVER store * temp_max_c AS expected_revenue
        FROM ({REVENUE_VS_TEMPERATURE})
        WHERE store_id IS NOT NULL
        WINDOW store AS (PARTITION BY store_id)
        QUALIFY count(DISTINCT temp_max_c) OVER store > 1),
    spread AS (
        SELECT *,
            sqrt(avg((revenue - expected_revenue) ** 2) OVER (PARTITION BY store_id)) AS spread
        FROM fitted)
    SELECT * EXCLUDE (spread), (revenue - expected_revenue) / spread AS score
    FROM spread
    WHERE spread >= 0.01 AND abs(score) > 3"""

_CLEAN_SALES = f"SELECT * FROM ({STAGE_SALES}) WHERE is_suspect IS NOT TRUE"

OUTLIER_IMPACT = f"""
    SELECT stores.*, whole.slope, clean.slope AS clean_slope
    FROM (
        SELECT store_id, count(*) FILTER (is_suspect) AS n_suspect,
            {total("sale.revenue")} AS revenue,
            {total("if(is_suspect, NULL, sale.revenue)")} AS clean_revenue
        FROM ({STAGE_SALES}) sale
        GROUP BY store_id) stores
    JOIN ({_store_regression_sql(MART_STORE_DAILY)}) whole
        ON whole.store_id IS NOT DISTINCT FROM stores.store_id
    LEFT JOIN ({_store_regression_sql(store_daily(_CLEAN_SALES))}) clean
        ON clean.store_id IS NOT DISTINCT FROM stores.store_id"""

REVENUE_BY_CITY = (
    f"SELECT city, {total('revenue')} AS revenue FROM ({STAGE_SALES}) GROUP BY city"
)

STORE_RANK_COMPARISON = f"""
    SELECT *,
        if(revenue IS NULL, NULL, rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank,
        if(revenue IS NULL, NULL, rank() OVER (ORDER BY ticket DESC))::INTEGER AS ticket_rank
    FROM (
        SELECT store_id, count(*) AS n_transactions, {total("sale.revenue")} AS revenue,
            {rounded_division_sql(f"sum({cents('sale.revenue')}) * 10000", "count(*)")}::DOUBLE / 1e6 AS ticket
        FROM ({STAGE_SALES}) sale
        GROUP BY store_id)"""

STORE_LOYALTY = f"""
    SELECT store_id, count(*) AS n_transactions, count(DISTINCT customer_id) AS n_customers,
        n_transactions / nullif(n_customers, 0) AS loyalty
    FROM ({STAGE_SALES})
    GROUP BY store_id"""

CUSTOMER_RECURRENCE = f"""
    SELECT store_id, count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS n_returning,
        avg(gap) AS avg_gap_days, median(gap)::DOUBLE AS median_gap_days
    FROM (
        SELECT *,
            sale_date - lag(sale_date) OVER (PARTITION BY store_id, customer_id ORDER BY sale_date)
                AS gap
        FROM (SELECT DISTINCT store_id, customer_id, sale_date FROM ({STAGE_SALES}))
        WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY store_id"""

TOP_FLAVORS_PER_BAND = f"""
    SELECT temp_band,
        row_number() OVER (PARTITION BY temp_band ORDER BY units DESC, product, flavor)::INTEGER
            AS band_rank,
        product, flavor, units, revenue
    FROM ({MART_FLAVOR_BAND})
    QUALIFY band_rank <= 3"""

_UNIT_SHARE = (
    "units / nullif(sum(units) OVER (PARTITION BY temp_band), 0) AS unit_share"
)

FLAVOR_MIX_BY_BAND = f"""
    SELECT temp_band, product, flavor, units, {_UNIT_SHARE} FROM ({MART_FLAVOR_BAND})"""

PRODUCT_SHARE_BY_BAND = f"""
    SELECT *, {_UNIT_SHARE}
    FROM (
        SELECT temp_band, product, sum(units)::BIGINT AS units
        FROM ({ENRICH_WITH_WEATHER})
        GROUP BY ALL)"""

TOP_FLAVOR_OVERALL = f"""
    SELECT flavor, sum(units)::BIGINT AS units
    FROM ({STAGE_SALES})
    GROUP BY flavor
    ORDER BY 2 DESC, flavor
    LIMIT 1"""

TOP_FLAVOR_PER_STORE = f"""
    SELECT DISTINCT ON (store_id) *
    FROM (SELECT store_id, flavor, sum(units)::BIGINT AS units FROM ({STAGE_SALES}) GROUP BY ALL)
    ORDER BY units DESC, flavor"""

TOP_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INTEGER AS revenue_rank, *
    FROM ({MART_CUSTOMERS})
    QUALIFY revenue_rank <= 10"""

HIGH_TICKET_CUSTOMERS = f"""
    SELECT coalesce(sum(n), 0)::BIGINT AS n_customers,
        any_value(favorite_store ORDER BY n DESC, favorite_store) AS top_store,
        coalesce(max(n) FILTER (favorite_store IS NOT NULL), 0) AS n_top_store_customers
    FROM (
        SELECT favorite_store, count(*) AS n
        FROM ({MART_CUSTOMERS})
        WHERE avg_ticket > 50
        GROUP BY ALL)"""

FAVORITE_STORE = f"""
    SELECT customer_id, favorite_store, count(DISTINCT [store_id]) AS n_stores,
        count(*) FILTER (store_id IS NOT DISTINCT FROM favorite_store) AS n_favorite_purchases,
        n_favorite_purchases / count(*) AS favorite_share
    FROM ({STAGE_SALES}) JOIN ({MART_CUSTOMERS}) USING (customer_id)
    GROUP BY customer_id, favorite_store"""

CUSTOMER_STORE_TICKET = f"""
    SELECT customer_id, store_id, count(*) AS n_purchases, {_SPENDING_AGGREGATES}
    FROM ({STAGE_SALES}) sale
    WHERE customer_id IS NOT NULL
    GROUP BY ALL"""

TICKET_BY_PAYMENT = f"""
    SELECT payment_method, count(*) AS n_transactions, {_SPENDING_AGGREGATES}
    FROM ({STAGE_SALES}) sale
    GROUP BY ALL"""

DEMOGRAPHIC_BAND_MIX = f"""
    SELECT
        CASE WHEN customer_age >= 65 THEN '65 and over'
            WHEN customer_age >= 45 THEN '45-64'
            WHEN customer_age >= 25 THEN '25-44'
            WHEN customer_age < 25 THEN 'under 25'
            ELSE 'unknown' END AS age_group,
        customer_gender, temp_band, count(*) AS n_transactions,
        count(DISTINCT customer_id) AS n_customers, {_SPENDING_AGGREGATES}
    FROM ({ENRICH_WITH_WEATHER}) sale
    GROUP BY ALL"""

PUBLISH_DASHBOARD = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS n_rows, {total(column)} AS control_total
        FROM ({query})"""
    for dataset, query, column in [
        ("revenue_by_city", REVENUE_BY_CITY, "revenue"),
        ("revenue_vs_temperature", REVENUE_VS_TEMPERATURE, "revenue"),
        ("store_band_avg_revenue", STORE_BAND_AVG_REVENUE, "n_days"),
        ("flavor_mix_by_band", FLAVOR_MIX_BY_BAND, "units"),
        ("customer_store_ticket", CUSTOMER_STORE_TICKET, "revenue"),
    ]
)

WEATHER_ADJUSTED_GROWTH = f"""
    WITH weeks AS (
        SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start,
            count(DISTINCT sale_date) AS n_dates, {total("point.revenue")} AS revenue,
            sum(point.revenue - coalesce(slope, 0) * (temp_max_c - usual)) AS adjusted_revenue
        FROM (
            SELECT *, avg(temp_max_c) OVER (PARTITION BY store_id) AS usual
            FROM ({REVENUE_VS_TEMPERATURE})) point
        JOIN ({_store_regression_sql(MART_STORE_DAILY)}) USING (store_id)
        GROUP BY ALL)
    SELECT this.*,
        if(last.adjusted_revenue / last.n_dates >= 0.005,
           (this.adjusted_revenue / this.n_dates) / (last.adjusted_revenue / last.n_dates),
           NULL) AS growth_factor
    FROM weeks AS this
    LEFT JOIN weeks AS last
        ON this.store_id = last.store_id AND this.week_start = last.week_start + 7"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT customer_id, revenue, date_trunc('week', sale_date)::DATE AS monday,
            min(monday) OVER (PARTITION BY customer_id) AS cohort_week,
            (monday - cohort_week) // 7 AS weeks_since
        FROM ({STAGE_SALES})
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
    cohorts AS (
        SELECT cohort_week, count(DISTINCT customer_id) AS n_cohort FROM dated GROUP BY ALL),
    grid AS (
        SELECT *, unnest(range(((SELECT max(monday) FROM dated) - cohort_week) // 7 + 1))::INTEGER
            AS weeks_since
        FROM cohorts)
    SELECT grid.cohort_week, grid.weeks_since, n_cohort, count(DISTINCT customer_id) AS n_active,
        n_active / n_cohort AS retention, {total("revenue")} AS revenue
    FROM grid LEFT JOIN dated USING (cohort_week, weeks_since)
    GROUP BY grid.cohort_week, grid.weeks_since, n_cohort"""

SQL_OVER_WAREHOUSE = f"""
    SELECT (5 * floor(latitude / 5))::INTEGER AS latitude_zone, temp_band,
        count(DISTINCT store_id) AS n_stores, count(*) AS n_days,
        {total("days.revenue")} AS revenue, {mean("days.revenue")} AS avg_daily_revenue
    FROM ({MART_STORE_DAILY}) days LEFT JOIN cities USING (city)
    GROUP BY ALL"""
