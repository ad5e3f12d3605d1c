"""DuckDB SQL reference implementations of `weather.queries`, used for expected results in tests."""

from __future__ import annotations

from thermotill.plans.sql import (
    ENRICH_WITH_WEATHER,
    STAGE_SALES,
    STAGE_WEATHER,
    band,
    total,
)


def _documents_sql(responses_table: str) -> str:
    return f"""
    SELECT DISTINCT city, run_date, http_status,
        if(http_status < 400 AND json_valid(body), body, NULL) AS doc
    FROM {responses_table}"""


def _geocode_sql(run_dates_table: str) -> str:
    return f"""
    SELECT run_date, city,
        coalesce((doc ->> '$.results[0].latitude')::DOUBLE, latitude) AS latitude,
        coalesce((doc ->> '$.results[0].longitude')::DOUBLE, longitude) AS longitude,
        if(doc IS NULL, 'request_failed',
           if((doc -> '$.results[0]') IS NULL, 'no_hit', 'geocoder')) AS origin
    FROM (SELECT *, unnest((SELECT list(DISTINCT run_date) FROM {run_dates_table})) AS run_date FROM cities)
    LEFT JOIN ({_documents_sql("geocode_responses")}) USING (run_date, city)"""


def _daily_array_sql(key: str, json_types: list[str], element_type: str) -> str:
    return f"""if(
        json_type(doc, '$.daily.{key}') = 'ARRAY'
            AND list_has_all({[*json_types, "NULL"]}, json_type(doc, '$.daily.{key}[*]')),
        try_cast(doc ->> '$.daily.{key}[*]' AS {element_type}[]), NULL)"""


def _normalized_name_sql(column: str) -> str:
    return f"lower(strip_accents(trim({column}, ' ')))"


_JSON_NUMERIC_TYPES = ["UBIGINT", "BIGINT", "DOUBLE"]

ARCHIVE_RESPONSES = f"""
    SELECT city, run_date, http_status,
        {_daily_array_sql("time", ["VARCHAR"], "VARCHAR")} AS days,
        {_daily_array_sql("temperature_2m_max", _JSON_NUMERIC_TYPES, "DOUBLE")} AS highs,
        {_daily_array_sql("temperature_2m_min", _JSON_NUMERIC_TYPES, "DOUBLE")} AS lows,
        {_daily_array_sql("precipitation_sum", _JSON_NUMERIC_TYPES, "DOUBLE")} AS rain,
        CASE WHEN doc IS NULL THEN 'failed'
            WHEN len(days) = len(highs) AND len(days) = len(lows) AND len(days) = len(rain)
            THEN 'ok'
            ELSE 'malformed' END AS outcome
    FROM ({_documents_sql("weather_responses")})"""

GEOCODE_WITH_FALLBACK = _geocode_sql("geocode_responses")

WEATHER_FETCH = f"""
    SELECT run_date, city, latitude, longitude, http_status,
        coalesce(answer.outcome, 'failed') AS outcome,
        if(answer.outcome = 'ok', len(days), NULL)::INTEGER AS n_days
    FROM ({_geocode_sql("weather_responses")})
    LEFT JOIN ({ARCHIVE_RESPONSES}) answer USING (run_date, city)"""

FLATTEN_DAILY_JSON = f"""
    SELECT run_date, city, generate_subscripts(days, 1)::INTEGER AS day_no,
        unnest(days) AS day_text, unnest(highs) AS temp_max_c, unnest(lows) AS temp_min_c,
        unnest(rain) AS precip_mm
    FROM ({ARCHIVE_RESPONSES})
    WHERE outcome = 'ok'"""

JSON_SNAPSHOT_ROUNDTRIP = """
    SELECT cidade AS city, data AS day_text, temp_max_c, temp_min_c, precipitacao_mm AS precip_mm
    FROM weather_snapshot"""

SERVING_RUNS = f"""
    SELECT run_date, source,
        max(run_date) FILTER (source = 'live') OVER (ORDER BY run_date) AS fetched_on
    FROM (
        SELECT run_date,
            CASE WHEN count(*) FILTER (outcome = 'failed') > 0 THEN 'snapshot'
                WHEN count(*) FILTER (outcome = 'malformed') = 0 THEN 'live' END AS source
        FROM (SELECT DISTINCT run_date FROM weather_responses)
        LEFT JOIN ({WEATHER_FETCH}) USING (run_date)
        GROUP BY run_date)
    WHERE source IS NOT NULL"""

EXTRACT_WEATHER = f"""
    SELECT runs.run_date, source, city, day_text, temp_max_c, temp_min_c, precip_mm
    FROM ({SERVING_RUNS}) runs
    JOIN (
        SELECT * FROM ({FLATTEN_DAILY_JSON}) WHERE city IN (SELECT city FROM cities)
        UNION ALL BY NAME {JSON_SNAPSHOT_ROUNDTRIP}) days
    ON days.run_date IS NOT DISTINCT FROM runs.fetched_on"""


def quota_cycle_sql(cities_per_day: int, max_attempts: int) -> str:
    return f"""
    WITH RECURSIVE replies AS (
        SELECT city, run_date, outcome, dense_rank() OVER (ORDER BY run_date) AS n_attempts
        FROM ({WEATHER_FETCH})),
    days AS (
        SELECT city, 0 AS day_no, 0 AS n_attempts, 0 AS last_day_no,
            least(min(n_attempts) FILTER (outcome = 'ok'), {max_attempts}) AS n_needed
        FROM cities LEFT JOIN replies USING (city)
        GROUP BY city
        UNION ALL
        SELECT city, day_no + 1, n_attempts + is_due::INTEGER, if(is_due, day_no + 1, last_day_no),
            n_needed
        FROM (
            SELECT *, row_number() OVER (ORDER BY n_attempts, city) <= {cities_per_day} AS is_due
            FROM days
            WHERE n_attempts < n_needed)),
    ended AS (
        SELECT city, days.n_attempts, last_day_no, run_date, coalesce(outcome, 'failed') AS result,
            if(bool_and(result = 'ok') OVER (), 'live', 'snapshot') AS source
        FROM days LEFT JOIN replies USING (city, n_attempts)
        WHERE days.n_attempts = n_needed),
    served AS (
        SELECT city, temp_max_c, 'live' AS source
        FROM ({FLATTEN_DAILY_JSON}) SEMI JOIN ended USING (city, run_date)
        UNION ALL
        SELECT cidade, temp_max_c, 'snapshot' FROM weather_snapshot)
    SELECT ended.city, n_attempts, last_day_no, result AS outcome, ended.source,
        count(served.city) AS n_rows, avg(temp_max_c) AS avg_temp_max_c
    FROM ended LEFT JOIN served USING (city, source)
    GROUP BY ALL"""


WEATHER_QUOTA_CYCLE = quota_cycle_sql(cities_per_day=5000, max_attempts=3)

WEATHER_COVERAGE_GAPS = f"""
    SELECT city, reason, count(*) AS n_sales, count(DISTINCT sale_date) AS n_days,
        {total("revenue")} AS revenue
    FROM (
        SELECT *,
            CASE WHEN city IS NULL THEN 'no_city'
                WHEN sale_date IS NULL THEN 'no_date'
                WHEN city NOT IN (SELECT cidade FROM weather_snapshot) THEN 'unknown_city'
                WHEN has_weather THEN 'no_temperature'
                ELSE 'no_day' END AS reason
        FROM ({ENRICH_WITH_WEATHER})
        WHERE temp_max_c IS NULL)
    GROUP BY ALL"""

INTERPOLATE_WEATHER_GAPS = f"""
    WITH weather AS ({STAGE_WEATHER}),
    known AS (SELECT city, weather_date AS day, temp_max_c AS t FROM weather WHERE t IS NOT NULL),
    grid AS (
        SELECT city, unnest((
            SELECT generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY)
            FROM weather))::DATE AS weather_date
        FROM (SELECT DISTINCT city FROM weather))
    SELECT grid.city, weather_date,
        if(a.day < b.day, a.t + (b.t - a.t) * (weather_date - a.day) / (b.day - a.day),
           coalesce(a.t, b.t)) AS temp_max_c,
        CASE WHEN a.day = b.day THEN 'observed'
            WHEN a.day < b.day THEN 'interpolated'
            WHEN coalesce(a.day, b.day) IS NULL THEN 'none'
            ELSE 'carried' END AS origin
    FROM grid
    ASOF LEFT JOIN known a ON grid.city = a.city AND weather_date >= a.day
    ASOF LEFT JOIN known b ON grid.city = b.city AND weather_date <= b.day"""

CITY_SPELLING_MATCHES = f"""
    SELECT seen.city, n_sales, min(listed.city) AS matched_city
    FROM (
        SELECT city, count(*) AS n_sales
        FROM ({STAGE_SALES})
        WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM cities)
        GROUP BY city) seen
    LEFT JOIN cities listed ON {_normalized_name_sql("seen.city")} = {_normalized_name_sql("listed.city")}
    GROUP BY ALL"""

FETCHED_DAYS = rf"""
    SELECT city, try_cast(day_text AS DATE) AS weather_date, temp_max_c, temp_min_c, precip_mm,
        run_date
    FROM ({FLATTEN_DAILY_JSON})
    WHERE regexp_full_match(day_text, '\d{{4}}-\d\d-\d\d') AND weather_date IS NOT NULL
    QUALIFY day_no = max(day_no) OVER (PARTITION BY run_date, city, day_text)"""

WEATHER_REVISION_DELTAS = f"""
    WITH maxima AS (
        SELECT * REPLACE (coalesce(run_date, '-infinity') AS run_date)
        FROM (({FETCHED_DAYS}) UNION ALL BY NAME ({STAGE_WEATHER}))
        WHERE temp_max_c IS NOT NULL)
    SELECT later.run_date, count(*) AS n_days, count(*) - count(earlier.temp_max_c) AS n_new,
        count(*) FILTER (later.temp_max_c <> earlier.temp_max_c) AS n_revised,
        count(*) FILTER ({band("later.temp_max_c")} <> {band("earlier.temp_max_c")}) AS n_rebanded,
        max(abs(later.temp_max_c - earlier.temp_max_c)) AS largest_change_c
    FROM maxima later
    ASOF LEFT JOIN maxima earlier
        ON later.city = earlier.city AND later.weather_date = earlier.weather_date
        AND later.run_date > earlier.run_date
    WHERE isfinite(later.run_date)
    GROUP BY ALL"""

IMPUTED_BAND_REVENUE = f"""
    WITH lacking AS (SELECT * FROM ({ENRICH_WITH_WEATHER}) WHERE temp_max_c IS NULL),
    meant AS (
        SELECT city, first(cidade ORDER BY cidade <> city, cidade) AS meant
        FROM (SELECT DISTINCT city FROM lacking)
        JOIN (SELECT DISTINCT cidade FROM weather_snapshot)
            ON {_normalized_name_sql("city")} = {_normalized_name_sql("cidade")}
        GROUP BY city)
    SELECT replace(coalesce(origin, 'none'), 'observed', 'spelling') AS repair,
        if(filled.temp_max_c IS NULL, 'unknown', {band("filled.temp_max_c")}) AS temp_band,
        count(*) AS n_sales, {total("revenue")} AS revenue
    FROM lacking
    LEFT JOIN meant USING (city)
    LEFT JOIN ({INTERPOLATE_WEATHER_GAPS}) filled
        ON filled.city = meant.meant AND weather_date = sale_date
    GROUP BY 1, 2"""


def build_latest_readings_query(readings_sql: str) -> str:
    return f"""
    SELECT city, weather_date,
        any_value(temp_max_c ORDER BY run_date DESC NULLS LAST) AS temp_max_c,
        any_value(temp_min_c ORDER BY run_date DESC NULLS LAST) AS temp_min_c,
        any_value(precip_mm ORDER BY run_date DESC NULLS LAST) AS precip_mm,
        max(run_date) AS last_run_date
    FROM ({readings_sql})
    GROUP BY ALL"""
