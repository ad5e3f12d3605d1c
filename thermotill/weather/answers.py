"""Parse JSON responses from the geocoding and weather archive APIs.

By default, `from_json` accepts truncated input, coerces numbers to strings, and doesn't distinguish
invalid JSON from a schema mismatch. Each body is therefore validated as a whole first, and its
values are then parsed as variants, which preserve their JSON types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_KEY = ("run_date", "city")

# Maps each daily measure in the archive API to its column name.
DAILY_MEASURES = {
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "precipitation_sum": "precip_mm",
}

_NUMBER = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"


def with_document(responses_df: DataFrame) -> DataFrame:
    """Add a `document` column holding the response body, or null if the request failed.

    A request failed if it has no status, a status of 400 or more, or a body that is not entirely
    valid JSON. The parser stops after the first value, so the body is wrapped in an array and
    followed by a sentinel: any trailing content then breaks the array or shifts the sentinel.
    """
    array_sql = """from_json(
        '[' || body || ',"end of body"]', 'ARRAY<STRING>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_valid = f"http_status < 400 AND slice({array_sql}, 2, 2) = array('end of body')"
    return responses_df.withColumn("document", F.expr(f"IF({is_valid}, body, NULL)"))


def coordinates(responses_df: DataFrame) -> DataFrame:
    """Extract the latitude, longitude and their `origin` from each geocoder response.

    Input rows include the city's default coordinates, the fallback for 'request_failed' and
    'no_hit'. Otherwise the first result is used, and the job fails unless both of its coordinates
    are numeric.
    """
    origin_sql = """CASE
        WHEN document IS NULL THEN 'request_failed'
        WHEN coalesce(get_json_object(document, '$.results'), '') IN ('', '[]', '{}') THEN 'no_hit'
        ELSE 'geocoder' END"""
    first_hit = F.from_json(
        F.get_json_object("document", "$.results[0]"),
        "latitude VARIANT, longitude VARIANT",
    )

    def build_coord_sql(axis: str) -> str:
        return f"""CASE
            WHEN origin != 'geocoder' THEN {axis}
            WHEN schema_of_variant(hit.{axis}) RLIKE r'^({_NUMBER})$' THEN double(hit.{axis})
            ELSE raise_error(concat('the first geocoder hit has no {axis}: ', city))
        END AS {axis}"""

    return (
        with_document(responses_df)
        .withColumns({"origin": F.expr(origin_sql), "hit": first_hit})
        .selectExpr(
            *REQUEST_KEY,
            build_coord_sql("latitude"),
            build_coord_sql("longitude"),
            "origin",
        )
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each archive response's body with `outcome`, `problem`, `n_days` and `days`.

    `outcome` is 'failed', 'malformed' or 'ok'. `days` is set only for 'ok' responses and zips the
    four parallel arrays, which are never padded or truncated. `problem` is set only for 'malformed'
    responses and describes the validation error.
    """
    array_specs = {"time": ("day_text", "STRING", "STRING")}
    array_specs |= {
        measure: (name, "DOUBLE", _NUMBER) for measure, name in DAILY_MEASURES.items()
    }
    schema = f"daily STRUCT<{', '.join(f'{key}: VARIANT' for key in array_specs)}>"
    typed_arrays = {
        name: F.expr(
            f"""IF(schema_of_variant(daily.{key}) RLIKE r'^ARRAY<(VOID|{allowed_types})>$',
                   CAST(daily.{key} AS ARRAY<{element_type}>), NULL)"""
        )
        for key, (name, element_type, allowed_types) in array_specs.items()
    }
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'daily.{key} is missing or holds other values'"
        for key, (name, _, _) in array_specs.items()
    )
    sizes = ", ".join(f"size({name})" for name in typed_arrays)
    problem_sql = f"""CASE WHEN document IS NULL THEN NULL {null_checks}
        WHEN least({sizes}) < greatest({sizes}) THEN 'the daily arrays differ in length' END"""
    is_ok = "document IS NOT NULL AND problem IS NULL"
    return (
        with_document(responses_df)
        .withColumn("daily", F.from_json("document", schema)["daily"])
        .withColumns(typed_arrays)
        .withColumn("problem", F.expr(problem_sql))
        .withColumns(
            {
                "outcome": F.expr(
                    f"IF({is_ok}, 'ok', IF(problem IS NULL, 'failed', 'malformed'))"
                ),
                "n_days": F.expr(f"IF({is_ok}, size(day_text), NULL)"),
                "days": F.expr(
                    f"IF({is_ok}, arrays_zip({', '.join(typed_arrays)}), NULL)"
                ),
            }
        )
        .drop("body", "document", "daily", *typed_arrays)
    )


def flatten(classified_df: DataFrame) -> DataFrame:
    """Explode valid responses into daily rows: 1-based `day_no`, `day_text` and three readings."""
    # Exploding a bare column makes Spark add a size filter that would parse every body again.
    days_df = classified_df.selectExpr(
        *REQUEST_KEY, "posexplode(slice(days, 1, n_days)) AS (at, day)"
    )
    return days_df.selectExpr(*REQUEST_KEY, "at + 1 AS day_no", "day.*")


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Drop exact duplicates from the recorded responses."""
    return responses_df.select(*REQUEST_KEY, "http_status", "body").distinct()
