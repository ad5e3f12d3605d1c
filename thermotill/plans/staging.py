"""Staging: standardize column names, deduplicate and cast types. Supports batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.fields import FEED_LAYOUTS, FIELDS, READINGS, WEATHER_LAYOUT
from thermotill.functions import cells, quoting
from thermotill.operators.conform import (
    conform,
    distinct_rows,
    nullify_missing_values,
    stack,
)

# More units than this in one sale is probably a data entry error at the point of sale.
MAX_PLAUSIBLE_UNITS = 50

# Fields in which a parse error fails the build. An unparseable age just becomes null.
VALIDATED_FIELDS = {
    "sale_date": cells.MIXED_DATE,
    "units": cells.WHOLE_NUMBER,
    "unit_price": cells.AMOUNT,
    "revenue": cells.AMOUNT,
}

# The common format of the validated fields. Matching rows always parse, so they skip four casts.
FAST_PATH_PATTERN = (
    r"\A[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30))"
    r"\|\d{1,9}+(?:\|\d++\.?+\d*+){2}\z"
)

WEATHER_KEY = ("city", "weather_date")


class DuplicateWeatherError(ValueError):
    """Multiple weather rows share a city and date, which would duplicate sales in a join."""


def raw_sales(
    feeds: Mapping[str, DataFrame],
    layouts: Mapping[str, Mapping[str, str]] = FEED_LAYOUTS,
) -> DataFrame:
    """Union all feeds into `feed` plus the 13 string fields, with missing values as null."""
    conformed_df = stack(
        conform(feed_df, layouts[feed]).selectExpr(
            f"{quoting.text(feed)} AS feed", *FIELDS
        )
        for feed, feed_df in feeds.items()
    )
    return nullify_missing_values(conformed_df, FIELDS)


def require_parseable(raw: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail any job reading them on a parse error in a validated field.

    This applies regardless of which columns and rows are used downstream. The hash predicate is
    always true and only forces Spark to evaluate the values. The partition id marks it as
    nondeterministic, so the optimizer cannot push later filters below it.
    """
    parsed_columns = [
        parser.strict(field) for field, parser in VALIDATED_FIELDS.items()
    ]
    matches_fast_path = F.expr(" || '|' || ".join(VALIDATED_FIELDS)).rlike(
        FAST_PATH_PATTERN
    )
    return raw.filter(
        matches_fast_path | (F.hash(F.spark_partition_id(), *parsed_columns) % 2 < 2)
    )


def typed_columns(strict: bool = True) -> dict[str, Column]:
    """Return the cast expression for each non-string staging field."""
    casts = {
        field: parser.strict(field) if strict else parser.lenient(field)
        for field, parser in VALIDATED_FIELDS.items()
    }
    return casts | {"customer_age": cells.WHOLE_NUMBER.lenient("customer_age")}


def cast_sales(
    raw: DataFrame, strict: bool = True, max_units: int = MAX_PLAUSIBLE_UNITS
) -> DataFrame:
    """Cast the fields present in `raw`, and add `is_suspect` if `units` is one of them.

    Suspect sales are flagged, never dropped. When `strict` is set, a parse error in one of
    `VALIDATED_FIELDS` fails any job that evaluates that particular value.
    """
    columns = raw.columns
    casts = typed_columns(strict)
    typed_df = raw.withColumns(
        {name: expr for name, expr in casts.items() if name in columns}
    )
    if "units" not in columns:
        return typed_df
    return typed_df.selectExpr("*", f"units > {max_units} AS is_suspect")


def stage_sales(
    raw: DataFrame,
    fields: Sequence[str] = FIELDS,
    across_feeds: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Build the sales staging table, optionally with a subset of its fields.

    Rows are deduplicated on all 13 string fields, within each feed or across feeds. This happens
    before casting, so differently formatted copies of a sale ('7.2' and '7.20') are both kept;
    `quality.audits.find_surviving_duplicates` reports those.

    This call eagerly scans `raw` once to validate values and find duplicate candidates. Only the
    candidates are shuffled. Duplicates are combined map-side, so a row repeated a billion times
    is shuffled once per task.
    """
    feed_columns = ["feed"] if "feed" in raw.columns and not across_feeds else []
    projected_df = raw.selectExpr(*feed_columns, *FIELDS)
    validated_df = require_parseable(projected_df) if strict else None
    return cast_sales(distinct_rows(projected_df, fields, validated_df), False)


def stage_weather(raw: DataFrame) -> DataFrame:
    """Build the weather staging table without dropping or imputing. Unparseable dates fail the job."""
    return conform(raw, WEATHER_LAYOUT).select(
        "city",
        cells.ISO_DATE.strict("day_text").alias("weather_date"),
        *(F.expr(f"CAST({reading} AS DOUBLE) AS {reading}") for reading in READINGS),
    )


def require_unique_weather(weather: DataFrame) -> None:
    """Raise `DuplicateWeatherError` if a (city, date) key occurs more than once."""
    duplicate = weather.groupBy(*WEATHER_KEY).count().filter("count > 1").first()
    if duplicate:
        city, day, n_rows = duplicate
        raise DuplicateWeatherError(f"{n_rows} weather rows for {city!r} on {day}")
