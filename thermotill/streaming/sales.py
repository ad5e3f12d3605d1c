"""Append-only streaming queries for landed lines, staged sales and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermotill.fields import FEED_LAYOUTS, FIELDS
from thermotill.ingest.aliases import Aliases, read_by_alias
from thermotill.plans import staging
from thermotill.sources import landing
from thermotill.streaming.repeats import deduplicate_stream
from thermotill.streaming.runner import Streams

LANDED_LINES = "live.landed_lines"
SALES = "live.sales"
ALERTS = "live.suspect_alerts"


def read_raw_stream(
    streams: Streams,
    feeds: Sequence[str] = tuple(FEED_LAYOUTS),
    only: Column | None = None,
) -> DataFrame:
    """Stream the feeds in the `staging.raw_sales` schema. An unparseable row fails the query.

    `only` is an optional filter condition that is applied before validation.
    """
    raw_df = staging.raw_sales({feed: streams.read(f"sales_{feed}") for feed in feeds})
    return staging.require_parseable(raw_df if only is None else raw_df.filter(only))


def staged(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and cast raw sales. This is the streaming equivalent of `staging.stage_sales`."""
    return staging.cast_sales(deduplicate_stream(raw_df)).drop("feed")


def ingest_files(streams: Streams, aliases: Aliases) -> StreamingQuery:
    """Parse each incoming file by its own header and append its lines. The query is stateless."""
    files_df = streams.read("sales_files").select("file_id", "csv_text")
    return streams.append(
        read_by_alias(landing.chunks_of_table(files_df), aliases), LANDED_LINES
    )


def stage_sales(streams: Streams) -> StreamingQuery:
    """Deduplicate, cast and flag sales from both feeds and append them to the sales table."""
    return streams.append(staged(read_raw_stream(streams)), SALES)


def alert_on_suspects(
    streams: Streams, feeds: Sequence[str] = ("recent",)
) -> StreamingQuery:
    """Append each new suspect sale. Filtering first keeps other sales out of the state store."""
    units = staging.VALIDATED_FIELDS["units"].strict("units")
    suspect_df = read_raw_stream(streams, feeds).filter(
        units > staging.MAX_PLAUSIBLE_UNITS
    )
    return streams.append(staged(suspect_df).select(*FIELDS), ALERTS)
