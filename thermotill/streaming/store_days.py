"""Exact running totals and distinct customer counts per store-day, from a stream with duplicates.

Adding state keys is the main cost of a streaming query, so a typical store-day uses a single key
that holds the set of its sales. Those sets would grow large for skewed (high-volume) stores, which
instead use one key per sale and per customer, distributed across all tasks. Both paths produce the
same totals.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.fields import FEED_LAYOUTS
from thermotill.functions import money
from thermotill.functions.picks import packed
from thermotill.operators.conform import stack
from thermotill.operators.screening import MIN_SAMPLED, SAMPLED_SHARE
from thermotill.plans import marts, staging
from thermotill.storage.files import Files
from thermotill.streaming.repeats import digest, deduplicate_stream
from thermotill.streaming.runner import Streams
from thermotill.streaming.sales import read_raw_stream

# Skew is tracked per hash bucket of the store ID, which bounds the size of the skew list.
STORE_BUCKETS = 4096


def running_totals(streams: Streams, table: str) -> DataFrame:
    """Compute `marts.store_day_totals` over staged sales for the query that writes to `table`."""
    is_skewed = _store_bucket().isin(_get_skewed_buckets(streams, table))
    events_df = _deduplicated_events(read_raw_stream(streams, only=is_skewed))
    sales_df = _with_dedup_key(read_raw_stream(streams, only=~is_skewed))
    totals_df = marts.store_day_totals(
        stack([events_df, sales_df], allow_missing=True),
        F.expr("collect_set(sale) AS sales"),
    )
    return totals_df.selectExpr(
        *marts.STORE_DAY,
        "nvl(n_transactions, 0) + size(sales) AS n_transactions",
        *(
            f"aggregate(sales.{name}, {name}, (sum, x) -> coalesce(sum + x, sum, x)) AS {name}"
            for name in ("units", "cents")
        ),
        "nvl(n_priced, 0) + size(array_compact(sales.cents)) AS n_priced",
        "n_customers + size(array_compact(array_distinct(sales.customer_id))) AS n_customers",
    )


def _with_dedup_key(raw_df: DataFrame) -> DataFrame:
    """Return each row's store-day key and a `sale` struct that only exact duplicates share."""
    typed_df = staging.cast_sales(
        raw_df.withColumn("digest", digest(packed(raw_df.columns)))
    )
    sale = F.struct(
        "digest", "customer_id", "units", money.cents("revenue").alias("cents")
    )
    return typed_df.select(*marts.STORE_DAY, sale.alias("sale"))


def _deduplicated_events(raw_df: DataFrame) -> DataFrame:
    """Emit one event with the measures of each new sale, and one per new customer of a store-day.

    Streaming queries support deduplication but not distinct counts. Each customer's first sale of
    a store-day therefore emits an extra event, and counting those keeps `n_customers` exact.
    """
    typed_df = staging.cast_sales(raw_df.withColumn("text", packed(raw_df.columns)))
    events_df = typed_df.withColumn(
        "is_sale", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    dedup_key = F.when(F.col("is_sale"), F.col("text")).otherwise(packed(marts.VISIT))
    deduped_df = deduplicate_stream(
        events_df.filter("is_sale OR customer_id IS NOT NULL"), dedup_key
    )
    measures = {
        "n_transactions": F.lit(1),
        "units": F.col("units"),
        "cents": money.cents("revenue"),
        "n_priced": F.expr("int(revenue IS NOT NULL)"),
    }
    return deduped_df.select(
        *marts.STORE_DAY,
        F.expr("IF(is_sale, NULL, customer_id) AS customer_id"),
        *(
            F.when(F.col("is_sale"), measure).alias(name)
            for name, measure in measures.items()
        ),
    )


def _get_skewed_buckets(streams: Streams, table: str) -> list[int]:
    """Return the hash buckets of stores with a high-volume day, sampled at the query's first start.

    The list is persisted with the checkpoint because a duplicate is only detected if it takes the
    same path as the original row. A store that becomes skewed later still gets exact totals, but
    uses large sets until the query is restarted from a new checkpoint.
    """
    files = Files(streams.spark)
    path = f"{streams.checkpoint_of(table)}/busy_stores.json"
    if not (files.exists(path) and files.text(path).endswith("\n")):
        raw_df = staging.raw_sales(
            {feed: streams.arrived(f"sales_{feed}") for feed in FEED_LAYOUTS}
        )
        sample_df = raw_df.select("sale_date", "store_id").sample(SAMPLED_SHARE, seed=0)
        skewed_df = (
            sample_df.groupBy(*sample_df.columns)
            .count()
            .filter(f"count >= {MIN_SAMPLED}")
        )
        buckets = [
            bucket
            for (bucket,) in skewed_df.select(_store_bucket()).distinct().collect()
        ]
        files.write_marker(path, json.dumps(buckets) + "\n")
    return json.loads(files.text(path))


def _store_bucket() -> Column:
    return F.pmod(F.xxhash64("store_id"), STORE_BUCKETS)
