"""Exact deduplication by three-stage aggregation, using only built-in Spark functions.

1. Each task combines its duplicates map-side, before the shuffle.
2. The partial results are aggregated by digest and salt to reduce skew from heavily repeated texts.
3. The per-salt results, at most `n_salts` per text, are merged into one row.

Every stage groups by the full content, so a digest collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.llm.text import ascii_lower, null_to_empty
from thermotill.storage import scratch

# Number of salt buckets (`lane` values) for joining groups back to their rows, to reduce skew.
N_LANES = 64


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class DedupStrategy:
    """Texts are duplicates if identical after `normalize`. `digest` hashes the normalized text."""

    normalize: Callable[[Column], Column] = ascii_lower
    digest: Callable[[Column], Column] = sha256


def find_exact_duplicates(
    docs: DataFrame,
    strategy: DedupStrategy = DedupStrategy(),
    n_salts: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the content digest for each input row.

    The largest id in each duplicate group is kept. With the default `n_salts`, no task receives
    more than about a thousand copies of a text, even if it occurs in a million input partitions.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with
    the same id and text each count toward `group_size` and get the same `kept` value. Null ids
    rank lowest. Empty input returns no rows. Other columns are ignored.
    """
    df = _add_dedup_keys(docs, strategy, id_column, text_column)
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = scratch.materialize(
        _aggregate_by_digest(df, n_salts).withColumn("collides", has_collision)
    )
    members = df.join(_explode_lanes(groups.filter("NOT collides")), ["digest", "lane"])
    if not groups.filter("collides").isEmpty():
        collisions = df.join(
            _explode_lanes(groups.filter("collides")), ["digest", "lane"], "left_semi"
        )
        content_groups = _explode_lanes(
            _aggregate_by_digest(collisions, n_salts, "content")
        )
        resolved_collisions = collisions.join(
            content_groups, ["digest", "lane", "content"]
        )
        members = members.drop("collides").unionByName(resolved_collisions)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _add_dedup_keys(
    docs: DataFrame, strategy: DedupStrategy, id_column: str, text_column: str
) -> DataFrame:
    content = strategy.normalize(null_to_empty(text_column))
    df = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"))
    # Keep the join key non-nullable, or the pushed-down null filter would hash every text twice.
    digest = F.coalesce(strategy.digest(F.col("content")).cast("binary"), F.lit(b""))
    return df.withColumns(
        {"digest": digest, "lane": F.hash("doc_id").bitwiseAND(N_LANES - 1)}
    )


def _aggregate_by_digest(df: DataFrame, n_salts: int, *extra_columns: str) -> DataFrame:
    """Return one row per distinct content, with a `lanes` bitmask of its members' `lane` values.

    The first aggregation does the map-side combine. All rows in a task share a salt, so the task
    shuffles each distinct text only once.
    """
    salt = (F.spark_partition_id() % n_salts).alias("salt")
    salted_groups = (
        df.select("*", salt)
        .groupBy("digest", "salt", "content")
        .agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.expr("bit_or(shiftleft(1L, lane)) AS lanes"),
        )
    )
    groups = salted_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("lanes").alias("lanes"),
    )
    return groups.select("digest", "keep_id", "group_size", "lanes", *extra_columns)


def _explode_lanes(groups: DataFrame) -> DataFrame:
    lanes = F.filter(
        F.lit(list(range(N_LANES))), lambda lane: F.bit_get("lanes", lane) == 1
    )
    return groups.withColumn("lane", F.explode(lanes))
