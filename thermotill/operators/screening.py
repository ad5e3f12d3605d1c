"""Finding the few rows that need a shuffle, so that all others can stay where they are.

Each test here is true of every row that it looks for, and of a few others. An exact step has to
follow on the rows that pass, so the others only cost time. The tests are Bloom filters of 16 MB at
most. They stay selective up to some 30 million keys, and beyond that let ever more rows through.

Making a test runs a job. The table must give the same rows when it is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**21

# A key is busy from about a thousand rows on. One of 5,000 is practically never missed.
SAMPLED_SHARE, MIN_SAMPLED = 0.01, 10


def split_by_bloom_filter(
    rows: DataFrame, hashed: Column, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit hash is surely not in the column `hash` of `listed`, and the rest."""
    entries = (
        listed.groupBy(F.pmod("hash", MAX_WORDS).cast("int").alias("word"))
        .agg(F.bit_or(_bloom_mask(F.col("hash"))).alias("bits"))
        .toArrow()
    )
    if not len(entries):
        return rows, rows.limit(0)
    words = np.zeros(min(MAX_WORDS, 2 ** len(entries).bit_length()), np.int64)
    np.bitwise_or.at(
        words, entries["word"].to_numpy() % len(words), entries["bits"].to_numpy()
    )
    one_row = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    shared = rows.sparkSession.createDataFrame(one_row).scalar()

    # Hashing inside a generator happens once per row, however often the hash is used.
    tested = rows.withColumn("_hash", F.explode(F.array(hashed)))
    word = F.get(shared, F.pmod("_hash", len(words)).cast("int"))
    bits = _bloom_mask(F.col("_hash"))
    passes = word.bitwiseAND(bits).eqNullSafe(bits)
    return tested.filter(~passes).drop("_hash"), tested.filter(passes).drop("_hash")


def split_duplicate_candidates(
    rows: DataFrame,
    values: Sequence[Column] | None = None,
    checked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The rows that are sure to occur once, and the rest. Only hashes are shuffled for that.

    Rows are compared by `values`, or else by all columns. If `checked` is given, which are the same
    rows with a test that may fail the job, they are hashed instead and so tested just once.
    """
    hashed = F.xxhash64(*(values or ["*"]))
    counts = (checked or rows).select(hashed.alias("hash")).groupBy("hash").count()
    return split_by_bloom_filter(rows, hashed, counts.filter("count > 1"))


def prefilter_by_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """All rows whose key `other` has, and a few more. Null matches null."""
    alike = [
        F.col(field.name).try_cast(field.dataType) for field in rows.select(*key).schema
    ]
    return split_by_bloom_filter(
        rows, F.xxhash64(*key), other.select(F.xxhash64(*alike).alias("hash"))
    )[1]


def split_skewed_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows in two parts that share no key, for a chain of aggregates and joins within keys.

    The first part is shuffled by the key, which then serves the whole chain. The rows of busy keys
    are left where they are, so that they are combined on the map side and never meet in one task.
    """
    hashed = F.xxhash64(*key)
    sampled = rows.select(hashed.alias("hash")).sample(SAMPLED_SHARE, seed=0)
    busy_keys = sampled.groupBy("hash").count().filter(f"count >= {MIN_SAMPLED}")
    usual, busy = split_by_bloom_filter(rows, hashed, busy_keys)
    return usual.repartition(*key), busy


def _bloom_mask(hashed: Column) -> Column:
    """Three bits of a word, chosen by other bits of the hash than those that choose the word."""
    first, second, third = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(place, 64).cast("int")
        )
        for place in (F.shiftright(hashed, shift) for shift in (32, 38, 44))
    )
    return first.bitwiseOR(second).bitwiseOR(third)
