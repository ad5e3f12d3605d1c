"""Stateful stream deduplication with no state expiry."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.functions.picks import packed


def digest(dedup_key: Column) -> Column:
    """Return the 32-byte SHA-256 digest that identifies a row in the state store."""
    return F.unhex(F.sha2(dedup_key, 256))


def deduplicate_stream(
    stream_df: DataFrame, dedup_key: Column | None = None
) -> DataFrame:
    """Emit only the first occurrence of each row. Deduplication state persists across restarts.

    Rows are keyed by the SHA-256 digest of `dedup_key`, which defaults to all columns. State is
    therefore 32 bytes per row rather than a second copy of the data, and columns that are unused
    downstream are not shuffled.

    Streaming `dropDuplicates` has no map-side step, so every copy of a heavily duplicated row would
    be shuffled to the same task. To avoid that skew, each Arrow batch is deduplicated first. Only
    the digests are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(digests: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))

    dedup_key = packed(stream_df.columns) if dedup_key is None else dedup_key
    return (
        stream_df.withColumn("_digest", digest(dedup_key))
        .filter(is_first_in_batch.asNondeterministic()("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
