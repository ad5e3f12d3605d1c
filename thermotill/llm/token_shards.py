"""Store a corpus as one stream of token ids in document order, in grammar-compressed shards.

The store consists of two Parquet tables, so that Spark commits it atomically on any file system:

* `shards`: one row per shard with the ids and lengths of its documents and its Re-Pair grammar,
  serialized as the binary arrays of `repair.Grammar`. `part` is the shard's range partition, and
  `offset` is its token offset within that partition.
* `parts`: one row per partition with `part_start`, the token count of all preceding partitions.
  It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotill.llm import repair, tasks, tokenizing

SHARDS_SCHEMA = (
    "part int, offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, rules binary, rule_lengths binary, sequence binary"
)
PARTS_SCHEMA = "part int, part_start long"

# Each encoder call scans its entire cache, so encode several shards per call.
ENCODED_BYTES = 8 * 1024 * 1024

# Rows are megabytes in size, so the writer must check its buffer size after every row.
WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    shard_bytes: int = tasks.SLICE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending document id order.

    `path` must not already contain a store. Each shard covers about `shard_bytes` of text; longer
    documents are never split. A null or empty text produces only the end id. Rows with duplicate
    ids are all stored, ordered by text, and null ids sort last. Empty input produces an empty
    store. Other columns are ignored.
    """
    spark = docs.sparkSession
    tasks.ship_library(spark)
    id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(text_column).alias("text"),
        )
        .repartitionByRange(id_order)
        .sortWithinPartitions(id_order, "text")
        .withColumn("part", F.spark_partition_id())
    )
    shards = sorted_docs.mapInArrow(
        partial(_compress_shards, vocabulary, end_id, shard_bytes), SHARDS_SCHEMA
    )
    shards.write.options(**WRITE_OPTIONS).parquet(f"{path}/shards")

    # The unpartitioned window only processes one row per task of the write above.
    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, start, n_tokens and ids (little-endian 32-bit integers)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(_decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one (start, ids) row per overlapping shard.

    Rule expansion lengths allow seeking to the range without decompressing the rest of a shard.
    """
    shard_start = F.col("start")
    shard_end = F.col("start") + F.col("n_ids")
    overlaps = F.greatest(shard_start, F.lit(start)) < F.least(shard_end, F.lit(stop))
    shards = _read_shards_with_offsets(spark, path).filter(overlaps)
    return shards.mapInArrow(
        partial(_decode_range, start, stop), "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their global offset, `start`. The broadcast is 12 bytes per partition."""
    tasks.ship_library(spark)
    parts = F.broadcast(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts"))
    shards = _read_shards(spark, path).join(parts, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _compress_shards(
    vocabulary: str, end_id: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for docs, ids, lengths in _encode_shards(
            vocabulary, end_id, shard_bytes, batch
        ):
            grammar = repair.compress(ids).to_bytes()
            yield pa.record_batch(
                {
                    "part": docs["part"][:1],
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                    "doc_lengths": [lengths],
                    **{name: [content] for name, content in grammar.items()},
                }
            )
            offset += len(ids)


def _encode_shards(
    vocabulary: str, end_id: int, shard_bytes: int, batch: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each shard's documents, token ids and per-document token counts."""
    shards_per_call = max(1, ENCODED_BYTES // shard_bytes)
    for shard_slices in batched(
        tasks.iter_slices(batch["text"], shard_bytes), shards_per_call
    ):
        first_row = shard_slices[0].start
        end_row = shard_slices[-1].stop
        ids, lengths = tokenizing.encoder(vocabulary).encode(
            batch["text"][first_row:end_row], end_id
        )
        offsets = tasks.lengths_to_offsets(lengths)
        for row_slice in shard_slices:
            start = row_slice.start - first_row
            stop = row_slice.stop - first_row
            yield batch[row_slice], ids[offsets[start] : offsets[stop]], lengths[
                start:stop
            ]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        ids = repair.Grammar.from_bytes(shard).decode(0, shard["n_ids"])
        offsets = tasks.lengths_to_offsets(shard["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": tasks.pack(ids, offsets).cast(pa.binary()),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_ids"])
        ids = repair.Grammar.from_bytes(shard).decode(local_start, local_stop)
        yield pa.record_batch(
            {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
        )
