"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-length pieces and a remainder.
Each sequence is a bin: pieces are assigned longest first to the bin with the smallest remaining
capacity that fits them.

Each task packs its own partition in pools of about 2,000 sequences. This avoids shuffling tokens
and costs at most about one extra sequence per pool compared with packing the whole corpus at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm import tasks, tokenizing

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)
SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, piece_lengths array<long>, ids binary"
)

# Coalesce partitions that average below both minimums, so pools have enough pieces to pack well.
MIN_DOCUMENTS_PER_TASK = 1000
MIN_BYTES_PER_TASK = 1024 * 1024
SEQUENCES_PER_TASK = 2**32
SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingConfig:
    """Tokenization and packing settings. `pool_tokens` bounds task memory, at 4 bytes per token."""

    vocabulary: str
    end_id: int
    window: int = 2048
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"a window holds at least one token, not {self.window}")


def pack_pieces(
    docs: DataFrame,
    packing: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with schema `PIECES_SCHEMA`.

    `start` is the piece's token offset in its document, `offset` is its offset in its sequence, and
    `ids` holds its little-endian 32-bit token ids. Sequence ids are unique but not consecutive.
    Packing is done per partition, so shuffle the corpus first if it is sorted by length or topic.

    Null or empty text encodes to just the end token, and very long text spans multiple full
    sequences. Each row is a separate document, even if its id is null or duplicated. Pieces of
    equal length are assigned in order of document id hash. Empty input returns no rows. Other
    columns are ignored.
    """
    prepared = _prepare_documents(docs, id_column, text_column)
    return prepared.mapInArrow(partial(_pack_batches, packing), PIECES_SCHEMA)


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig,
    pad_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack as in `pack_pieces`, returning one row per sequence with schema `SEQUENCES_SCHEMA`.

    Each sequence is padded to the window size, unless its length is a power of two and therefore
    fits a smaller batch.
    """

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _joined(pieces, packing.window, pad_id)
            for pieces in _pack_batches(packing, batches)
        )

    return _prepare_documents(docs, id_column, text_column).mapInArrow(
        build_sequences, SEQUENCES_SCHEMA
    )


class CapacitySegmentTree:
    """A segment tree over remaining bin capacity. Each node stores the maximum in its subtree."""

    def __init__(self, window: int) -> None:
        self._n_leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, bin_id: int, capacity: int) -> None:
        self._with_room[capacity].append(bin_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length`. Return its id and capacity, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._n_leaves
        bin_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return bin_id, capacity

    def _set(self, leaf: int, value: int) -> None:
        node = self._n_leaves + leaf
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based bin id and offset. Lengths must be between 1 and `window`."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, n_bins = CapacitySegmentTree(window), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, capacity = open_bins.take_tightest(length) or (n_bins, window)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, window - capacity
        if capacity > length:
            open_bins.add(bin_id, capacity - length)
    return bin_ids, offsets


def _prepare_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Coalesce small partitions and sort within each so that task retries pack identically."""
    tasks.ship_library(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    n_rows, n_bytes = rows.selectExpr(
        "count(*)", "nvl(sum(octet_length(text)), 0)"
    ).first()
    return (
        rows.coalesce(
            max(1, n_rows // MIN_DOCUMENTS_PER_TASK, n_bytes // MIN_BYTES_PER_TASK)
        )
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .withColumn("task", F.spark_partition_id())
    )


def _pack_batches(
    packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of pieces sorted by sequence and offset. A sequence never spans batches."""
    n_sequences = 0
    for partition_id, pool in _iter_pools(packing, batches):
        bin_ids, offsets = best_fit_decreasing(
            pool["length"].to_numpy(), packing.window
        )
        sequence_ids = partition_id * SEQUENCES_PER_TASK + n_sequences + bin_ids
        packed = pool.append_column("sequence_id", pa.array(sequence_ids))
        packed = packed.append_column("offset", pa.array(offsets))
        order = np.lexsort((offsets, bin_ids))
        split_points = (
            np.flatnonzero(np.diff(bin_ids[order] // SEQUENCES_PER_BATCH)) + 1
        )
        yield from map(packed.take, np.split(order, split_points))
        n_sequences += bin_ids.max() + 1


def _iter_pools(
    packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    buffer, n_tokens = [], 0
    for batch in batches:
        partition_id = batch["task"][0].as_py()
        for rows in tasks.iter_slices(
            batch["text"], min(packing.pool_tokens, tasks.SLICE_BYTES)
        ):
            buffer.append(_tokenize_and_split(batch[rows], packing))
            n_tokens += buffer[-1]["length"].sum().as_py()
            if n_tokens >= packing.pool_tokens:
                pool = pa.concat_batches(buffer)
                buffer = []
                n_tokens = 0
                yield partition_id, pool
    if buffer:
        yield partition_id, pa.concat_batches(buffer)


def _tokenize_and_split(docs: pa.RecordBatch, packing: PackingConfig) -> pa.RecordBatch:
    """Tokenize documents and split each into window-sized pieces and a remainder."""
    ids, doc_tokens = tokenizing.encoder(packing.vocabulary).encode(
        docs["text"], packing.end_id
    )
    piece_idx, doc_idx = tasks.expand_ranges(
        np.zeros_like(doc_tokens), -(-doc_tokens // packing.window)
    )
    starts = piece_idx * packing.window
    lengths = np.minimum(doc_tokens[doc_idx] - starts, packing.window)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": tasks.pack(ids, tasks.lengths_to_offsets(lengths)).cast(pa.binary()),
        }
    )


def _joined(pieces: pa.RecordBatch, window: int, pad_id: int) -> pa.RecordBatch:
    sequence_starts = np.flatnonzero(pieces["offset"].to_numpy() == 0)
    piece_offsets = np.append(sequence_starts, len(pieces))
    ids, token_offsets = tasks.unpack(pieces["ids"], tokenizing.ID)
    n_tokens = np.diff(token_offsets[piece_offsets])
    padded_offsets = tasks.lengths_to_offsets(
        np.where(n_tokens & (n_tokens - 1), window, n_tokens)
    )
    padded = np.full(padded_offsets[-1], pad_id, tokenizing.ID)
    padded[tasks.expand_ranges(padded_offsets[:-1], n_tokens)[0]] = ids
    return pa.record_batch(
        {
            "sequence_id": pieces["sequence_id"].take(sequence_starts),
            "n_tokens": n_tokens,
            "piece_lengths": pa.ListArray.from_arrays(piece_offsets, pieces["length"]),
            "ids": tasks.pack(padded, padded_offsets).cast(pa.binary()),
        }
    )
