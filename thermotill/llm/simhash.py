"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are scanned once to compute fingerprints. Documents that share a fingerprint are then
represented by their minimum id, so a large duplicate group is a single leaf in the trie used to
find matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.llm import hamming_trie, tasks
from thermotill.llm.text import ascii_lower, let, null_to_empty, words
from thermotill.operators.components import connected_components
from thermotill.storage import scratch

HASHES_PER_STEP = 2**15


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint`, the bitwise majority of its shingle hashes.

    ASCII letters are lowercased. The words of each shingle are joined with spaces and hashed with
    XXH64 (seed 42). Repeated shingles count each time. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    tasks.ship_library(docs.sparkSession)

    def hash_shingles(all_words: Column) -> Column:
        n_shingles = F.greatest(F.size(all_words) - shingle_words + 1, F.lit(1))
        return F.transform(
            F.slice(all_words, 1, n_shingles),
            lambda _, idx: F.xxhash64(
                F.concat_ws(" ", F.slice(all_words, idx + 1, shingle_words))
            ),
        )

    hashed = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        let(words(ascii_lower(null_to_empty(text_column))), hash_shingles).alias(
            "hashes"
        ),
    )
    return hashed.mapInArrow(_majority_bits, "doc_id long, fingerprint long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the minimum
    document id in the connected component, so matches are transitive.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Very long
    texts are never truncated, and tied bits resolve to 0. Duplicate rows are preserved. Rows with a
    null id are still assigned to a component, and a component with only such rows has a null id.
    Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = scratch.materialize(
        compute_fingerprints(docs, shingle_words, id_column, text_column)
    )
    nodes = scratch.materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    edges = hamming_trie.find_pairs_within_distance(nodes, max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Materialize both sides so Spark can split joins skewed by a large component or duplicate group.
    min_ids = scratch.materialize(
        components.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labels = components.join(min_ids, "root").select("fingerprint", "component_id")
    labelled = fingerprints.join(scratch.materialize(labels), "fingerprint")
    return labelled.select("doc_id", "fingerprint", "component_id")


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_bytes = batch["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        n_hashes = batch["hashes"].value_lengths().to_numpy()
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for row, (first, end) in enumerate(
            pairwise(tasks.lengths_to_offsets(n_hashes).tolist())
        ):
            for start in range(first, end, HASHES_PER_STEP):
                bits = np.unpackbits(
                    hash_bytes[start : min(start + HASHES_PER_STEP, end)]
                )
                bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprints = np.packbits(2 * bit_counts > n_hashes[:, None]).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})
