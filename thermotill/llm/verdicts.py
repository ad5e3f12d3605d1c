"""Apply deduplication results to the source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.storage import scratch


def filter_retained_documents(
    docs: DataFrame, dedup_results: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents retained by deduplication, given a (doc_id, kept) row per document.

    Only ids not kept exactly once are joined, which avoids shuffling the texts as long as there
    are few such ids. Rows that share an id, including null, are all retained if any of them is,
    with exact duplicates removed.
    """
    kept_counts = dedup_results.groupBy("doc_id").agg(
        F.count_if("kept").alias("n_kept")
    )
    dropped_or_duplicate_ids = scratch.materialize(kept_counts.filter("n_kept != 1"))
    join_condition = docs[id_column].eqNullSafe(dropped_or_duplicate_ids["doc_id"])
    docs_kept_once = docs.join(dropped_or_duplicate_ids, join_condition, "left_anti")
    duplicate_ids = dropped_or_duplicate_ids.filter("n_kept > 1")
    if duplicate_ids.isEmpty():
        return docs_kept_once
    return docs_kept_once.union(
        docs.join(duplicate_ids, join_condition, "left_semi").distinct()
    )
