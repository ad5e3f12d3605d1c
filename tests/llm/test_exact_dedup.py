from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import ASCII_LOWER, EDGE_CASE_TEXTS, documents, generate_text
from thermotill.llm import queries, sql
from thermotill.llm.exact_dedup import DedupStrategy, find_exact_duplicates
from thermotill.llm.verdicts import filter_retained_documents

LONG_TEXT = generate_text(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "one ",
    "two  words",
    "É x",
    "é X",
    "É X",
    *["hot"] * 50,
]
TEXTS += [LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT + "."]
ROWS = [*enumerate(TEXTS), (3, "one"), (99, "z"), (99, "z"), (None, "z"), (None, "y")]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").translate(ASCII_LOWER)].append(doc_id)
    for ids in ids_by_text.values():
        retained_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, retained_id, len(ids), doc_id == retained_id) for doc_id in ids
        )


@pytest.mark.parametrize("n_salts", [1, 7])
def test_exact_duplicates_match_reference(spark, n_salts):
    actual = find_exact_duplicates(documents(spark, ROWS), n_salts=n_salts)
    assert_rows_equal(actual.drop("digest"), reference_exact_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    colliding = DedupStrategy(digest=lambda content: F.substring(content, 1, 1))
    assert_rows_equal(
        find_exact_duplicates(documents(spark, ROWS), colliding).drop("digest"),
        reference_exact_dedup(ROWS),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (3, "b"), (3, "b"), (None, "c"), (4, None)]
    )
    deduped = filter_retained_documents(docs, find_exact_duplicates(docs))
    assert deduped.dtypes == docs.dtypes
    assert_rows_equal(
        deduped.select("doc_id", "text"), [(2, "A"), (3, "b"), (None, "c"), (4, None)]
    )


def test_exact_dedup_query_matches_sql(spark, medium):
    assert_matches_sql(queries.exact_copies(spark, medium), sql.EXACT_COPIES, medium)
