from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.compare import rows_of
from tests.llm.corpus import documents, generate_text
from thermotill.storage import scratch

EXTRA_COLUMNS_DDL = ", lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    texts = [generate_text(n, 200, "abcdef" if n % 2 else "uvwxyz") for n in range(60)]
    texts[1] = generate_text(1, 40_000, "abcdef")
    rows = [
        (n, text, "ab"[n % 2], "big" if n % 6 else None) for n, text in enumerate(texts)
    ]
    rows += [
        (70, None, None, None),
        (71, "12 + 3", "a", "big"),
        (72, "Привет", None, "big"),
    ]
    rows += [
        (80, texts[0].upper(), None, "big"),
        (81, texts[1] + " fed", "b", "big"),
        rows[5],
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    id_counts = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.materialize(stage(spark, docs, "unused"))
        doc_rows = docs.filter("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            doc_id for (doc_id,) in rows_of(doc_rows.select("doc_id"))
        )

    assert id_counts["language_id"] == Counter([*range(60), 80, 81, 5])
    assert id_counts["exact_dedup"] == Counter([*range(1, 60), 80, 81])
    assert id_counts["simhash_dedup"] == Counter([*range(1, 60), 80])
    assert set(id_counts["source_mixing"]) < set(id_counts["simhash_dedup"])
    assert (
        id_counts["packing"] == id_counts["source_mixing"]
        and max(id_counts["packing"].values()) > 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
