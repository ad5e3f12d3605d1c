from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import documents, generate_text
from tests.samples import frame
from thermotill.llm import queries
from thermotill.llm.mixing import (
    MixConfig,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
)

SOURCES = ["web"] * 14 + ["books"] * 3 + [None, "code", "spam"]
ROWS = [(n, "x" * (5 + n % 9), SOURCES[n % 20]) for n in range(8000)]


def make_corpus(spark, rows):
    return documents(spark, rows, ", source string")


def test_poisson_quantile_matches_reference(spark):
    def reference_quantile(uniform: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return mean and next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform
        )

    cases = [
        (u, mean)
        for u in (1e-9, 0.3, 0.5, 0.9, 0.999999)
        for mean in (0, 0.01, 1, 7.5, 3000)
    ]
    df = frame(spark, "uniform double, mean double", cases)
    actual = df.select("*", poisson_quantile(F.col("uniform"), F.col("mean")))
    assert_rows_equal(actual, [(*case, reference_quantile(*case)) for case in cases])


def test_mix_matches_target_weights_and_is_shuffled(spark):
    config = MixConfig(
        {"web": 2, "books": 5, "code": 2, None: 1, "absent": 9}, epochs=2
    )
    mixed = mix_sources(make_corpus(spark, ROWS), config)
    rows = rows_of(mixed.select("doc_id", "text", "source", "copy", "shuffle_key"))
    proportions = Counter()
    target_size = 2 * sum(len(text) + 1 for _, text, _ in ROWS)
    for doc_id, text, source, _, _ in rows:
        assert ROWS[doc_id] == (doc_id, text, source)
        proportions[source] += (len(text) + 1) / target_size
    assert proportions == pytest.approx(
        {"web": 0.2, "books": 0.5, "code": 0.2, None: 0.1}, rel=0.08
    )

    copies = Counter(row[0] for row in rows)
    assert {(row[0], row[3]) for row in rows} == {
        (n, k) for n in copies for k in range(copies[n])
    }
    assert all(a[4] < b[4] for a, b in pairwise(rows))
    assert sum(a[0] == b[0] for a, b in pairwise(rows)) < 20


def test_mix_depends_on_seed_not_input_order(spark):
    def run_mix(rows, seed: int):
        return rows_of(
            mix_sources(make_corpus(spark, rows), MixConfig(seed=seed)).select(
                "doc_id", "copy"
            )
        )

    assert run_mix(ROWS[:500], 1) == run_mix(ROWS[499::-1], 1) != run_mix(ROWS[:500], 2)


def test_smoothing_weights_sources_by_power_of_size(spark):
    rows = [(1, "x" * 8, "large"), (2, None, "small")]
    rates = compute_sampling_rates(make_corpus(spark, rows), MixConfig(epochs=3.6))
    assert_rows_equal(rates, [("large", 9, 0.75, 3.0), ("small", 1, 0.25, 9.0)])


def test_mix_preserves_edge_case_rows_and_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, generate_text(1, 50_000), "a"),
        *[(3, "twin", "b")] * 2,
    ]
    docs = make_corpus(spark, rows)
    mixed = mix_sources(docs, MixConfig(smoothing=1, epochs=15))
    assert mixed.columns == [*docs.drop("copy").columns, "copy", "shuffle_key"]
    assert_rows_equal(
        mixed.filter("copy = 0").drop("copy", "shuffle_key"), rows_of(docs.drop("copy"))
    )
    assert (
        mix_sources(docs, MixConfig({"a": 0})).isEmpty()
        and mix_sources(make_corpus(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError):
        MixConfig({"a": -1})


def test_mixing_query_approximately_preserves_corpus_size(spark, medium):
    total_chars = F.sum(F.length("text"))
    input_size = (
        spark.read.parquet(f"{medium}/documents.parquet").agg(total_chars).first()[0]
    )
    assert queries.mixed_documents(spark, medium).agg(total_chars).first()[
        0
    ] == pytest.approx(input_size, 0.2)
