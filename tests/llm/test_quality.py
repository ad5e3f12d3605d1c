from __future__ import annotations

from collections import Counter

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from thermotill.llm import queries, sql
from thermotill.llm.quality import QualityThresholds, evaluate_document_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def run_quality_checks(spark, rows, **thresholds):
    return evaluate_document_quality(
        documents(spark, rows, ", source string"), QualityThresholds(**thresholds)
    )


def reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\nd\n \n \na b c\nd\r\n#<&>|",
        generate_text(1, 49),
        generate_text(2, 50),
    ]
    half_repeated = (
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"
    )
    texts += [
        half_repeated,
        half_repeated.replace(generate_text(4, 50), generate_text(4, 49)),
    ]
    texts += [generate_text(5, 200_000, "ab"), generate_text(6, 300, "a")]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "x", "h"),
        (3, "one", None),
    ]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows]
    assert_rows_equal(
        run_quality_checks(spark, rows).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_removes_frequent_host_lines_and_rejects_mostly_boilerplate_documents(spark):
    rows = [
        (1, "own words of the first\n\nPage 1 of 9", "busy"),
        (2, "PAGE  22 of 9 \r\nhalf is left here", "busy"),
        (None, "page 3 of 9\ntoo little left", "busy"),
        (4, "page 4 of 9\npage 5 of 9\nthe same document", None),
        (5, "page 6 of 9\nrepeated row", None),
        (5, "page 6 of 9\nrepeated row", None),
    ]
    actual = run_quality_checks(spark, rows, min_words=2, min_line_limit=2)
    assert_rows_equal(
        actual.select(
            "doc_id", "kept", "n_removed_lines", "n_removed_words", "clean_text"
        ),
        [
            (1, True, 1, 4, "own words of the first\n"),
            (2, True, 1, 4, "half is left here"),
            (None, False, 1, 4, "too little left"),
            *((doc_id, True, 0, 0, text) for doc_id, text, _ in rows[3:]),
        ],
    )


def test_line_frequency_limit_scales_with_host_size_up_to_max(spark):
    host_counts = {"small": (10, 3), "medium": (30, 3), "large": (100, 6)}
    rows = [
        (n, generate_text(n, 5) + "\nshared" * (n < n_occurrences), host)
        for host, (n_docs, n_occurrences) in host_counts.items()
        for n in range(n_docs)
    ]
    actual = run_quality_checks(
        spark, rows, line_percent=10, min_line_limit=2, max_line_limit=5
    )
    cleaned = actual.filter("n_removed_lines = 1").select("doc_id")
    assert_rows_equal(cleaned, [[n] for n in (*range(3), *range(6))])


def test_empty_input_returns_no_rows(spark):
    assert run_quality_checks(spark, []).isEmpty()


def test_quality_query_matches_sql(spark, medium):
    actual = queries.quality_verdicts(spark, medium)
    assert_matches_sql(actual, sql.QUALITY_VERDICTS, medium)
    assert not actual.filter("n_removed_lines > 0 AND kept").isEmpty()
