"""Quality filtering based on text metrics and per-host boilerplate detection.

Lines are normalized and hashed, and the document frequency of each hash is computed per host. Lines
above the host's threshold are removed, and documents that lose too many words are rejected. Uses
only built-in functions. Only hashes and counts are shuffled, unless `clean_text` is selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.llm.text import WORD_REGEX, let, null_to_empty, words
from thermotill.storage import scratch

SYMBOL_REGEX = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for base quality checks, boilerplate detection and the share of words removed.

    A line is boilerplate if it appears in more than `line_percent` percent of its host's documents.
    That document count is clamped between `min_line_limit` and `max_line_limit`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_percent: int = 2
    min_line_limit: int = 5
    max_line_limit: int = 100
    max_removed_percent: int = 50


def evaluate_document_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return quality metrics, filter flags and boilerplate-free text for each input row.

    * `n_words`, `word_chars` and `n_symbols` count words, their characters, and markup symbols.
    * `n_dup_lines` counts non-blank lines that duplicate an earlier line of the text.
    * `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    * `base_failed` is true if the text has too few words or too many repeated words.
    * `n_removed_lines` and `n_removed_words` count the boilerplate removed to produce `clean_text`.
    * `kept` is true if the base checks passed and not too many words were removed.

    Line matching ignores case, spacing and numeric values; blank lines are retained. Null text is
    treated as empty and therefore fails. Texts are never truncated. A value exactly at a threshold
    passes. A null host is treated as a separate host. Rows with the same host, id (including null)
    and text count as one document, but each produces an output row. Empty input returns no rows.
    Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(host_column).alias("host"),
        null_to_empty(text_column).alias("text"),
    ).withColumn("doc", F.struct("doc_id", F.xxhash64("host", "text").alias("content")))
    lines = scratch.materialize(
        rows.select("doc", "host", F.inline(_hash_lines(F.col("text"))))
    )
    removals = (
        lines.join(
            _find_boilerplate_lines(lines, thresholds), ["host", "line"], "left_semi"
        )
        .dropDuplicates(["doc", "position"])
        .groupBy("doc")
        .agg(
            F.collect_list("position").alias("removed"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )

    metrics = rows.select("*", F.inline(_compute_metrics(F.col("text"))))
    joined = metrics.join(removals, "doc", "left").fillna({"n_removed_words": 0})
    removed_positions = F.coalesce("removed", F.array().cast("array<int>"))
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    over_removal_limit = (
        100 * F.col("n_removed_words") > thresholds.max_removed_percent * n_words
    )
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~over_removal_limit).alias("kept"),
        F.size(removed_positions).cast("long").alias("n_removed_lines"),
        "n_removed_words",
        _remove_lines(F.col("text"), removed_positions).alias("clean_text"),
    )


def _hash_lines(text: Column) -> Column:
    """Return the position, hash and word count of each non-blank line after normalization."""

    def hash_line(line: Column, position: Column) -> Column:
        return let(
            F.array_remove(F.split(line, " "), ""),
            lambda line_words: F.struct(
                position.alias("position"),
                F.xxhash64(F.concat_ws(" ", line_words)).alias("line"),
                F.size(line_words).alias("n_words"),
            ),
        )

    normalized = F.regexp_replace(F.lower(text), r"[\x09\x0B-\x0D]", " ")
    all_lines = F.transform(
        F.split(F.regexp_replace(normalized, "[0-9]+", "0"), "\n"), hash_line
    )
    return F.filter(all_lines, lambda line: line["n_words"] > 0)


def _find_boilerplate_lines(
    lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the lines whose document frequency exceeds their host's limit.

    The limit is based on the host's number of non-blank documents. Both DataFrames are materialized
    so that Spark has size statistics and can split join partitions skewed by a hot host or line.
    """
    n_documents = F.count_distinct("doc")
    uncapped_limit = F.greatest(
        n_documents * thresholds.line_percent / 100, F.lit(thresholds.min_line_limit)
    )
    limit = F.least(uncapped_limit, F.lit(thresholds.max_line_limit))
    host_limits = scratch.materialize(lines.groupBy("host").agg(limit.alias("limit")))
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(n_documents.alias("n_documents"))
        .filter(
            F.col("n_documents")
            > min(thresholds.min_line_limit, thresholds.max_line_limit)
        )
        .join(host_limits, "host")
        .filter(F.col("n_documents") > F.col("limit"))
    )
    return scratch.materialize(frequent_lines.select("host", "line"))


def _compute_metrics(text: Column) -> Column:
    """Return the text metrics as an array containing a single struct.

    Expanding it with `inline` extracts the words only once, regardless of downstream filters.
    """

    def build_metrics(all_words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_REGEX)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return F.transform(F.array(words(text)), build_metrics)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting the n-grams makes duplicates adjacent, which takes O(n log n) time and avoids a shuffle.
    """

    def build_ngram(_: Column, start: Column) -> Column:
        content = F.concat_ws(" ", F.slice(all_words, start + 1, WINDOW_WORDS))
        return F.struct(content.alias("content"), start.alias("at"))

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, idx + step)["content"] for step in (-1, 1)
            )
            return (ngram["content"] == prev_text) | (ngram["content"] == next_text)

        covered_positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: F.sequence(ngram["at"], ngram["at"] + WINDOW_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    n_ngrams = F.greatest(F.size(all_words) - WINDOW_WORDS + 1, F.lit(0))
    return let(
        F.sort_array(F.transform(F.slice(all_words, 1, n_ngrams), build_ngram)),
        count_covered,
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(F.sort_array(remaining), lambda idx: lines[idx]), "\n"
        )

    return F.when(F.size(positions) == 0, text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
