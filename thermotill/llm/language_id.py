"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest known character n-grams.
Each text is assigned the language with the highest mean score across all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.llm import tasks
from thermotill.llm.word_features import WHOLE_WORD, Words
from thermotill.storage import scratch

UNDETERMINED = "und"
# Smoothing: a feature unseen in a language gets the lowest retained frequency divided by this.
UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class Frequencies:
    """Sparse feature table for one order. Entries for `keys[i]` span `bounds[i]:bounds[i + 1]`.

    An entry's gain is its log frequency in its language minus that of an unseen feature.
    """

    keys: np.ndarray
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in `self.keys` (sorted as signed integers), or -1 if missing."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        indices = np.searchsorted(self.keys.view(np.int64), keys.view(np.int64))
        return np.where(self.keys.take(indices, mode="clip") == keys, indices, -1)


class StoredFrequencies(Mapping[int, Frequencies]):
    """Frequencies by order, backed by a file that Spark distributes to each executor.

    The file is loaded lazily, so the model uses no driver memory unless it is accessed there. The
    file exists until the application ends; convert to a `dict` for a copy that outlives it.
    """

    def __init__(self, entries: DataFrame, orders: list[int]) -> None:
        """Store (order, key, language, gain) rows, which must fit in a single task's memory."""
        stored = scratch.materialize(
            entries.repartition(1).sortWithinPartitions("order", "key")
        )
        (path,) = stored.inputFiles()
        entries.sparkSession.sparkContext.addFile(path)
        self._file_name = path.rpartition("/")[2]
        self._orders = orders

    def __getitem__(self, order: int) -> Frequencies:
        return self._loaded[order]

    def __iter__(self) -> Iterator[int]:
        return iter(self._orders)

    def __len__(self) -> int:
        return len(self._orders)

    @cached_property
    def _loaded(self) -> dict[int, Frequencies]:
        with pq.ParquetFile(SparkFiles.get(self._file_name)) as file:
            table = file.read(use_threads=False)
        return {order: _build_frequencies(table, order) for order in self._orders}


@dataclass(frozen=True)
class LanguageModel:
    """Languages sorted by descending training data size, and frequency tables in backoff order."""

    languages: tuple[str, ...]
    by_order: Mapping[int, Frequencies]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        sum_per_text = partial(_sum_per_text, words, len(texts))
        n_words = sum_per_text(np.ones(len(words)))
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            nonempty_idx = np.flatnonzero(n_words)
            sums = np.column_stack(
                [sum_per_text(gains) for gains in self._word_gains(words).T]
            )
            means = sums[nonempty_idx] / n_words[nonempty_idx, None]
            best_idx[nonempty_idx] = means.argmax(axis=1)
            scores[nonempty_idx] = 1 / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _word_gains(self, words: Words) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order, freqs in self.by_order.items():
            keys, word_idx = words.features(order, unscored)
            key_idx = freqs.find(keys)
            word_idx = word_idx[key_idx >= 0]
            key_idx = key_idx[key_idx >= 0]
            n_matches = np.bincount(word_idx, minlength=len(unscored))
            entry_idx, feature_idx = tasks.expand_ranges(
                freqs.bounds[key_idx], np.diff(freqs.bounds)[key_idx]
            )
            word_idx = word_idx[feature_idx]
            flat_idx = (
                unscored[word_idx] * len(self.languages) + freqs.language[entry_idx]
            )
            np.add.at(
                gains.reshape(-1), flat_idx, freqs.gain[entry_idx] / n_matches[word_idx]
            )
            unscored = unscored[n_matches == 0]
        return gains


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    max_features: int = 4_000_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all labelled texts.

    `max_features` caps the size of the model sent to the executors. Only if it is exceeded are the
    features with the lowest frequency in their language pruned, with ties dropped together. Pruned
    words are scored by their n-grams.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. With no
    usable training data, the model has no languages. Other columns are ignored.
    """
    tasks.ship_library(docs.sparkSession)
    orders = [WHOLE_WORD, *range(longest_ngram, 0, -1)]
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    counts = scratch.materialize(
        labelled.mapInArrow(
            partial(_count_features, orders), "lang string, order int, key long, n long"
        )
        .groupBy("lang", "order", "key")
        .agg(F.sum("n").alias("n"))
    )
    totals = scratch.materialize(
        counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    )
    word_totals = totals.filter(F.col("order") == WHOLE_WORD).collect()
    languages = tuple(
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    )

    frequency = F.col("frequency")
    entries = counts.join(totals, ["lang", "order"]).withColumn(
        "frequency", F.expr("n / total")
    )
    cutoff = _find_frequency_cutoff(entries, max_features)
    lang_position = F.array_position(
        F.lit(list(languages)).cast("array<string>"), F.col("lang")
    )
    top_entries = entries.filter(frequency >= cutoff).select(
        "order",
        "key",
        (lang_position - 1).cast("int").alias("language"),
        F.log(frequency / cutoff * UNSEEN_PENALTY).alias("gain"),
    )
    return LanguageModel(languages, StoredFrequencies(top_entries, orders))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, replacing any existing columns with those names.

    The score is the predicted language's probability for an average word of the whole text, so
    mixed-language text scores low regardless of length. The result is `und` and 0 if the text is
    null or has no letters, or if the model has no languages. Ties (e.g. for an unknown script) go to
    the language with the most training data. Duplicates are preserved; empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose `identify_languages` score exceeds `min_score`, unchanged."""
    return docs.filter(
        _predict_language(docs.sparkSession, model, text_column)["score"] > min_score
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    tasks.ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    # Each slice needs one score per distinct word and language, so shrink it for more languages.
    slice_bytes = tasks.SLICE_BYTES // (1 + len(model.languages) // 32)

    def predict_batch(texts: pa.Array) -> pa.Array:
        slices = tasks.iter_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [broadcast_model.value.predict(texts[row_slice]) for row_slice in slices]
        )

    return F.arrow_udf(predict_batch, "lang_pred string, score double")(text_column)


def _count_features(
    orders: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in tasks.iter_slices(texts):
                words = Words(texts[row_slice])
                word_counts = np.bincount(words.uses, minlength=words.n_chunks)[
                    words.chunk
                ]
                for order in orders:
                    keys, word_idx = words.features(order, np.arange(len(words)))
                    encoded = pa.array(keys.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_idx]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "order": np.full(len(counts), order, np.int32),
                            "key": encoded.dictionary,
                            "n": counts,
                        }
                    )


def _find_frequency_cutoff(entries: DataFrame, max_features: int) -> float:
    """Return the lowest frequency cutoff that retains at most `max_features` entries.

    Counts summing to t have fewer than sqrt(2t) distinct values, so the histogram stays small.
    """
    histogram = entries.groupBy("frequency").count().toArrow()
    sorted_histogram = histogram.sort_by([("frequency", "descending")])
    within_limit = np.cumsum(sorted_histogram["count"].to_numpy()) <= max_features
    return float(
        sorted_histogram["frequency"].to_numpy()[within_limit].min(initial=np.inf)
    )


def _build_frequencies(table: pa.Table, order: int) -> Frequencies:
    """Build the `Frequencies` for one order from a table sorted by order and key."""
    start, end = np.searchsorted(
        table["order"].to_numpy(), np.int32([order, order + 1])
    )
    entries = table.slice(start, end - start)
    keys, n_entries = np.unique(entries["key"].to_numpy(), return_counts=True)
    language = entries["language"].to_numpy()
    gain = entries["gain"].to_numpy()
    return Frequencies(
        keys.view(np.uint64), tasks.lengths_to_offsets(n_entries), language, gain
    )


def _sum_per_text(words: Words, n_texts: int, per_word: np.ndarray) -> np.ndarray:
    per_chunk = np.bincount(words.chunk, per_word, words.n_chunks)
    return np.bincount(words.text_of_use, per_chunk[words.uses], n_texts)
