from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import documents, generate_text, read_test_data
from thermotill.llm import queries
from thermotill.llm.language_id import (
    UNSEEN_PENALTY,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

LETTERS = {"aa": "abcdefgh", "bb": "efghijké", "cc": "xyzäö"}
TRAINING_ROWS = [
    *(
        (n, generate_text(n, 60, LETTERS[lang]), lang)
        for n, lang in enumerate(["aa", *LETTERS] * 3)
    ),
    (20, "Shared, SHARED; shared-word 42", "aa"),
    (20, "Shared, SHARED; shared-word 42", "aa"),
    (21, "shared", "bb"),
    (22, None, "cc"),
    (23, "1234", "digits"),
    (None, "unlabelled words teach nothing", None),
]
MAX_FEATURES = 3000


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS, ", lang string"), 4, MAX_FEATURES
    )


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language_id(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    orders = (0, 4, 3, 2, 1)
    for _, example, lang in TRAINING_ROWS:
        for word in regex.findall(r"\p{L}+", (example or "").lower()) if lang else []:
            for order in orders:
                counts[order, lang].update(features(word, order))
    freqs = sorted(
        n / counter.total() for counter in counts.values() for n in counter.values()
    )
    cutoff = max(freqs[:-MAX_FEATURES], default=0)
    min_freq = min(freq for freq in freqs if freq > cutoff)
    gains = defaultdict(Counter)
    for (order, lang), counter in counts.items():
        for feature, n in counter.items():
            if n / counter.total() >= min_freq:
                gains[order, feature][lang] = math.log(
                    n / counter.total() / min_freq * UNSEEN_PENALTY
                )

    words = regex.findall(r"\p{L}+", (text or "").lower())
    mean_gains = dict.fromkeys(LETTERS, 0.0)
    for word, word_count in Counter(words).items():
        matches_by_order = (
            [(n, f) for f in features(word, n) if (n, f) in gains] for n in orders
        )
        matches = next(filter(None, matches_by_order), [])
        for key in matches:
            for lang, gain in gains[key].items():
                mean_gains[lang] += word_count * gain / len(matches) / len(words)
    best_lang = max(mean_gains, key=mean_gains.get)
    normalizer = sum(
        math.exp(mean - mean_gains[best_lang]) for mean in mean_gains.values()
    )
    return (best_lang, 1 / normalizer) if words else ("und", 0.0)


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        None,
        "",
        " 12 ?! ",
        "\u0301",
        "shared",
        "SHARED word",
        "Кириллица",
        "xyzzyöä qqq é",
    ]
    texts += [generate_text(100, 40, letters) for letters in LETTERS.values()] * 2
    texts.append(
        generate_text(7, 2000, LETTERS["aa"])
        + " "
        + generate_text(8, 60_000, LETTERS["cc"])
    )
    actual = identify_languages(documents(spark, list(enumerate(texts))), model)
    expected = [(n, *reference_language_id(text)) for n, text in enumerate(texts)]
    assert_rows_equal(actual.select("doc_id", "lang_pred", "score"), expected)
    assert expected[6][1:] == ("aa", pytest.approx(1 / 3)) and expected[-1][1] == "cc"


def test_model_respects_max_features(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    small_model = fit_language_model(
        documents(spark, TRAINING_ROWS, ", lang string"), max_features=150
    )
    assert 0 < sum(len(table.gain) for table in small_model.by_order.values()) <= 150


def test_pickled_model_does_not_embed_feature_tables(spark):
    fitted = fit_language_model(documents(spark, TRAINING_ROWS, ", lang string"))
    assert (
        filter_by_language_score(
            documents(spark, [(1, generate_text(1, 9, LETTERS["cc"]))]), fitted
        ).count()
        == 1
    )
    pickled = pickle.dumps(fitted)
    assert len(pickled) < 1000
    assert (
        sum(len(table.gain) for table in pickle.loads(pickled).by_order.values())
        > MAX_FEATURES
    )


def test_prunes_features_only_above_max_features(spark):
    rows = [(1, "ab " * 5000 + "xy", "aa"), (2, "xyx yxy " * 50, "bb")]
    n_entries = sum(
        len({feature for word in text.split() for feature in features(word, order)})
        for _, text, _ in rows
        for order in range(5)
    )
    docs = documents(spark, rows, ", lang string")
    unpruned, pruned = (
        fit_language_model(docs, 4, limit) for limit in (n_entries, n_entries - 1)
    )
    sizes = [
        sum(len(table.gain) for table in fitted.by_order.values())
        for fitted in (unpruned, pruned)
    ]
    assert sizes == [n_entries, n_entries - len(features("xy", 2))]
    rare_word_prediction = identify_languages(documents(spark, [(1, "xy")]), unpruned)
    assert_rows_equal(rare_word_prediction.select("lang_pred"), [("aa",)])


def test_filter_returns_only_identified_documents_unchanged(spark, model):
    docs = documents(
        spark,
        [(1, generate_text(1, 9, LETTERS["cc"])), (2, None), (3, "42"), (4, "Привет")],
    )
    assert_rows_equal(
        filter_by_language_score(docs, model), rows_of(docs.filter("doc_id = 1"))
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_docs = documents(spark, [], ", lang string")
    predictions = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(empty_docs)
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(empty_docs, model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, medium):
    labels = dict(read_test_data(medium, "documents", "doc_id", "lang"))
    rows = rows_of(queries.document_languages(spark, medium))
    assert {row[:2] for row in rows} == {
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    }
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
