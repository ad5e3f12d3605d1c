from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_test_data
from thermotill.llm import queries
from thermotill.llm.packing import (
    SEQUENCES_PER_TASK,
    PackingConfig,
    best_fit_decreasing,
    pack_pieces,
    pack_sequences,
)
from thermotill.llm.tokenizing import ID, load_tokenizer, vocabulary_path


def reference_pieces(rows, window: int):
    tokenizer = load_tokenizer(vocabulary_path(queries.BYTE_VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID
        )
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def assert_contiguous_sequences(
    pieces: list[tuple], window: int
) -> dict[int, list[tuple]]:
    sequences = defaultdict(list)
    for *piece, sequence_id, offset in sorted(pieces, key=lambda piece: piece[-2:]):
        assert (
            offset
            == sum(prev[2] for prev in sequences[sequence_id])
            <= window - piece[2]
        )
        sequences[sequence_id].append(piece)
    return sequences


@settings(deadline=None, database=None)
@given(window=st.integers(1, 33), sizes=st.lists(st.integers(0, 1000), max_size=80))
def test_best_fit_decreasing_matches_linear_scan(window, sizes):
    lengths = np.array([1 + size % window for size in sizes], np.int64)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    bin_ids, _ = best_fit_decreasing(lengths, window)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        " a" * 47,
        *(generate_text(n, n % 40) for n in range(3000)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "other"), (None, "nameless")]
    config = PackingConfig(
        vocabulary_path(queries.BYTE_VOCABULARY), 1, window=48, pool_tokens=9000
    )
    pieces = rows_of(pack_pieces(documents(spark, rows), config))
    assert Counter(piece[:5] for piece in pieces) == Counter(reference_pieces(rows, 48))

    expected = []
    for sequence_id, seq_pieces in assert_contiguous_sequences(pieces, 48).items():
        lengths = [piece[2] for piece in seq_pieces]
        ids = b"".join(piece[4] for piece in seq_pieces)
        padded_length = sum(lengths) if sum(lengths) in (1, 2, 4, 8, 16, 32) else 48
        expected.append(
            (sequence_id, sum(lengths), lengths, ids.ljust(4 * padded_length, b"\0"))
        )
    assert_rows_equal(
        pack_sequences(documents(spark, rows), config, pad_id=0), expected
    )


def test_pads_to_window_unless_length_is_power_of_two(spark):
    config = PackingConfig(vocabulary_path(queries.BYTE_VOCABULARY), 1, window=6)
    actual = pack_sequences(
        documents(spark, [(1, " a" * 3), (2, " a" * 4)]), config, pad_id=7
    )
    assert_rows_equal(
        actual.selectExpr("n_tokens", "length(ids) DIV 4"), [(4, 4), (5, 6)]
    )
    assert pack_pieces(documents(spark, []), config).isEmpty()


def test_keeps_parallelism_for_long_documents_and_coalesces_short_ones(spark):
    config = PackingConfig(vocabulary_path(queries.BYTE_VOCABULARY), 1)
    for n_words, n_tasks in [(300_000, 4), (10, 1)]:
        text_expr = f"repeat(' the', {n_words}) AS text"
        docs = spark.range(4, numPartitions=4).selectExpr("id AS doc_id", text_expr)
        actual = pack_pieces(docs, config).selectExpr(
            f"count(DISTINCT sequence_id DIV {SEQUENCES_PER_TASK})", "sum(length)"
        )
        assert_rows_equal(actual, [(n_tasks, 4 * (n_words + 1))])


def test_packing_query_matches_reference_with_low_padding(spark, medium):
    pieces = rows_of(queries.packed_pieces(spark, medium))
    reference = reference_pieces(
        read_test_data(medium, "documents", "doc_id", "text"), 2048
    )
    expected = [
        (*doc_span, zlib.crc32(ids), doc_tokens)
        for *doc_span, doc_tokens, ids in reference
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert sum(piece[2] for piece in pieces) > 0.99 * 2048 * len(
        assert_contiguous_sequences(pieces, 2048)
    )
