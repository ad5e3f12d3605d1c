from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_test_data
from thermotill.llm import queries, repair, token_shards, tokenizing
from thermotill.llm.tokenizing import ID, Encoder, load_tokenizer, vocabulary_path

CHARACTERS = " \n\t'.,<|-9é̸́ \u0085　\x1fΣİ🍦"
FRAGMENTS = [*CHARACTERS, "s", "The", "ll", "<|endoftext|>"]


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def tokenizer_and_encoder(request):
    tokenizer = load_tokenizer(vocabulary_path(request.param))
    return tokenizer, Encoder(tokenizer)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_split_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:], 2)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_text_is_not_split_when_tokens_span_word_boundaries():
    vocabulary = {"e": 0, " ": 1, "?": 2, "e ": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("e", " ")], unk_token="?"))
    assert Encoder(tokenizer).encode(pa.array(["e e"]), 9)[0].tolist() == [3, 0, 9]


def test_uncached_words_are_batched_into_few_tokenizer_inputs(tokenizer_and_encoder):
    tokenizer, _ = tokenizer_and_encoder
    words = " ".join(map("".join, product("aeékNrst", repeat=4)))
    text = f"{words} ~ a~b ~~ ～ it's 12\n  x \u3000y <|endoftext|> end  "
    spy = Mock(wraps=tokenizer, normalizer=tokenizer.normalizer)
    assert Encoder(spy).encode(pa.array([text]), 2)[0].tolist() == reference_token_ids(
        tokenizer, text
    )
    assert sum(len(call.args[0]) for call in spy.encode_batch_fast.mock_calls) < 100


def test_preserves_words_that_share_the_separator_id():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "cone": 1, "cup": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    ids, _ = Encoder(tokenizer).encode(pa.array(["cup cone tub ~ cup tub"]), 2)
    assert ids.tolist() == [3, 1, 0, 0, 3, 0, 2]


def test_small_shards_share_one_encoder_call(tokenizer_and_encoder, monkeypatch):
    tokenizer, encoder = tokenizer_and_encoder
    spy = Mock(wraps=encoder)
    monkeypatch.setattr(tokenizing, "encoder", lambda path: spy)
    texts = [generate_text(n, 30) for n in range(20)]
    batch = pa.record_batch({"doc_id": range(20), "text": texts, "part": [0] * 20})
    shards = list(
        token_shards._iter_rows(token_shards._compress_shards("", 2, 500, [batch]))
    )
    assert len(shards) > 3 and spy.encode.call_count == 1
    for shard in shards:
        ids = repair.Grammar.from_bytes(shard).decode(0, shard["n_ids"])
        assert ids.tolist() == sum(
            (reference_token_ids(tokenizer, texts[n]) for n in shard["doc_ids"]), []
        )


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
@pytest.mark.parametrize("n_ranked", [0, 1, 2000])
def test_rank_lookup_handles_hash_collisions(dtype, n_ranked):
    pairs = np.unique(
        np.random.default_rng(0).integers(np.iinfo(dtype).max, None, 9000, dtype)
    )
    expected = np.minimum(np.arange(len(pairs)), n_ranked)
    assert repair._lookup_ranks(pairs, pairs[:n_ranked]).tolist() == expected.tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(
    phrases=st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 40))
    ),
    cut=st.tuples(st.floats(0, 1), st.floats(0, 1)),
)
def test_grammar_decodes_any_range_to_original_ids(phrases, cut):
    ids = np.array(
        [70_000, *(n for phrase, repeats in phrases for n in phrase * repeats)], ID
    )
    grammar = repair.Grammar.from_bytes(repair.compress(ids).to_bytes())
    start, stop = sorted(int(fraction * len(ids)) for fraction in cut)
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_compression_nests_rules_and_widens_symbol_dtype():
    nested_grammar = repair.compress(np.tile(np.arange(50, dtype=ID), 1000))
    assert len(nested_grammar.sequence) < 100 and nested_grammar.rule_lengths.max() > 50
    ids = np.tile(np.arange(66_000, dtype=ID), 6)
    wide_grammar = repair.Grammar.from_bytes(repair.compress(ids).to_bytes())
    assert (
        len(wide_grammar.sequence) < len(ids) / 10
        and (wide_grammar.decode(0, len(ids)) == ids).all()
    )


def test_sparsely_repeated_passage_compresses_to_single_symbol():
    rng = np.random.default_rng(0)
    passage = np.arange(5000, 5500)
    parts = [
        part for _ in range(6) for part in (rng.integers(5000, size=20_000), passage)
    ]
    ids = np.concatenate(parts).astype(ID)
    grammar = repair.compress(ids)
    assert grammar.rule_lengths.max() == len(passage)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < repair.MIN_COUNT
    assert (grammar.decode(0, len(ids)) == ids).all()


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    vocabulary = vocabulary_path(queries.WORD_VOCABULARY)
    store_path = str(tmp_path / "store")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, 30) for n in range(40)),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (90, "a"),
        (90, "a"),
        (90, "b"),
        (None, "last"),
    ]
    token_shards.write_token_shards(
        documents(spark, rows[::-1]), store_path, vocabulary, 2, 500
    )

    tokenizer = load_tokenizer(vocabulary)
    ids = [np.array(reference_token_ids(tokenizer, text), ID) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert_rows_equal(token_shards.read_documents(spark, store_path), expected)

    stream = np.concatenate(ids)
    for start, stop in ((1000, 1003), (len(stream) - 2000, len(stream) + 5), (7, 7)):
        chunks = sorted(
            rows_of(token_shards.read_range(spark, store_path, start, stop))
        )
        assert b"".join(chunk for _, chunk in chunks) == stream[start:stop].tobytes()
    with pytest.raises(Exception, match="already exists"):
        token_shards.write_token_shards(documents(spark, []), store_path, vocabulary, 2)


def test_empty_table_writes_empty_store(spark, tmp_path):
    vocabulary = vocabulary_path(queries.WORD_VOCABULARY)
    token_shards.write_token_shards(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert token_shards.read_documents(spark, str(tmp_path)).isEmpty()


def test_sample_documents_round_trip(spark, small):
    tokenizer = load_tokenizer(vocabulary_path(queries.WORD_VOCABULARY))
    expected, offset = [], 0
    for doc_id, text in sorted(read_test_data(small, "documents", "doc_id", "text")):
        ids = np.array(reference_token_ids(tokenizer, text), ID)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, small), expected)
