"""Token offset and decoding tests. All texts, including their chat markers, are synthetic."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

from tests.llm.corpus import EDGE_CASE_TEXTS
from thermotill.llm.chat import ChatTemplate
from thermotill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from thermotill.llm.tokenizing import (
    ID,
    Decoder,
    OffsetEncoder,
    load_tokenizer,
    vocabulary_path,
)

MARKERS = list(ChatTemplate().markers)
PARTS = [*MARKERS, *" \n\t.,'\\[<s7é\xa0\u2003語🍦", "the", " The", "'s"]
TEXTS = st.none() | st.text(max_size=20) | st.lists(st.sampled_from(PARTS)).map("".join)


@pytest.fixture(
    scope="module",
    params=[
        (BYTE_VOCABULARY, False),
        (BYTE_VOCABULARY, True),
        (WORD_VOCABULARY, False),
    ],
    ids=["bytes", "trimmed bytes", "words"],
)
def coders(request):
    vocabulary_name, trim_offsets = request.param
    tokenizer = load_tokenizer(vocabulary_path(vocabulary_name))
    tokenizer.add_special_tokens(MARKERS)
    if trim_offsets:
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=True)
    return tokenizer, OffsetEncoder(tokenizer), Decoder(tokenizer)


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(texts=list(EDGE_CASE_TEXTS))
def test_ids_offsets_and_decoded_text_match_tokenizer(coders, texts):
    tokenizer, encoder, decoder = coders
    ids, spans, bounds = encoder.encode(pa.array(texts, pa.string()))
    char_offset = 0
    for text, decoded, (start, end) in zip(
        texts, decoder.decode(ids, bounds), pairwise(bounds), strict=True
    ):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids
        assert (
            list(map(tuple, (spans[start:end] - char_offset).tolist()))
            == expected.offsets
        )
        assert decoded == tokenizer.decode(expected.ids, skip_special_tokens=False)
        char_offset += len(text or "")


def test_multi_word_token_is_not_split():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, " ": 1, "in": 2, "New York": 3}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"New York|[A-Za-z]+|[\s\S]"), "isolated"
    )
    ids, spans, _ = OffsetEncoder(tokenizer).encode(pa.array(["in New York"]))
    assert (ids.tolist(), spans.tolist()) == ([2, 1, 3], [[0, 2], [2, 3], [3, 11]])


def test_decoder_matches_tokenizer_for_every_token_id(coders):
    tokenizer, _, decoder = coders
    ids = np.arange(tokenizer.get_vocab_size(), dtype=ID)
    expected = tokenizer.decode_batch(ids[:, None].tolist(), skip_special_tokens=False)
    assert decoder.decode(ids, np.arange(len(ids) + 1)) == expected
