"""Encode and decode full texts with a vocabulary file from the `tokenizers` library.

Most of a corpus consists of repeated words. Texts are therefore split at boundaries that no token
can span, each distinct fragment is encoded once, and the token ids are reassembled. Texts are
encoded without splitting when character offsets are also required.
"""

from __future__ import annotations

import os
import string
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders

from thermotill.llm import tasks

ID = np.dtype("<u4")

REMEMBERED_BYTES = 24 * 1024 * 1024
FRAGMENTS_PER_CALL = 2048

# The tokenizer's per-text overhead exceeds the cost of a word, so fragments are concatenated.
FRAGMENTS_PER_TEXT = 64
SEPARATOR = " ~"

# Covers every kind of split point, to check that the tokenizer also splits at each of them.
PROBE = "It's 12 o'clock,  in the\n\n end of  it \t é. " + " ".join(
    f"the{mark}s a{mark}{mark} I{mark}\n" for mark in string.punctuation
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary path under `folder` or $TOKENIZER_DIR. It must exist on all executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with no truncation or padding, limited by default to its task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _FragmentEncoder(ABC):
    """Base encoder that splits texts into fragments and caches their tokens.

    Splitting is disabled for vocabularies whose tokens span words, which is slower but still exact.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known = self._known_ids = pa.array([], pa.large_binary())
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._is_mark = _build_byte_mask(
            "".join(set(string.punctuation) - reserved_chars).encode()
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        # In UTF-8, all non-ASCII whitespace starts with one of the last four bytes listed here.
        self._may_be_space = _build_byte_mask(
            bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
        )
        self._cuts_texts = " " not in reserved_chars and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        data, offsets = tasks.unpack(pa.array([PROBE]), np.uint8)
        fragments = tasks.pack(data, self._cuts(data, offsets)).to_pylist()
        fragment_words = [
            word for text in fragments for word in self._words_of(text.decode())
        ]
        self._cuts_texts &= fragment_words == self._words_of(PROBE)

    @abstractmethod
    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Return the tokens of each fragment, packed as bytes."""

    def _encoded(self, data: np.ndarray, split_points: np.ndarray) -> pa.Array:
        """Encode the fragments between consecutive split points."""
        fragments = tasks.pack(data, split_points).dictionary_encode()
        return self._ids_of(fragments.dictionary).take(fragments.indices)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split points: text boundaries, a space before a word, punctuation after a letter."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._cuts_texts:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_split[spaces[~self._may_be_space[data[spaces + 1]]]] = True
            before_punctuation = np.flatnonzero(self._is_mark[data[1:]])
            is_split[
                before_punctuation[self._is_letter[data[before_punctuation]]] + 1
            ] = True
        return np.flatnonzero(is_split)

    def _words_of(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the segments that are encoded independently."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Encode distinct fragments. The cache retains the earliest, usually the most frequent."""
        positions = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        is_new = np.ones(len(fragments), bool)
        is_new[positions[cache_hits]] = False
        new_fragments = fragments.filter(is_new)
        new_ids = [
            self._tokenize(new_fragments.slice(start, FRAGMENTS_PER_CALL))
            for start in range(0, len(new_fragments), FRAGMENTS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), *new_ids])
        order = np.argsort(
            np.concatenate([positions[cache_hits], np.flatnonzero(is_new)])
        )

        cache_bytes = self._known.nbytes + self._known_ids.nbytes
        n_retained = (
            len(self._known) * REMEMBERED_BYTES // max(cache_bytes, REMEMBERED_BYTES)
        )
        self._known = pa.concat_arrays([self._known[:n_retained], new_fragments])
        self._known_ids = pa.concat_arrays([self._known_ids[:n_retained], *new_ids])
        return ids.take(order)


class Encoder(_FragmentEncoder):
    """Batch encoder whose token ids match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._separator = self._each([SEPARATOR])[0] if self._cuts_texts else ()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, with `end_id` after each text, and per-text counts. Null acts as ''."""
        data, offsets = tasks.unpack(texts.fill_null(""), np.uint8)
        split_points = self._cuts(data, offsets)
        ids, fragment_offsets = tasks.unpack(self._encoded(data, split_points), ID)
        text_offsets = fragment_offsets[np.searchsorted(split_points, offsets)]
        return np.insert(ids, text_offsets[1:], end_id), np.diff(text_offsets) + 1

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        can_join = self._may_be_joined(fragments)
        parts = self._joined(texts[can_join].tolist()), self._each(
            texts[~can_join].tolist()
        )
        order = np.argsort(
            np.concatenate([np.flatnonzero(can_join), np.flatnonzero(~can_join)])
        )
        return pa.concat_arrays([tasks.pack(*part) for part in parts]).take(order)

    def _may_be_joined(self, fragments: pa.Array) -> np.ndarray:
        """Flag fragments that start at a split point in any context and contain no separator."""
        data, offsets = tasks.unpack(fragments, np.uint8)
        first, second = (np.pad(data, (0, 2))[offsets[:-1] + i] for i in (0, 1))
        starts_word = (
            (np.diff(offsets) > 1) & (first == ord(" ")) & ~self._may_be_space[second]
        )
        has_separator = np.asarray(pc.match_substring(fragments, SEPARATOR.strip()))
        return starts_word & ~has_separator & (len(self._separator) == 1)

    def _joined(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_each`, but concatenate the fragments with a separator after each one."""
        batches = batched(fragments, FRAGMENTS_PER_TEXT)
        ids, _ = self._each([SEPARATOR.join([*batch, ""]) for batch in batches])
        ends = np.flatnonzero(np.isin(ids, self._separator))
        # Other text can map to the separator's id too, for example if it is the unknown token.
        if len(ends) != len(fragments):
            return self._each(fragments)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately, returning flattened token ids and per-text offsets."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class OffsetEncoder:
    """Encoder whose ids and offsets match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, each token's span, and per-text offsets into the ids.

        Spans are code point positions in the concatenated texts. Nulls are treated as empty.
        """
        strings = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        id_offsets = tasks.lengths_to_offsets(list(map(len, encodings)))
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID
        )
        char_offsets = chain.from_iterable(encoding.offsets for encoding in encodings)
        spans = np.fromiter(chain.from_iterable(char_offsets), np.int64).reshape(-1, 2)
        text_starts = tasks.lengths_to_offsets(list(map(len, strings)))[:-1]
        return (
            ids,
            spans + np.repeat(text_starts, np.diff(id_offsets))[:, None],
            id_offsets,
        )


class Decoder:
    """Batch decoder whose output matches `Tokenizer.decode(ids, skip_special_tokens=False)`.

    In a byte-level vocabulary each id maps to fixed bytes, so decoding is a vectorized lookup.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
        self._bytes = _token_bytes(tokenizer) if is_byte_level else None

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the token ids between each pair of consecutive offsets into a text."""
        if self._bytes is None:
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        data, token_offsets = tasks.unpack(self._bytes.take(ids), np.uint8)
        texts = tasks.pack(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the encoder for a vocabulary file, cached per worker and reused across tasks."""
    return Encoder(load_tokenizer(path))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return each id's bytes. Visible Latin-1 bytes map to themselves, others to U+0100 onward."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    char_to_byte = dict(
        enumerate(sorted(set(range(0x100)).difference(printable)), 0x100)
    )
    tokens = {
        token_id: token.translate(char_to_byte).encode("latin-1", "replace")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens |= {
        token_id: token.content.encode() for token_id, token in added_tokens.items()
    }
    return pa.array(
        [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
    )
