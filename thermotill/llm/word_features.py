"""Extract words and character n-grams from a batch of texts as 64-bit hashes."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermotill.llm import tasks

WHOLE_WORD = 0
SPACE = ord(" ")
# The multipliers of the SplitMix64 finalizer.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words:
    """Words in a batch of texts: runs of letters and combining marks, lowercased and in NFC.

    Texts are split on whitespace into chunks, and only distinct chunks are scanned for words.
    `uses` and `text_of_use` hold the chunk index and text index of each chunk occurrence, and
    `chunk` holds the chunk index of each word.
    """

    def __init__(self, texts: pa.Array) -> None:
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        chunks = split_texts.flatten().dictionary_encode()
        self.uses = chunks.indices.to_numpy()
        self.text_of_use = pc.list_parent_indices(split_texts).to_numpy()
        self.n_chunks = len(chunks.dictionary)

        joined = " ".join(["", *chunks.dictionary.to_numpy(zero_copy_only=False), ""])
        joined = unicodedata.normalize("NFC", joined.lower())
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        in_word = _is_word_char(code_points)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._points = np.where(in_word, code_points, SPACE).astype(np.uint64)
        self.chunk = np.cumsum(code_points == SPACE)[self._starts] - 1

    def __len__(self) -> int:
        return len(self._starts)

    def features(
        self, order: int, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word or n-gram hashes, and the position in `word_indices` of each hash's word.

        N-grams of two or more characters include the space on either side of the word.
        """
        starts = self._starts[word_indices]
        lengths = self._lengths[word_indices]
        if order == WHOLE_WORD:
            positions, parent_indices = tasks.expand_ranges(starts, lengths)
            char_offsets = (positions - starts[parent_indices]).astype(np.uint64)
            char_hashes = _mix_hash(
                self._points[positions] << np.uint64(32) | char_offsets
            )
            return np.add.reduceat(
                char_hashes, tasks.lengths_to_offsets(lengths)[:-1]
            ), np.arange(len(word_indices))
        padding = int(order > 1)
        ngram_counts = np.maximum(lengths + 2 * padding - order + 1, 0)
        positions, parent_indices = tasks.expand_ranges(starts - padding, ngram_counts)
        hashes = self._points[positions]
        for offset in range(1, order):
            hashes = hashes * HASH_MULTIPLIERS[0] + self._points[positions + offset]
        return hashes, parent_indices


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    """Return whether each code point is a letter or a combining mark attached to one."""
    counts = np.bincount(code_points)
    present = np.flatnonzero(counts)
    category_lookup = np.zeros(len(counts), np.uint8)
    category_lookup[present] = [
        ord(unicodedata.category(chr(point))[0]) for point in present
    ]
    categories = category_lookup[code_points]
    if ord("M") in category_lookup:
        categories = categories[
            np.maximum.accumulate(
                np.where(categories == ord("M"), 0, np.arange(len(categories)))
            )
        ]
    return categories == ord("L")


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * HASH_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * HASH_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)
