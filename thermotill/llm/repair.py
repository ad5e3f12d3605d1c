"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces a
whole frequency band rather than a single pair, so a shard needs only a few vectorized passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermotill.llm import tasks
from thermotill.llm.tokenizing import ID

# A rule costs as much storage as four symbols, so replacing a less frequent pair saves nothing.
MIN_COUNT = 5
# Each pass lowers the frequency threshold by this factor.
BAND = 8
# Fibonacci hashing multiplier (the golden ratio's fractional part in 64 bits). Spreads keys evenly.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence and the rules that expand it.

    A symbol `s < len(alphabet)` is a terminal for token id `alphabet[s]`. Higher symbols are
    nonterminals, each expanding to the pair of symbols in its rule.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return tasks.lengths_to_offsets(self._lengths[self.sequence])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only symbols that overlap the range."""
        first = np.searchsorted(self._bounds, start, "right") - 1
        end = np.searchsorted(self._bounds, stop, "left")
        symbols = self.sequence[first:end]
        offsets = self._bounds[first:end] - start
        is_partial = stop - start < self._bounds[-1]
        ids = np.empty(stop - start, ID)
        while len(symbols):
            if is_partial:
                overlaps = (offsets < len(ids)) & (offsets + self._lengths[symbols] > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
            is_rule = symbols >= len(self.alphabet)
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            ids[offsets[terminal_idx]] = self.alphabet[symbols[terminal_idx]]
            left, right = self.rules.take(
                symbols[nonterminal_idx] - len(self.alphabet), axis=0
            ).T
            symbols = np.concatenate([left, right])
            offsets = offsets[nonterminal_idx]
            offsets = np.concatenate([offsets, offsets + self._lengths[left]])
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize as little-endian arrays: 32-bit ids and lengths, and minimum-width symbols."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        return {
            "alphabet": self.alphabet.astype(ID).tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype(ID).tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> Grammar:
        alphabet = np.frombuffer(buffers["alphabet"], ID)
        rule_lengths = np.frombuffer(buffers["rule_lengths"], ID)
        symbol_dtype = _symbol_dtype(len(alphabet) + len(rule_lengths))
        rules = np.frombuffer(buffers["rules"], symbol_dtype).reshape(-1, 2)
        return cls(
            alphabet,
            rules,
            rule_lengths,
            np.frombuffer(buffers["sequence"], symbol_dtype),
        )


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by replacing pairs until none occurs at least `MIN_COUNT` times."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[ids]
    lengths = np.ones(len(alphabet), np.int64)
    rules = np.empty((0, 2), np.int64)
    threshold = len(sequence)
    keep_mask = np.ones(len(sequence), bool)
    # Positions of the left and right symbols of each remaining candidate pair.
    left = np.arange(len(sequence) - 1)
    right = np.arange(1, len(sequence))
    while len(left) >= MIN_COUNT:
        n_symbols = len(lengths)
        pair_dtype = np.uint32 if n_symbols <= 2**16 else np.uint64
        pairs = sequence.take(left) * pair_dtype(n_symbols) + sequence.take(right)
        unique_pairs, counts = np.unique(pairs, return_counts=True)
        threshold = max(MIN_COUNT, min(threshold, counts.max()) // BAND)
        frequent_idx = np.flatnonzero(counts >= threshold)
        # Break ties randomly. Otherwise only the first pair of an ascending run would be replaced.
        np.random.default_rng(0).shuffle(frequent_idx)
        ranked_pairs = unique_pairs[
            frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]
        ]
        ranks = _lookup_ranks(pairs, ranked_pairs)
        positions, rule_idx, selected_pairs = _select_disjoint_occurrences(
            ranks, ranked_pairs
        )

        new_rules = np.column_stack(
            np.divmod(selected_pairs.astype(np.int64), n_symbols)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        sequence[left[positions]] = n_symbols + rule_idx
        keep_mask[right[positions]] = False
        with_successor = positions[positions + 1 < len(left)]
        left[with_successor + 1] = left[with_successor]

        # Later merges cannot make an infrequent pair frequent, so it can be pruned. Keep only the
        # first of each run of such pairs, as a separator between the surrounding frequent pairs.
        is_candidate = (ranks < len(ranked_pairs)) | (threshold > MIN_COUNT)
        is_candidate[1:] = is_candidate[1:] | is_candidate[:-1]
        is_candidate[positions] = False
        candidate_idx = np.flatnonzero(is_candidate)
        left = left.take(candidate_idx)
        right = right.take(candidate_idx)
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence[keep_mask])


def _lookup_ranks(pairs: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `ranked_pairs`, or `len(ranked_pairs)` if it is absent.

    A sparse hash table resolves nearly all lookups. Only collisions fall back to an exact search.
    """
    key_bits = 8 * pairs.itemsize
    hash_bits = min(len(ranked_pairs).bit_length() + 4, 24)
    multiplier = pairs.dtype.type(GOLDEN_RATIO >> (64 - key_bits))
    table = np.full(2**hash_bits, len(ranked_pairs), np.int32)
    table[ranked_pairs * multiplier >> (key_bits - hash_bits)] = np.arange(
        len(ranked_pairs)
    )
    ranks = table.take(pairs * multiplier >> (key_bits - hash_bits))
    collisions = np.flatnonzero(
        (ranks < len(ranked_pairs))
        & (np.pad(ranked_pairs, (0, 1)).take(ranks) != pairs)
    )
    exact_ranks = pc.index_in(pa.array(pairs[collisions]), pa.array(ranked_pairs))
    ranks[collisions] = exact_ranks.fill_null(len(ranked_pairs)).to_numpy()
    return ranks


def _select_disjoint_occurrences(
    ranks: np.ndarray, ranked_pairs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions to replace, the selected pair's index for each, and the selected pairs.

    When two occurrences overlap, the more frequent pair takes priority. In a run of one symbol,
    alternate positions are selected. A pair left with a single occurrence gets no rule.
    """
    order = np.full(len(ranks) + 2, 2 * len(ranked_pairs), np.int32)
    order[1:-1] = 2 * ranks
    order[::2] += 1
    has_priority = (
        (ranks < len(ranked_pairs))
        & (order[1:-1] < order[:-2])
        & (order[1:-1] < order[2:])
    )
    positions = np.flatnonzero(has_priority)
    ranks = ranks[positions]
    is_selected = np.bincount(ranks, minlength=len(ranked_pairs)) > 1
    mask = is_selected[ranks]
    return (
        positions[mask],
        (np.cumsum(is_selected) - 1)[ranks[mask]],
        ranked_pairs[is_selected],
    )


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols).newbyteorder("<")
