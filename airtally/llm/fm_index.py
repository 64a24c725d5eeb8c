"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from airtally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

# Sentinel for a pattern symbol that does not occur in the indexed sequence.
UNKNOWN_SYMBOL = -1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one level per symbol bit. All nodes of a level share one bit vector, zeros first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        self._leaf_starts = np.zeros(int(symbols.max()) + 1, np.int64)
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, symbols & (1 << bit) != 0, positions)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of its earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions)
            symbols += is_set * (1 << bit)
            positions = self._descend(level, is_set, positions)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, is_set: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(is_set, level.n_zeros + ones_before, positions - ones_before)


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of non-negative symbols, plus every ``sample_every``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8) -> None:
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = _prefix_doubling_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._tree = WaveletTree(bwt)
        self._first_row = lengths_to_offsets(np.bincount(bwt))
        is_sampled = suffix_array % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length : end]`` and return its BWT row range."""
        in_alphabet = np.append(np.diff(self._first_row) > 0, False)
        in_alphabet[UNKNOWN_SYMBOL + 1] = False
        symbols = np.minimum(symbols + 1, len(in_alphabet) - 1)
        unknown_before = lengths_to_offsets(~in_alphabet[symbols])
        active = np.flatnonzero(unknown_before[ends] == unknown_before[ends - lengths])

        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1, active] = self._first_row[-1]
        n_matched = 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            ranges[:, active] = self._first_row[symbol] + self._tree.rank(
                symbol, ranges[:, active]
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > n_matched)
            ]
        return ranges[0], ranges[1]

    def locate(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and the suffix start position for every row in the ranges ``[low, high)``."""
        rows = concat_ranges(low, high - low)
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            active = active[~is_sampled]
            steps = steps + 1
        return parent_indices(high - low), positions


def _prefix_doubling_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique zero sentinel.

    Each round sorts only the suffixes that are still tied. With words as symbols, most ties resolve in a few rounds.
    """
    size = len(text)
    rank = lengths_to_offsets(np.bincount(text))[text]
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_len, mode="clip")
        sort_order = keys.argsort()
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffix_array
