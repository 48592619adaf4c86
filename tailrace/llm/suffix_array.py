"""A suffix array over one shard of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The match length and matching suffix array range for each pattern."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over non-negative ``symbols``, which must end in a unique sentinel.

    ``starts[r]`` is the start position of the suffix with rank ``r``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.starts, self._ranks = _sort_suffixes(symbols)
        self._first_symbols = symbols[self.starts]

    def search(self, query: np.ndarray) -> QuerySearch:
        """Prepare to match the suffixes of ``query``, which must end in a negative symbol."""
        return QuerySearch(self, query)

    def ranges_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the half-open rank range of the suffixes that start with each symbol."""
        return np.searchsorted(self._first_symbols, [symbols, symbols + 1])

    def narrow(
        self,
        ranges: np.ndarray,
        prefix_length: np.ndarray | int,
        next_ranges: np.ndarray,
    ) -> np.ndarray:
        """Narrow ``ranges`` to the suffixes whose remainder has a rank in ``next_ranges``.

        Suffixes in a range must share their first ``prefix_length`` symbols. The remainders after
        that prefix are then in rank order, so two binary searches suffice regardless of how many
        symbols ``next_ranges`` represents.
        """
        low = np.tile(ranges[0], 2)
        high = np.tile(ranges[1], 2)
        offsets = np.broadcast_to(prefix_length, ranges.shape).ravel()
        target_ranks = next_ranges.ravel()
        pending = np.arange(len(low))
        while len(pending := pending[low[pending] < high[pending]]):
            middle = (low[pending] + high[pending]) // 2
            below_target = (
                self._ranks[self.starts[middle] + offsets[pending]]
                < target_ranks[pending]
            )
            low[pending[below_target]] = middle[below_target] + 1
            high[pending[~below_target]] = middle[~below_target]
        return low.reshape(2, -1)


class QuerySearch:
    """Builds matches from precomputed rank ranges of query substrings of length 1, 2, 4, etc."""

    def __init__(self, suffix_array: SuffixArray, query: np.ndarray) -> None:
        self._array = suffix_array
        self._levels = []
        ranges = suffix_array.ranges_of(query)
        while (found := ranges[0] < ranges[1]).any():
            width = 1 << len(self._levels)
            self._levels.append(ranges)
            candidates = np.flatnonzero(found[:-width] & found[width:])
            doubled_ranges = np.zeros_like(ranges)
            doubled_ranges[:, candidates] = suffix_array.narrow(
                ranges[:, candidates], width, ranges[:, candidates + width]
            )
            ranges = doubled_ranges

    def longest(self, positions: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Find the longest match starting at each query position, up to its maximum length."""
        lengths = np.zeros(len(positions), np.int64)
        ranges = np.stack([lengths, lengths + len(self._array.starts)])
        for level, level_ranges in reversed(list(enumerate(self._levels))):
            next_ranges = level_ranges[:, positions + lengths]
            candidates = np.flatnonzero(
                (next_ranges[0] < next_ranges[1])
                & (lengths + (1 << level) <= max_lengths)
            )
            narrowed = next_ranges[:, candidates]
            has_prefix = lengths[candidates] > 0
            to_extend = candidates[has_prefix]
            narrowed[:, has_prefix] = self._array.narrow(
                ranges[:, to_extend], lengths[to_extend], next_ranges[:, to_extend]
            )
            found = narrowed[0] < narrowed[1]
            ranges[:, candidates[found]] = narrowed[:, found]
            lengths[candidates[found]] += 1 << level
        return Matches(lengths, *ranges)


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by prefix doubling; each round sorts only the suffixes that are still tied."""
    n = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, n)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: n - offset] |= symbols[offset:]

    starts = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes = keys[order], starts[tied][order]
        starts[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * n + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return starts, ranks
