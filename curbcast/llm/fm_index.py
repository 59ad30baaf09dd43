"""A compressed FM-index over one shard's word sequences, with batched queries.

The Burrows-Wheeler transform is stored in a wavelet tree; the text and suffix array are discarded.
Matching statistics are computed by backward search, falling back to the parent LCP interval on a
mismatch (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from curbcast.llm.arrays import lengths_to_offsets

_SEPARATOR = 0


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with a rank sample every 64 bits.

    Each level concatenates its nodes, zeros first. Levels start at the least significant bit, so
    the symbols are stably sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            is_set = (symbols >> level & 1).astype(bool)
            padded = np.append(is_set, np.zeros(64 - len(is_set) % 64, bool))
            bits = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32)
            self._levels.append(
                (bits, block_ranks[1:], len(is_set) - int(block_ranks[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each position (the LF mapping)."""
        for level, (bits, block_ranks, num_zeros) in enumerate(self._levels):
            block = positions >> 6
            ones_remaining = np.bitwise_count(
                bits.take(block) >> (positions & 63).view(np.uint64)
            )
            ones_before = block_ranks.take(block) - ones_remaining
            positions = positions - ones_before
            positions += (symbols >> level & 1) * (ones_before + num_zeros - positions)
        return positions


class FMIndex:
    """An FM-index over sequences of positive symbols, each sequence weighted by its copy count."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray
    ):
        text = np.insert(symbols.astype(np.int64), offsets[1:], _SEPARATOR)
        suffix_array, self._lcp = _build_suffix_and_lcp_arrays(text)
        self._absent = int(text.max()) + 1
        self._transform = WaveletTree(
            text[suffix_array - 1].astype(np.int32), self._absent + 1
        )
        self._occurrences = lengths_to_offsets(
            np.repeat(copy_counts, np.diff(offsets) + 1)[suffix_array]
        )
        self._opens, self._closes = (
            _find_nearest_smaller(self._lcp, direction) for direction in (-1, 1)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, least: int = 1
    ) -> np.ndarray:
        """Return, per start position, the length of the longest match with `least` or more hits.

        Query sequences are processed together, each tracking its current match as a suffix array
        interval. Each step extends the match one symbol to the left or truncates it on the right.
        """
        symbols = np.minimum(symbols, self._absent).astype(np.int64)
        statistics = np.zeros(len(symbols), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        match_lengths = np.zeros(len(starts), np.int64)
        intervals = np.repeat([[0], [len(self._lcp) - 1]], len(starts), axis=1)
        while (is_active := positions >= starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            match_lengths = match_lengths[is_active]
            intervals = intervals.compress(is_active, axis=1)
            extended = self._transform.sorted_place(symbols[positions], intervals)
            is_match = (
                self._occurrences[extended[1]] - self._occurrences[extended[0]] >= least
            )
            retry_idx = np.flatnonzero(~is_match & (match_lengths > 0))

            low, high = intervals[:, retry_idx]
            boundary = np.where(self._lcp[low] >= self._lcp[high], low, high)
            intervals = np.where(is_match, extended, intervals)
            intervals[:, retry_idx] = self._opens[boundary], self._closes[boundary]
            match_lengths += is_match
            match_lengths[retry_idx] = self._lcp[boundary]
            statistics[positions] = match_lengths
            positions -= 1
            positions[retry_idx] += 1
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array padded with -1 at both ends.

    Separators are treated as distinct, so common prefixes never cross a sequence boundary.
    """
    size, is_separator = len(text), text == _SEPARATOR
    keys = np.where(is_separator, np.arange(size), text + size)
    ranks = []
    suffix_array = np.argsort(keys)
    while True:
        sorted_keys = keys[suffix_array]
        is_new_key = np.append(np.diff(sorted_keys, prepend=-1) > 0, True)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = np.cumsum(is_new_key[:-1])
        tied = np.flatnonzero(~(is_new_key[:-1] & is_new_key[1:]))
        if not len(tied):
            break
        ranks.append(rank)
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks) - 1))
        suffix_array[tied] = suffix_array[tied][np.argsort(keys[suffix_array[tied]])]

    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        ranks_match = rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        lcp += ranks_match * np.int32(1 << level)
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _find_nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of each element's nearest smaller value in `direction` by pointer jumping.

    `values` must have a -1 sentinel at both ends.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending.compress(values[nearest[pending]] >= values[pending])):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
