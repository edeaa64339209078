"""An FM-index (Ferragina and Manzini, 2000) over one shard's symbols, with vectorized construction and search."""

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, run_start_mask

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._set_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree that counts a symbol's occurrences before a position in one step per symbol bit.

    The nodes of a level share one bit vector, with all left children before all right children. This layout, known as
    a wavelet matrix, needs no pointers, which matters when every distinct word is a leaf.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, BitVector, int]] = []
        for level in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << level) != 0
            left = symbols.compress(~is_right)
            right = symbols.compress(is_right)
            self._levels.append((1 << level, BitVector(is_right), len(left)))
            symbols = np.concatenate([left, right])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for bit_mask, bit_vector, num_left in self._levels:
            right_ranks = bit_vector.rank(positions)
            positions = np.where(
                symbols & bit_mask, num_left + right_ranks, positions - right_ranks
            )
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit_mask, bit_vector, num_left in self._levels:
            is_right = bit_vector[positions]
            right_ranks = bit_vector.rank(positions)
            symbols += is_right * bit_mask
            positions = np.where(
                is_right, num_left + right_ranks, positions - right_ranks
            )
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A phrase search index over a sequence of non-negative symbols that ends in a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self._occurrences = np.bincount(symbols)
        self._last = symbols[-1]
        self._smaller = lengths_to_offsets(self._occurrences)
        self._preceding = WaveletTree(symbols[suffix_array - 1], len(self._occurrences))
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length:end]``. Negative values denote unknown symbols.

        Returns the start of each phrase's suffix array range and its number of matches.
        """
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self._smaller[-1]
        for matched_length in range(lengths.max(initial=0)):
            active = np.flatnonzero(
                (ranges[0] < ranges[1]) & (lengths > matched_length)
            )
            symbol = symbols[ends[active] - matched_length - 1]
            is_valid = (
                (symbol >= 0)
                & (self._occurrences[symbol] > 0)
                & ((symbol != self._last) | (matched_length == 0))
            )
            ranges[:, active[~is_valid]] = 0
            active = active[is_valid]
            symbol = symbol[is_valid]
            ranges[:, active] = self._smaller[symbol] + self._preceding.rank(
                symbol, ranges[:, active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, suffix_indices: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to text positions by following the LF mapping back to a sampled position."""
        positions = np.empty(len(suffix_indices), np.int64)
        active = np.arange(len(suffix_indices))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled[suffix_indices]
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffix_indices[is_sampled])] + steps
            )
            active = active[~is_sampled]
            if not len(active):
                break
            symbol, rank = self._preceding.access(suffix_indices[~is_sampled])
            suffix_indices = self._smaller[symbol] + rank
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied in each pass."""
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return suffix_array
