"""An FM-index over a sequence of integer symbols, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

import numpy as np

from viewtide.llm.batches import lengths_to_offsets

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).view(np.uint64))
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Counts a symbol's occurrences before a position (its rank) in one step per bit of the symbol.

    Uses the wavelet matrix layout: all nodes on a level share one bit vector, with left children first.
    """

    def __init__(self, sequence: np.ndarray):
        self._leaf_starts = np.zeros(int(sequence.max()) + 1, np.int64)
        self._levels = []
        for bit in reversed(range(int(sequence.max()).bit_length())):
            is_bit_set = (sequence & (1 << bit)) != 0
            self._levels.append((bit, BitVector(is_bit_set)))
            sequence = np.concatenate(
                [sequence.compress(~is_bit_set), sequence.compress(is_bit_set)]
            )
        leaf_offsets = np.flatnonzero(np.diff(sequence, prepend=-1))
        self._leaf_starts[sequence[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            positions = self._descend(level, positions, (symbols >> bit) & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_bit_set = level.get(positions)
            symbols = 2 * symbols + is_bit_set
            positions = self._descend(level, positions, is_bit_set)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_bit_set: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_bit_set, level.zeros + ones, positions - ones)


class FMIndex:
    """A phrase search index over positive integer symbols. Stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, phrases: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search.

        Phrase ``i`` consists of the ``lengths[i]`` symbols of ``phrases`` before ``ends[i]``. In a phrase, 0
        represents a symbol that does not occur in the text.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._first_rows[-1])
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            symbols = phrases[ends[active] - match_length]
            high[active[symbols == 0]] = 0
            active = active[symbols > 0]
            symbols = symbols[symbols > 0]
            for bound in (low, high):
                bound[active] = self._first_rows[symbols] + self._preceding.rank(
                    symbols, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each suffix array row by following the LF-mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end with a unique sentinel that sorts first."""
    suffix_array = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied_rows, prefix_length = np.arange(len(text)), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        tied_rows = tied_rows.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length = 2 * prefix_length
    return suffix_array
