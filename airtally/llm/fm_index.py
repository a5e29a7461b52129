"""An FM-index over a sequence of symbols, with batched pattern search (Ferragina and Manzini, 2000)."""

import numpy as np

from airtally.llm.arrays import (
    expand_ranges,
    duplicate_run_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    tied_rows = np.arange(size)
    ranks = symbols.astype(np.int64)
    step = 1
    while len(tied_rows):
        suffixes = order[tied_rows]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + step, size - 1)]
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        is_group_start = run_start_mask(keys[by_key])
        order[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = np.compress(duplicate_run_mask(is_group_start), tied_rows)
        step = 2 * step
    return order


class BitVector:
    """A bit vector with a cumulative count per 64-bit word, so a rank query takes one lookup and one popcount."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the wavelet matrix layout.

    Levels partition by the least significant bit first, so the leaves are in symbol order. Descending to a symbol's
    leaf therefore maps a position to the count of smaller symbols plus the symbol's rank before that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left_symbols = np.compress(~bits, symbols)
            self._levels.append((BitVector(bits), len(left_symbols)))
            symbols = np.concatenate([left_symbols, np.compress(bits, symbols)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf of the given symbol, which defaults to the symbol stored at that position."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of positive symbols: the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array.

    The suffix array is sampled at every ``stride``-th text position.
    """

    def __init__(self, symbols: np.ndarray, stride: int = 16) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % stride == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run backward search, returning the half-open range of suffix array rows that start with each pattern."""
        unknown_before = lengths_to_offsets(symbols == 0)
        active = np.flatnonzero(
            unknown_before[starts + lengths] == unknown_before[starts]
        )
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1, active] = self._size
        for num_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > num_matched)
                & (ranges[0, active] < ranges[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            ranges[:, active] = self._transform.descend(ranges[:, active], next_symbols)
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row, by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match. Patterns are given as ranges of ``symbols``.

        Patterns must be non-empty. Use 0 for any symbol that does not occur in the text.
        """
        row_starts, row_stops = self._search(symbols, starts, lengths)
        return lengths_to_segment_ids(row_stops - row_starts), self._locate(
            expand_ranges(row_starts, row_stops - row_starts)
        )
