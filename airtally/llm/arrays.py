"""NumPy helpers for ragged data stored as flat arrays of variable-length segments, such as the words of many texts."""

import numpy as np

# The golden-ratio constant and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_BASE)
    values ^= values >> 30
    values *= np.uint64(_FIRST_MIXER)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MIXER)
    values ^= values >> 31
    return values


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the 64-bit polynomial hash of each window of ``width`` symbols, in about log2(width) steps."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    hashes = symbol_hashes = symbols.astype(np.uint64) * np.uint64(_BASE)
    window_size = 1
    for bit in f"{width:b}"[1:]:
        doubled_hashes = hashes[:-window_size] * np.uint64(
            pow(_BASE, window_size, 2**64)
        )
        doubled_hashes += hashes[window_size:]
        hashes = doubled_hashes
        window_size = 2 * window_size
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + symbol_hashes[window_size:]
            window_size += 1
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """View the eight bytes starting at each offset as a uint64, zero-padding past the end of the data."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element of the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each segment. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, return a mask of the rows in runs longer than one row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the values that occur more than once."""
    order = np.argsort(values)
    return np.sort(order[duplicate_run_mask(run_start_mask(values[order]))])


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == values, positions, -1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that selects the positions covered by any of the half-open spans."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
