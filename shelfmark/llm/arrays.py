"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array."""

import numpy as np


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. Each sum is independent of the other rows in the array."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
