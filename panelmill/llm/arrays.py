"""Vectorized NumPy helpers for processing all rows of a batch at once.

Ragged rows are stored in one flat array, where row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return well-distributed, collision-free 64-bit hashes of integers."""
    hashes = values.astype(np.uint64) + GOLDEN
    for shift, multiplier in ((30, MIX_1), (27, MIX_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial rolling hash of each window of ``width`` uint64 values."""
    hashes, window_size = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(int(GOLDEN), window_size, 2**64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN + values[window_size:]
            window_size += 1
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    window_size = 1
    while step := min(window_size, width - window_size):
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    shifts = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    offsets = np.flatnonzero(np.append(is_run_start, True))
    return offsets[:-1], offsets[1:] - offsets[:-1]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch rows into consecutive slices. A slice may exceed ``limit``, but by less than the size of its last row."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Return rows, starts and ends, sorted by row and start."""
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    row_offsets = rows.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    running_max_end = np.maximum.accumulate(ends + row_offsets) - row_offsets
    run_starts, run_lengths = find_runs(
        run_start_mask(rows) | (starts > np.roll(running_max_end, 1))
    )
    return (
        rows[run_starts],
        starts[run_starts],
        running_max_end[run_starts + run_lengths - 1],
    )


def lookup_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)
