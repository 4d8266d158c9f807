"""Vectorized operations on runs of equal values and index ranges. Ranges are half-open: [start, end)."""

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def reduce_runs(
    reduction: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result at every position in that run."""
    return np.repeat(
        reduction.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    lengths = np.maximum(ends - starts, 0)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted. Each input range must be non-empty."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def merge_ranges_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_ranges`` within each row and return the results sorted by row. Empty ranges are ignored."""
    row_offsets = rows.astype(np.int64) << 32
    is_non_empty = ends > starts
    starts, ends = merge_ranges(
        (row_offsets + starts)[is_non_empty], (row_offsets + ends)[is_non_empty]
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is true outside the given sorted, disjoint ranges."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
