"""Blockwise suffix sorting with a difference-cover sample.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes at the
difference-cover positions are ranked first. The suffix array is then produced one bucket at a time and is
never fully materialized. Two suffixes that share their first period of bytes are shifted equally onto the
cover and compared by precomputed rank, so a comparison takes constant time regardless of common prefix length.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from docketline.llm.kernels.difference_cover import DifferenceCover
from docketline.llm.kernels.runs import run_starts

SUFFIXES_PER_BUCKET = 1 << 15

_PREFIX_BYTES = 8
_SAMPLES_PER_SPLITTER = 32

# Returns -1, 0 or 1 for each pair of text positions.
Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts the suffixes of a text by their first ``depth`` bytes. ``depth`` must be at least two cover periods."""

    def __init__(self, text: np.ndarray, depth: int, cover: DifferenceCover):
        self._text = np.concatenate([text, np.zeros(depth + _PREFIX_BYTES, np.uint8)])
        self._depth, self._cover = depth, cover
        # Ranked prefixes span whole periods and must stay within the depth even after the maximum shift.
        self._ranked_bytes = (depth - cover.period + 1) // cover.period * cover.period
        self._ranks = self._rank_sample(len(text))

    def buckets(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield consecutive blocks of the suffix array for the given positions.

        Each block includes a mask of the suffixes that differ from their predecessor within ``depth`` bytes.
        """
        prefixes = self._prefixes(suffixes, self._depth)
        sample = np.sort(
            prefixes[:: max(1, SUFFIXES_PER_BUCKET // _SAMPLES_PER_SPLITTER)]
        )
        splitters = np.unique(sample[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER])
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket in range(len(splitters) + 1):
            indices = np.flatnonzero(bucket_ids == bucket)
            yield _sort_suffixes(suffixes[indices], prefixes[indices], self._compare)

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank cover positions by one period of bytes, then refine by prefix doubling. Others stay unranked."""
        period = self._cover.period
        grid = np.arange(0, length, period)[:, None] + self._cover.residues
        sample = grid.ravel()
        ordered, is_boundary = _sort_suffixes(
            sample,
            self._prefixes(sample, period),
            partial(self._compare_bytes, 0, period),
        )
        ranks = np.zeros(len(self._text), np.int32)
        ranks[ordered] = np.cumsum(is_boundary)

        sample_ranks = ranks[grid].astype(np.int64)
        n_periods = 1
        while step := min(n_periods, self._ranked_bytes // period - n_periods):
            pairs = sample_ranks << 32
            pairs[:-step] |= sample_ranks[step:]
            sample_ranks = (
                np.unique(pairs, return_inverse=True)[1].reshape(grid.shape) + 1
            )
            n_periods = n_periods + step
        ranks[grid] = sample_ranks
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        period = self._cover.period
        signs = self._compare_bytes(0, period, left, right)
        tied = np.flatnonzero(signs == 0)
        left, right = left[tied], right[tied]
        shifts = self._cover.shifts[left % period, right % period]
        rank_signs = np.sign(self._ranks[left + shifts] - self._ranks[right + shifts])
        still_tied = rank_signs == 0
        rank_signs[still_tied] = self._compare_bytes(
            self._ranked_bytes, self._depth, left[still_tied], right[still_tied]
        )
        signs[tied] = rank_signs
        return signs

    def _compare_bytes(
        self, start: int, end: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        signs = np.zeros(len(left), np.int8)
        for offset in reversed(range(start, end, _PREFIX_BYTES)):
            left_keys, right_keys = (
                self._prefixes(positions + offset, end - offset)
                for positions in (left, right)
            )
            signs = (
                signs * (left_keys == right_keys)
                + (left_keys > right_keys)
                - (left_keys < right_keys)
            )
        return signs

    def _prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Read up to eight bytes at each position as a big-endian integer, preserving lexicographic order."""
        windows = np.ndarray(
            len(self._text) - _PREFIX_BYTES + 1, ">u8", self._text, strides=1
        )
        return windows[positions] >> (8 * max(_PREFIX_BYTES - length, 0))


def _sort_suffixes(
    positions: np.ndarray, prefixes: np.ndarray, compare: Comparator
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by prefix, then run a three-way quicksort on all groups of equal prefixes at once."""
    order = np.argsort(prefixes)
    positions = positions[order]
    is_boundary = np.zeros(len(positions) + 1, bool)
    is_boundary[run_starts(prefixes[order])] = is_boundary[-1] = True
    pending = np.arange(len(positions))
    rng = np.random.default_rng(0)
    while len(pending := pending[~(is_boundary[pending] & is_boundary[pending + 1])]):
        suffixes = positions[pending]
        group_starts = np.flatnonzero(is_boundary[pending])
        sizes = np.diff(group_starts, append=len(suffixes))
        pivots = np.repeat(
            suffixes[group_starts + rng.integers(1 << 30) % sizes], sizes
        )
        signs = np.zeros(len(suffixes), np.int8)
        non_pivots = np.flatnonzero(suffixes != pivots)
        signs[non_pivots] = compare(suffixes[non_pivots], pivots[non_pivots])
        partition_ids = np.repeat(3 * group_starts, sizes) + signs
        order = np.argsort(partition_ids, kind="stable")
        positions[pending] = suffixes[order]
        is_boundary[pending[run_starts(partition_ids[order])]] = True
        pending = pending[signs[order] != 0]
    return positions, is_boundary[:-1]
