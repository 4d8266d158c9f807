"""Split texts by minimizer so that equal fixed-length windows always fall in pieces with the same key."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from docketline.llm.kernels.hashing import SpanHashes
from docketline.llm.kernels.runs import expand_ranges, run_starts

MAX_STRINGS_PER_PIECE = 1024

_POSITION_BITS = 20
_STRINGS_PER_BLOCK = 1 << 15
MAX_LENGTH = (1 << _POSITION_BITS) - 2 * _STRINGS_PER_BLOCK


class Pieces(NamedTuple):
    """Runs of consecutive windows that share a minimizer (the substring with the smallest hash)."""

    starts: np.ndarray
    n_strings: np.ndarray
    keys: np.ndarray
    echoes: np.ndarray
    """Whether the minimizer occurs more than once in the piece, so it may contain duplicate windows."""


def split_by_minimizer(
    data: np.ndarray, text_ends: np.ndarray, length: int, seed_length: int
) -> Iterator[Pieces]:
    """Yield the pieces of the texts concatenated in ``data``. Windows never cross a text boundary."""
    text_starts = np.concatenate([[0], text_ends[:-1]])
    start = 0
    while start + length <= len(data):
        # Align blocks to text boundaries where possible, so duplicate texts are split identically.
        end = text_starts[
            np.searchsorted(text_starts, start + _STRINGS_PER_BLOCK, "right") - 1
        ]
        end = min(
            end if end > start else start + _STRINGS_PER_BLOCK, len(data) - length + 1
        )
        texts = slice(
            np.searchsorted(text_ends, start, "right"),
            np.searchsorted(text_starts, end),
        )
        window_starts = expand_ranges(
            np.maximum(text_starts[texts], start),
            np.minimum(text_ends[texts] - length + 1, end),
        )
        if len(window_starts):
            yield _split_block(
                data[start : end + length - 1],
                window_starts,
                start,
                length,
                seed_length,
            )
        start = end


def _split_block(
    block: np.ndarray,
    window_starts: np.ndarray,
    offset: int,
    length: int,
    seed_length: int,
) -> Pieces:
    hashes = SpanHashes(block).everywhere(seed_length)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_minima = _sliding_minimum(packed_hashes, length - seed_length + 1)
    minimizers = (window_minima & position_mask).view(np.int64)[window_starts - offset]
    keys = hashes[minimizers]

    runs = run_starts(keys, window_starts - np.arange(len(window_starts)))
    n_pieces = -(-np.diff(runs, append=len(window_starts)) // MAX_STRINGS_PER_PIECE)
    starts = (
        np.repeat(runs, n_pieces)
        + expand_ranges(np.zeros_like(n_pieces), n_pieces) * MAX_STRINGS_PER_PIECE
    )
    sizes = np.diff(starts, append=len(window_starts))
    return Pieces(
        window_starts[starts],
        sizes,
        keys[starts],
        minimizers[starts] != minimizers[starts + sizes - 1],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
