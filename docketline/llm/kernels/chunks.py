"""Helpers for splitting a partition's Arrow batches into chunks with bounded memory use."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketline.llm.kernels.runs import run_starts

CHUNK_BYTES = 1 << 21

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
ROW_BYTES = 16


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of non-null texts."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :]
    return np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[len(binary)]
    ]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices with about ``CHUNK_BYTES`` of text each. A text is never split, regardless of length."""
    sizes = byte_lengths(texts) + ROW_BYTES
    starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a batch sorted by integer keys."""
    return run_starts(*(batch[key].to_numpy() for key in keys))


def group_aligned_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys into chunks of about ``size`` rows, without splitting a group."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered <= size:
            continue
        rows = pa.concat_batches(buffer)
        starts = group_starts(rows, keys)
        boundaries = starts[run_starts(starts // size)].tolist()
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        buffer = [rows[boundaries[-1] :]]
        n_buffered = len(rows) - boundaries[-1]
    if n_buffered:
        yield pa.concat_batches(buffer)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the row index and value of each element."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def unflatten_lists(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Rebuild a list column from row indices and values. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
