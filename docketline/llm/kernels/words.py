"""Tokenize a chunk of texts into a flat array of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketline.llm.kernels.chunks import byte_lengths, flatten_lists


@dataclass(frozen=True)
class Words:
    values: pa.Array
    rows: np.ndarray
    """Row index of the text that contains each word."""
    counts: np.ndarray
    """Number of words in each text."""

    @property
    def firsts(self) -> np.ndarray:
        """Offset of each text's first word in ``values``."""
        return np.cumsum(self.counts) - self.counts


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace. Null texts produce no words."""
    return _drop_empty_words(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Words:
    """Split into non-empty lines, treating each line as one word."""
    return _drop_empty_words(pc.split_pattern(texts, "\n"))


def _drop_empty_words(word_lists: pa.Array) -> Words:
    rows, values = flatten_lists(word_lists)
    non_empty = byte_lengths(values) > 0
    return Words(
        values.filter(non_empty),
        rows[non_empty],
        np.bincount(rows[non_empty], minlength=len(word_lists)),
    )
