"""Language-independent, document-level features that distinguish prose from low-quality text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docketline.llm.kernels.chunks import byte_lengths, concatenated_bytes
from docketline.llm.kernels.hashing import SpanHashes, string_hashes
from docketline.llm.kernels.runs import expand_ranges, run_starts
from docketline.llm.kernels.words import Words, split_lines, split_words

_SENTENCE_ENDS = b".!?"
# Each class yields one feature: the fraction of a text's bytes in it. All other bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "exclamations": b"!?",
    "other_punctuation": b",;:'\"()-",
    "beyond_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 15
_NGRAM_SIZES = (1, 2, 5)
_ROW_SHIFT = 44
_REFERENCE_QUANTILES = (0.01, 0.99)
# Added to each range's width, which is zero if a rare feature is constant across high-quality texts.
_MIN_RANGE_WIDTH = 0.01

FEATURES = (
    "symbols",
    *_BYTE_CLASSES,
    "words",
    "mean_word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    *(
        f"{metric}_{length}_grams"
        for length in _NGRAM_SIZES
        for metric in ("repeated", "commonest")
    ),
    "doubled_words",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)


def text_features(texts: pa.Array) -> pa.Array:
    """Return a vector of ``FEATURES`` for each text. Ratios with a zero denominator are zero."""
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = byte_lengths(words.values)
    mean_length = _mean_per_text(words, word_lengths)
    word_hashes = SpanHashes(string_hashes(words.values.dictionary_encode()))
    last_bytes = concatenated_bytes(lines.values)[
        np.cumsum(byte_lengths(lines.values)) - 1
    ]
    columns = [
        *_byte_class_ratios(texts).T,
        words.counts,
        mean_length,
        np.sqrt(_mean_per_text(words, (word_lengths - mean_length[words.rows]) ** 2)),
        _mean_per_text(words, word_lengths <= _SHORT_WORD_BYTES),
        _mean_per_text(words, word_lengths >= _LONG_WORD_BYTES),
        *(
            ratio
            for length in _NGRAM_SIZES
            for ratio in _ngram_repetition_ratios(words, word_hashes, length)
        ),
        _mean_per_text(words, _repeats_previous_word(words, word_hashes)),
        words.counts / np.maximum(lines.counts, 1),
        _ngram_repetition_ratios(lines, SpanHashes(string_hashes(lines.values)), 1)[0],
        _mean_per_text(lines, np.isin(last_bytes, list(_SENTENCE_ENDS))),
    ]
    values = pa.array(np.column_stack(columns).astype(np.float32).ravel())
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
        pa.list_(pa.float32())
    )


def as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class ReferenceRanges:
    """Per-feature lower and upper bounds that cover nearly all high-quality texts."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, positives: np.ndarray) -> ReferenceRanges:
        return cls(
            *np.quantile(
                positives if len(positives) else np.zeros((1, positives.shape[1])),
                _REFERENCE_QUANTILES,
                axis=0,
            )
        )

    def with_strangeness(self, features: np.ndarray) -> np.ndarray:
        """Append an outlier score: the largest distance of any feature outside its range, in range widths.

        All types of low-quality text are outliers, so a few labels for one type generalise to unlabelled types.
        """
        excess = np.maximum(self.low - features, features - self.high) / (
            self.high - self.low + _MIN_RANGE_WIDTH
        )
        return np.column_stack([features, excess.max(axis=1)])


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    n_bytes = byte_lengths(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, n_bytes)
    bin_indices += byte_to_class[concatenated_bytes(texts)]
    return (
        np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        / np.maximum(n_bytes, 1)[:, None]
    )


def _mean_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(words.rows, values, len(words.counts)) / np.maximum(
        words.counts, 1
    )


def _repeats_previous_word(words: Words, hashes: SpanHashes) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    is_repeat = np.ones(len(words.rows), bool)
    is_repeat[run_starts(words.rows, hashes.everywhere(1))] = False
    return is_repeat


def _ngram_repetition_ratios(
    words: Words, hashes: SpanHashes, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of n-grams that repeat any earlier n-gram and the most frequent one."""
    n_ngrams = np.maximum(words.counts - length + 1, 0)
    starts = expand_ranges(words.firsts, words.firsts + n_ngrams)
    keys = np.sort(
        words.rows[starts].astype(np.uint64) << _ROW_SHIFT
        | hashes.at(starts, length) >> (64 - _ROW_SHIFT)
    )
    key_starts = run_starts(keys)
    rows = (keys[key_starts] >> _ROW_SHIFT).view(np.int64)
    repeats = np.diff(key_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(n_ngrams), np.int64)
    np.maximum.at(max_repeats, rows, repeats)
    return np.bincount(rows, repeats, len(n_ngrams)) / np.maximum(
        n_ngrams, 1
    ), max_repeats / np.maximum(n_ngrams, 1)
