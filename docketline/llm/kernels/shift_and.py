"""A bit-parallel Shift-And automaton that matches many wildcard patterns at once.

Each literal byte of each pattern maps to one bit of a state vector packed into 64-bit words. A set bit
means that the pattern has matched up to that position. Each input byte advances the active states whose
next element accepts it, and retains those with a wildcard self-loop that accepts it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docketline.llm.kernels.chunks import byte_lengths, concatenated_bytes

_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class PatternElement:
    """Matches one byte from ``allowed``, or zero or more if ``repeats`` is set."""

    allowed: bytes
    repeats: bool = False


def count_states(pattern: Sequence[PatternElement]) -> int:
    return 1 + sum(not element.repeats for element in pattern)


class ShiftAnd:
    """Multi-pattern matcher. Transition masks use 64 bytes per state."""

    def __init__(self, patterns: Sequence[Sequence[PatternElement]]):
        state_counts = np.array(
            [count_states(pattern) for pattern in patterns], np.int64
        )
        self._last_states = np.cumsum(state_counts) - 1
        n_words = state_counts.sum() // _WORD_BITS + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        for pattern, state in zip(
            patterns, (self._last_states - state_counts + 1).tolist()
        ):
            self._initial[state // _WORD_BITS] |= _bit(state)
            for element in pattern:
                state += not element.repeats
                (self._stay if element.repeats else self._enter)[
                    list(element.allowed), state // _WORD_BITS
                ] |= _bit(state)
            self._final[state // _WORD_BITS] |= _bit(state)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        data = concatenated_bytes(texts)
        lengths = byte_lengths(texts)
        starts = np.cumsum(lengths) - lengths
        matches = np.empty(len(texts), np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, starts[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths[0])
        )
        for offset, n_texts in enumerate(active_counts):
            active = states[:n_texts]
            byte = data[starts[:n_texts] + offset]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> (_WORD_BITS - 1)
            active[:] = shifted & self._enter[byte] | active & self._stay[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_idx = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_idx]
        state = word_idx * _WORD_BITS + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self._last_states, state), -1)


def _bit(state: int) -> np.uint64:
    return np.uint64(1 << state % _WORD_BITS)
