"""A compact, read-only hash table mapping pre-tokens to their token counts."""

import numpy as np


class TokenLengthTable:
    """Open addressing with linear probing over 64-bit hashes: ten bytes per slot, load factor at most 0.5."""

    ABSENT = -1

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self._mask = (2 << max(len(hashes) - 1, 0).bit_length()) - 1
        self._hashes = np.zeros(self._mask + 1, np.uint64)
        self._lengths = np.full(self._mask + 1, self.ABSENT, np.int16)
        slots = hashes & self._mask
        while len(hashes):
            # When entries collide on a free slot, the first is inserted and the rest probe the next slot.
            inserted = np.unique(slots, return_index=True)[1]
            inserted = inserted[self._lengths[slots[inserted]] == self.ABSENT]
            self._hashes[slots[inserted]], self._lengths[slots[inserted]] = (
                hashes[inserted],
                lengths[inserted],
            )
            hashes, lengths, slots = (
                np.delete(column, inserted)
                for column in (hashes, lengths, slots + 1 & self._mask)
            )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count stored for each hash, or ``ABSENT`` if there is none."""
        lengths = np.full(len(hashes), self.ABSENT, np.int64)
        pending = np.arange(len(hashes))
        slots = hashes & self._mask
        while len(pending):
            found = self._hashes[slots] == hashes[pending]
            lengths[pending[found]] = self._lengths[slots[found]]
            keep_probing = ~found & (self._lengths[slots] != self.ABSENT)
            pending = pending[keep_probing]
            slots = slots[keep_probing] + 1 & self._mask
        return lengths
