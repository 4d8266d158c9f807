"""64-bit string hashes, and constant-time rolling hashes for any span of a sequence."""

from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# 2**64 divided by the golden ratio. It is odd, and therefore invertible modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_CACHED_POWERS = 1 << 20


def string_hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash each string's bytes with XXH64. For dictionary-encoded columns, each distinct string is hashed once."""
    if pa.types.is_dictionary(strings.type):
        return string_hashes(strings.dictionary, seed)[strings.indices.to_numpy()]
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that propagates any input difference to the high bits."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(MULTIPLIER)


class SpanHashes:
    """Polynomial rolling hashes over unsigned integers. Equal spans have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(MULTIPLIER, len(values)), out=self._sums[1:])
        self._inverses = _powers(_INVERSE, len(values))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix_bits(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )

    def everywhere(self, length: int) -> np.ndarray:
        span_sums = self._sums[length:] - self._sums[:-length]
        return mix_bits(span_sums * self._inverses[: len(span_sums)])


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _first_powers(base)[:count]
        if count <= _CACHED_POWERS
        else np.cumprod(np.full(count, base, np.uint64))
    )


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CACHED_POWERS, base, np.uint64))
