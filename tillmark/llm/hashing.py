"""Vectorized 64-bit hashing of array ranges. Hashes are deterministic across processes."""

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RangeHasher:
    """Polynomial rolling hash over ranges of unsigned integers. Equal ranges have the same hash at any offset."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers, self._inverses = (
            _cached_powers() if size < _CACHED_POWERS else _powers(size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * powers[:size], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        num_windows = max(len(self._sums) - width, 0)
        return mix(
            (self._sums[width:] - self._sums[:num_windows])
            * self._inverses[:num_windows]
        )


def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


@cache
def _cached_powers() -> tuple[np.ndarray, ...]:
    return _powers(_CACHED_POWERS)
