"""Vectorized 64-bit hashing of array spans. Hashes depend only on content, so they are consistent across tasks."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective mixing step of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class SpanHasher:
    """Polynomial hasher based on prefix sums. Each instance caches its power tables between calls."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a well-mixed hash of each ``values[start:end]``."""
        sums = self._prefix_sums(values)
        return splitmix64_mix(
            (sums[ends] - sums[starts]) * self._inverse_powers[starts]
            + (ends - starts).view(np.uint64)
        )

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return a rolling hash of every window of ``width`` values. Only the high bits are well mixed."""
        sums = self._prefix_sums(values)
        num_windows = max(len(values) - width + 1, 0)
        hashes = sums[width:] - sums[:num_windows]
        hashes *= self._inverse_powers[:num_windows]
        return hashes

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._powers):
            size = len(values) * 9 // 8 + 1
            self._powers = np.cumprod(np.full(size + 1, _BASE, np.uint64))[1:]
            self._inverse_powers = np.cumprod(
                np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        sums[1:] = values
        sums[1:] *= self._powers[: len(values)]
        return np.cumsum(sums, out=sums)
