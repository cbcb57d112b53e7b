"""Seasonal-trend decomposition using loess (STL; Cleveland et al., 1990) for evenly spaced values."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Near each end of a series, a wide loess is evaluated at this many knots and interpolated between them.
_EDGE_KNOTS = 48


def _next_odd(number: float) -> int:
    return (math.floor(number) + 1) | 1


class Season(NamedTuple):
    """STL parameters: the seasonal period, the seasonal smoother's span in cycles, and the number of iterations."""

    period: int
    span: int = 7
    passes: int = 5

    @property
    def low_pass_span(self) -> int:
        """Window length of the low-pass loess that removes trend from the seasonal component."""
        return _next_odd(self.period)

    @property
    def trend_span(self) -> int:
        """Window length of the trend loess."""
        return _next_odd(1.5 * self.period / (1 - 1.5 / self.span))

    @property
    def reach(self) -> int:
        """Maximum distance at which a value can affect the decomposition."""
        per_pass = (
            (self.span // 2 + 1) * self.period
            + self.low_pass_span // 2
            + self.trend_span // 2
        )
        return self.passes * per_pass


def _local_linear_weights(positions: np.ndarray, width: int, span: int) -> np.ndarray:
    """Return one row of weights per position that evaluates a tricube-weighted linear fit of ``width`` values."""
    offsets = np.arange(width) - positions[:, None]
    radius = np.abs(offsets).max(axis=1, keepdims=True) + (span - width) // 2
    distance = np.abs(offsets) / radius
    weights = 1 - distance * distance * distance
    weights *= weights * weights
    weights /= weights.sum(axis=1, keepdims=True)
    centre = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * np.square(offsets - centre)).sum(axis=1, keepdims=True)
    return weights * (
        1 - centre * (offsets - centre) / np.where(variance > 1e-12, variance, np.inf)
    )


def _cycle_smoother(num_cycles: int, span: int) -> np.ndarray:
    """Build the loess matrix for a cycle-subseries, extrapolating one cycle beyond each end."""
    width = min(span, num_cycles)
    positions = np.arange(-1, num_cycles + 1)
    starts = np.clip(positions - span // 2, 0, num_cycles - width)
    matrix = np.zeros((num_cycles + 2, num_cycles))
    np.put_along_axis(
        matrix,
        starts[:, None] + np.arange(width),
        _local_linear_weights(positions - starts, width, span),
        axis=1,
    )
    return matrix


def _series_smoother(length: int, span: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build a loess smoother that uses FFT convolution in the interior and asymmetric windows at the edges."""
    width = min(span, length)
    edge = (width + 1) // 2
    knots = np.unique(np.linspace(0, edge - 1, _EDGE_KNOTS).round())
    weights = _local_linear_weights(knots, width, span)
    fft_size = 1 << length.bit_length()
    response = np.fft.rfft(weights[-1], fft_size)

    def smooth(values: np.ndarray) -> np.ndarray:
        result = np.roll(
            np.fft.irfft(np.fft.rfft(values, fft_size) * response), 1 - edge
        )[:length]
        result[:edge] = np.interp(np.arange(edge), knots, weights @ values[:width])
        result[::-1][:edge] = np.interp(
            np.arange(edge), knots, weights @ values[::-1][:width].copy()
        )
        return result

    return smooth


def _moving_average(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.r_[0, np.cumsum(values)]
    return (prefix_sums[width:] - prefix_sums[:-width]) / width


def fit_stl(values: np.ndarray, season: Season) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonal and trend components, without robustness weights. Requires at least two full periods."""
    length, period = len(values), season.period
    num_cycles, remainder = divmod(length, period)
    long_smoother = _cycle_smoother(num_cycles + 1, season.span)
    short_smoother = _cycle_smoother(num_cycles, season.span)
    low_pass = _series_smoother(length, season.low_pass_span)
    smooth_trend = _series_smoother(length, season.trend_span)

    seasonal = trend = np.zeros(length)
    for _ in range(season.passes):
        subseries = np.r_[values - trend, np.zeros(period - remainder)].reshape(
            num_cycles + 1, period
        )
        smoothed = np.zeros((num_cycles + 3, period))
        smoothed[:, :remainder] = long_smoother @ subseries[:, :remainder]
        smoothed[:-1, remainder:] = short_smoother @ subseries[:-1, remainder:]
        extended = smoothed.ravel()[: length + 2 * period]
        drift = low_pass(
            _moving_average(
                _moving_average(_moving_average(extended, period), period), 3
            )
        )
        seasonal = extended[period:-period] - drift
        trend = smooth_trend(values - seasonal)
    return seasonal, trend
