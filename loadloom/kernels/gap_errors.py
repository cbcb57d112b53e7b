"""Imputation errors for gaps that start at the same slot and differ only in length."""

from collections.abc import Sequence

import numpy as np

INTERPOLATIONS = ("nearest", "linear", "quadratic")


def _exponential_cumsum(values: np.ndarray, decay: float) -> np.ndarray:
    sums, lag = values.copy(), 1
    while lag < sums.shape[1] and decay**lag:
        sums[:, lag:] += decay**lag * sums[:, :-lag]
        lag *= 2
    return sums


def _abs_errors_and_counts(misses: np.ndarray) -> np.ndarray:
    """Return the absolute value of each error and a count of 1; both are 0 for NaN."""
    is_valid = ~np.isnan(misses)
    return np.array([np.where(is_valid, np.abs(misses), 0), is_valid])


def _total(misses: np.ndarray) -> np.ndarray:
    """Sum :func:`_abs_errors_and_counts` over each row."""
    sums = np.abs(misses).sum(axis=1)
    return (
        _abs_errors_and_counts(misses).sum(axis=2)
        if np.isnan(sums).any()
        else np.array([sums, np.full(len(sums), misses.shape[1])])
    )


def _interpolation_totals(actuals: np.ndarray, gap_size: int) -> list[np.ndarray]:
    """Return absolute error sums and counts over the masked slots for each method in :data:`INTERPOLATIONS`."""
    before, masked, after, second_after = np.split(
        actuals[:, : gap_size + 3], [1, gap_size + 1, gap_size + 2], axis=1
    )
    left_dist = np.arange(1.0, gap_size + 1)
    right_dist = np.arange(gap_size, 0.0, -1)
    slope = (after - before) / (gap_size + 1)
    curvature = (second_after - after - slope) / (gap_size + 2)
    linear = before + np.where(np.isnan(slope), 0, slope) * left_dist
    quadratic = linear - np.where(np.isnan(curvature), 0, curvature) * (
        left_dist * right_dist
    )
    nearest = np.where(left_dist <= right_dist, before, after)
    return [_total(imputed - masked) for imputed in (nearest, linear, quadratic)]


def window_errors(
    actuals: np.ndarray,
    forecasts: Sequence[np.ndarray],
    profile: np.ndarray,
    gap_sizes: Sequence[int],
    alpha: float,
) -> np.ndarray:
    """Compute the mean absolute error per trial, gap size and method, ignoring NaN.

    ``actuals`` and ``profile`` have one row per trial, from one slot before the longest gap to two slots after it,
    and ``forecasts`` cover that gap. The methods are, in order, the interpolations, the forecasts, the profile, and
    the forecasts exponentially smoothed with ``alpha``.
    """
    gap_sizes, decay = np.array(gap_sizes), 1 - alpha
    before = actuals[:, :1]
    after = actuals[:, gap_sizes + 1]
    second_after = actuals[:, gap_sizes + 2]
    weights = (1 - decay ** np.arange(1, actuals.shape[1] + 1)) / alpha
    trailing_totals = _abs_errors_and_counts(0 * after) + _abs_errors_and_counts(
        0 * second_after
    )

    def cumulative_totals(last_idx: np.ndarray, series: np.ndarray) -> np.ndarray:
        return _abs_errors_and_counts(series - actuals[:, : series.shape[1]]).cumsum(
            axis=2
        )[:, :, last_idx]

    def smoothed_totals(series: np.ndarray) -> np.ndarray:
        sums = _exponential_cumsum(series, decay)
        boundary_sum = after + decay * sums[:, gap_sizes]
        trailing_errors = (
            boundary_sum / weights[gap_sizes + 1] - after,
            (second_after + decay * boundary_sum) / weights[gap_sizes + 2]
            - second_after,
        )
        return cumulative_totals(gap_sizes, sums / weights[:-2]) + sum(
            map(_abs_errors_and_counts, trailing_errors)
        )

    filled_series = [
        np.hstack([before, np.where(np.isnan(forecast), actuals[:, 1:-2], forecast)])
        for forecast in forecasts
    ]
    interpolation_totals = (
        np.stack([_interpolation_totals(actuals, size) for size in gap_sizes], axis=-1)
        + _abs_errors_and_counts(0 * before)
        + trailing_totals
    )
    forecast_totals = (
        cumulative_totals(gap_sizes, np.hstack([before, forecast])) + trailing_totals
        for forecast in forecasts
    )
    totals, counts = np.stack(
        [
            *interpolation_totals,
            *forecast_totals,
            cumulative_totals(gap_sizes + 2, profile),
            *map(smoothed_totals, filled_series),
        ],
        axis=-1,
    )
    return totals / np.where(counts, counts, np.nan)
