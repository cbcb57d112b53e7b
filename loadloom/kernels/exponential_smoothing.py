"""Exponential smoothing with additive error, trend and daily seasonality (Hyndman et al., 2002)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from loadloom.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK

# Candidate (alpha, beta, gamma) for level, trend and season; forecasts use the one with the lowest one-step SSE.
_SMOOTHING_PARAM_GRID = [
    (alpha, alpha / 4000, ratio * (1 - alpha))
    for alpha in (0.05, 0.3, 0.6, 0.9)
    for ratio in (0.05, 0.35)
]
# Number of observations used to estimate the initial state.
_WARM_UP_SLOTS = 2 * SLOTS_PER_WEEK
_GAP_BATCH_SIZE = 2048


def _error_matrices(param_grid: Sequence[tuple]) -> np.ndarray:
    """Build, for each candidate, the impulse response matrix that maps deviations to current and later errors."""
    alpha, beta, _ = np.array(param_grid).T
    response = np.zeros((len(param_grid), SLOTS_PER_DAY))
    level = np.zeros(len(param_grid))
    slope = np.zeros(len(param_grid))
    for step in range(SLOTS_PER_DAY):
        response[:, step] = error = (step == 0) - level - slope
        level = level + slope + alpha * error
        slope = slope + beta * error
    steps = np.arange(SLOTS_PER_DAY)
    return np.ascontiguousarray(np.tril(response[:, steps[:, None] - steps]))


_DEFAULT_ERROR_MATRICES = _error_matrices(_SMOOTHING_PARAM_GRID)


class _SmoothingPasses:
    """Smoothing passes over one series that start at different slots, each run with every candidate parameter set.

    Each seasonal term is used at most once per day, so a triangular matrix maps the day's deviations to its
    one-step errors. A single matrix multiplication advances all active passes by up to 96 steps.
    """

    def __init__(
        self,
        initial_states: Sequence[tuple[float, float, np.ndarray]],
        param_grid: Sequence[tuple],
    ):
        self._alpha, self._beta, self._gamma = np.array(param_grid).T[:, :, None]
        self._to_errors = (
            _DEFAULT_ERROR_MATRICES
            if list(param_grid) == _SMOOTHING_PARAM_GRID
            else _error_matrices(param_grid)
        )
        components = (np.array(part).T for part in zip(*initial_states))
        self._level, self._slope, self._season = (
            np.repeat(part[None], len(param_grid), axis=0) for part in components
        )
        self._loss = np.zeros_like(self._level)

    def absorb(self, active: slice, first_slot: int, values: np.ndarray) -> None:
        """Update the active passes, positioned just before ``first_slot``, with consecutive values from one day."""
        count = len(values)
        phase = first_slot % SLOTS_PER_DAY
        steps = np.arange(1, len(values) + 1)
        level = self._level[:, active]
        slope = self._slope[:, active]
        season = self._season[:, phase : phase + count, active]
        deviations = (
            values[:, None] - season - level[:, None] - slope[:, None] * steps[:, None]
        )
        errors = self._to_errors[:, :count, :count] @ deviations
        level += slope * count + np.einsum(
            "rs,rsp->rp", self._alpha + self._beta * (count - steps), errors
        )
        slope += self._beta * errors.sum(axis=1)
        season += self._gamma[:, None] * errors
        self._loss[:, active] += np.einsum("rsp,rsp->rp", errors, errors)

    def skip(self, active: slice, num_slots: int) -> None:
        """Advance the level along its trend over missing slots, which contribute no error."""
        self._level[:, active] += self._slope[:, active] * num_slots

    def outlook(
        self, pass_idx: int, start: int, horizon: int
    ) -> tuple[float, np.ndarray]:
        """Return a pass's best-fit slope, and level plus season for the week from ``start``, ``horizon`` slots ahead."""
        best = np.argmin(np.nan_to_num(self._loss[:, pass_idx], nan=np.inf))
        season = self._season[
            best, (start + np.arange(SLOTS_PER_WEEK)) % SLOTS_PER_DAY, pass_idx
        ]
        return (
            self._slope[best, pass_idx],
            self._level[best, pass_idx]
            + self._slope[best, pass_idx] * horizon
            + season,
        )


def _fit_initial_state(
    slots: np.ndarray, values: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Fit a line plus time-of-day offsets by least squares; return level before the first slot, slope and season."""
    phases, phase_idx, counts = np.unique(
        slots % SLOTS_PER_DAY, return_inverse=True, return_counts=True
    )
    time = slots - slots[0]
    centred = time - (np.bincount(phase_idx, time) / counts)[phase_idx]
    slope = centred @ (values - values.mean()) / max(centred @ centred, 1.0)
    offsets = np.bincount(phase_idx, values - slope * time) / counts
    season = np.interp(np.arange(SLOTS_PER_DAY), phases, offsets, period=SLOTS_PER_DAY)
    return season.mean() - slope, slope, season - season.mean()


def forecast_gaps(
    slots: np.ndarray,
    values: np.ndarray,
    gap_starts: np.ndarray,
    lookback: int,
    warm_up: int = _WARM_UP_SLOTS,
    param_grid: Sequence[tuple] = _SMOOTHING_PARAM_GRID,
) -> Iterator[tuple[float, np.ndarray]]:
    """For each gap start, in ascending order, yield the slope per slot and the next week's level plus season.

    Each gap is fitted on all observations in its lookback window. Gaps with the same warm-up range share a pass.
    """
    for batch in np.split(
        gap_starts, range(_GAP_BATCH_SIZE, len(gap_starts), _GAP_BATCH_SIZE)
    ):
        fit_starts, fit_ends = np.searchsorted(slots, [batch - lookback, batch])
        warm_up_ranges = np.column_stack(
            [fit_starts, np.minimum(fit_ends, fit_starts + warm_up)]
        )
        warm_up_ranges, gap_to_pass = np.unique(
            warm_up_ranges, axis=0, return_inverse=True
        )
        passes = _SmoothingPasses(
            [
                _fit_initial_state(slots[start:end], values[start:end])
                for start, end in warm_up_ranges
            ],
            param_grid,
        )

        fit_slots = slots[fit_starts[0] : fit_ends[-1]]
        breaks = (
            fit_starts[0]
            + 1
            + np.flatnonzero(
                (np.diff(fit_slots) > 1) | (fit_slots[1:] % SLOTS_PER_DAY == 0)
            )
        )
        gap_idx = num_started = 0
        for start, end in pairwise(
            np.unique(np.concatenate([fit_starts, breaks, fit_ends])).tolist()
        ):
            passes.skip(
                slice(gap_to_pass[gap_idx], num_started),
                slots[start] - slots[start - 1] - 1,
            )
            num_started = np.searchsorted(warm_up_ranges[:, 0], start, "right")
            passes.absorb(
                slice(gap_to_pass[gap_idx], num_started),
                slots[start],
                values[start:end],
            )
            while gap_idx < len(batch) and fit_ends[gap_idx] == end:
                yield passes.outlook(
                    gap_to_pass[gap_idx],
                    batch[gap_idx],
                    batch[gap_idx] - slots[end - 1],
                )
                gap_idx += 1
