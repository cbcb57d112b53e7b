"""Test the NumPy kernels against reference implementations that use plain loops and direct solvers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from loadloom.kernels.exponential_smoothing import forecast_gaps
from loadloom.kernels.loess import Season, fit_stl
from loadloom.kernels.ward import ward_cuts
from loadloom.kernels.wavelet import dwt_step
from tests import textbook
from tests.builders import SLOTS_PER_WEEK, blanked, seasonal_load

few_examples = settings(max_examples=25, deadline=None, database=None, derandomize=True)


def known_points(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = np.flatnonzero(~np.isnan(values))
    return slots, values[slots]


def test_smoothing_in_daily_batches_matches_holt_winters_recurrence():
    alpha, beta, gamma = 0.3, 0.01, 0.2
    season = np.sin(np.arange(96) / 96 * 2 * np.pi) * 20
    values = 500 + 0.1 * np.arange(900) + np.resize(season, 900)
    values[192:] += np.random.default_rng(0).normal(0, 5, 708)
    values = blanked(values, (300, 1), (380, 150), (890, 10))

    level, slope = 499.9, 0.1
    for slot, value in enumerate(values):
        error = np.nan_to_num(value - level - slope - season[slot % 96])
        level = level + slope + alpha * error
        slope = slope + beta * error
        season[slot % 96] += gamma * error

    [(actual_slope, week_forecast)] = forecast_gaps(
        *known_points(values), np.array([900]), 900, 192, [(alpha, beta, gamma)]
    )
    assert actual_slope == pytest.approx(slope)
    assert_allclose(
        week_forecast, level + slope + season[np.arange(900, 900 + SLOTS_PER_WEEK) % 96]
    )


def test_batched_gap_forecasts_match_individual_forecasts():
    starts = np.array([200, 260, 700, 702, 1500, 1700, 2400, 5000, 5300])
    slots, values = known_points(
        blanked(
            seasonal_load(5400, noise=0.05),
            *((slot, 1) for slot in starts),
            (2400, 2300),
        )
    )
    for start, (slope, week_forecast) in zip(
        starts, forecast_gaps(slots, values, starts, 1000, 300), strict=True
    ):
        [(expected_slope, expected_forecast)] = forecast_gaps(
            slots, values, np.array([start]), 1000, 300
        )
        assert_allclose([slope, *week_forecast], [expected_slope, *expected_forecast])


@pytest.mark.parametrize("length", [24, 31, 100, 203])
def test_fit_stl_matches_reference(length):
    values = np.random.default_rng(length).normal(size=length).cumsum()
    assert_allclose(
        fit_stl(values, Season(12)), textbook.stl(values, 12, 23, 13), atol=1e-9
    )


def test_weekly_loess_spans():
    assert (
        Season(SLOTS_PER_WEEK).trend_span,
        Season(SLOTS_PER_WEEK).low_pass_span,
    ) == (1283, 673)


@few_examples
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=40))
def test_dwt_step_matches_reference(values):
    assert_allclose(
        dwt_step(np.array(values)), textbook.wavelet_level(np.array(values)), atol=1e-6
    )


@few_examples
@given(st.integers(0, 10_000))
def test_weighted_ward_matches_ward_on_replicated_points(seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, 3))
    sizes = rng.integers(1, 3, 8)
    expected = textbook.ward_partitions(centroids.repeat(sizes, axis=0))
    for count, labels in ward_cuts(centroids, sizes, range(2, 7)).items():
        assert textbook.labels_to_partition(labels.repeat(sizes)) == expected[count]
