"""Test that imputation errors for all gap sizes are computed from one row per anchor."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loadloom.columns import LOAD, ZONE
from loadloom.kernels.gap_errors import window_errors
from loadloom.operators.backtest import compare_imputation_methods
from tests.builders import TILE_BOUNDARY, seasonal_load, slot_table
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("alpha", [0.1, 0.5, 1])
def test_gap_sizes_are_scored_independently(alpha):
    truth, forecast, profile = np.random.default_rng(4).normal(100, 9, (3, 73))
    truth[5], sizes = np.nan, [1, 2, 7, 70]
    [errors_by_size] = window_errors(
        truth[None], [forecast[None, :70]], profile[None], sizes, alpha
    )
    for size, errors in zip(sizes, errors_by_size):
        window, masked_idx, known_idx = (
            truth[: size + 3],
            np.arange(1, size + 1),
            [0, size + 1, size + 2],
        )
        nearest = np.where(2 * masked_idx <= size + 1, window[0], window[-2])
        quadratic = np.polyval(np.polyfit(known_idx, window[known_idx], 2), masked_idx)
        fills = (
            nearest,
            np.interp(masked_idx, known_idx, window[known_idx]),
            quadratic,
            forecast[:size],
        )
        imputed = [np.r_[window[0], fill, window[-2:]] for fill in fills]
        imputed += [profile[: size + 3], pd.Series(imputed[-1]).ewm(alpha=alpha).mean()]
        assert_allclose(errors, np.nanmean(np.abs(np.array(imputed) - window), axis=1))


def test_gap_spanning_two_tiles_is_scored_without_window_functions(spark):
    loads = seasonal_load(1500, noise=0.1)
    first_slot = TILE_BOUNDARY - 1402
    anchors = spark.sql(
        f"SELECT 1L AS zone_id, 1 AS trial, {first_slot + 1400}L AS slot"
    )
    scores = compare_imputation_methods(
        slot_table(spark, {1: loads}, first_slot), anchors, ZONE, LOAD, [6]
    )
    assert "Window" not in get_physical_plan(scores)
    expected = (
        np.abs(np.linspace(loads[1399], loads[1406], 8) - loads[1399:1407]).sum() / 9
    )
    assert {row.method: row.mae for row in scores.collect()}["linear"] == pytest.approx(
        expected
    )
