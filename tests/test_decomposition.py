"""Test seasonal and wavelet decomposition on series that span multiple tiles."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loadloom.columns import LOAD, TS, ZONE
from loadloom.kernels.loess import Season, fit_stl
from loadloom.plans import decomposition
from tests import textbook
from tests.builders import (
    TILE_BOUNDARY,
    SLOTS_PER_WEEK,
    blanked,
    collect_sorted,
    write_messy_data_dir,
    readings,
    seasonal_load,
    slot_time,
    sine_wave,
)


@pytest.fixture
def decomposed(spark, tmp_path):
    """Return a function that runs a job on series centred on a tile boundary and groups the output by zone."""

    def run_job(
        job, series: dict[int, np.ndarray], order_by=(TS,)
    ) -> dict[int, pd.DataFrame]:
        zone_readings = [
            readings(zone, loads, slot_time(TILE_BOUNDARY - len(loads) // 2))
            for zone, loads in series.items()
        ]
        result = collect_sorted(
            job(spark, write_messy_data_dir(tmp_path, load_readings=zone_readings)),
            *ZONE,
            *order_by,
        )
        return {
            zone: rows.reset_index(drop=True)
            for zone, rows in result.groupby("zone_id")
        }

    return run_job


def rms(errors) -> float:
    return np.sqrt(np.nanmean(np.square(errors)))


def test_tiled_stl_matches_reference(decomposed):
    short = seasonal_load(3 * SLOTS_PER_WEEK + 50, noise=0.1, slope=0.1)
    long = seasonal_load(60_000, noise=0.1)
    by_zone = decomposed(
        decomposition.decompose_stl,
        {
            1: short,
            2: long,
            3: long[: 2 * SLOTS_PER_WEEK],
            4: long[: 2 * SLOTS_PER_WEEK - 1],
        },
    )

    assert set(by_zone) == {1, 2, 3} and by_zone[3].notna().all(axis=None)
    assert (
        rms(
            by_zone[1][["seasonal", "trend"]].T
            - np.array(textbook.stl(short, SLOTS_PER_WEEK, 1283, 673))
        )
        < 0.1
    )
    assert_allclose(
        by_zone[2][["seasonal", "trend"]].T,
        fit_stl(long, Season(SLOTS_PER_WEEK)),
        atol=1e-6,
    )
    assert_allclose(by_zone[2][["seasonal", "trend", "resid"]].sum(axis=1), long)


def test_recovers_seasonal_components_with_more_than_two_periods_of_data(decomposed):
    amplitudes = {96: 100, SLOTS_PER_WEEK: 60, 34968: 80}
    lengths = [192, 193, 2 * SLOTS_PER_WEEK, 2 * SLOTS_PER_WEEK + 1, 2 * 34968 + 1]

    def make_components(length: int) -> dict[str, np.ndarray]:
        seasonals = {
            f"seasonal_{period}": sine_wave(
                length, period, amplitudes[period] * (length > 2 * period)
            )
            for period in amplitudes
        }
        return {"trend": 1000 + 0.02 * np.arange(length), **seasonals}

    by_zone = decomposed(
        decomposition.decompose_multi_seasonal,
        {size: sum(make_components(size).values()) for size in lengths},
    )
    assert {
        length: rows["trend"].isna().sum() for length, rows in by_zone.items()
    } == dict(zip(lengths[1:], [96, 96, SLOTS_PER_WEEK, 34968]))
    for length, rows in by_zone.items():
        assert all(
            rms(rows[name] - expected) < 0.1
            for name, expected in make_components(length).items()
        )
        assert_allclose(
            rows.dropna()[[*make_components(length), "resid"]].sum(axis=1),
            rows.dropna()[LOAD],
        )


def test_loess_tracks_growing_daily_amplitude(decomposed):
    daily = sine_wave(40 * SLOTS_PER_WEEK, 96) * np.linspace(
        50, 150, 40 * SLOTS_PER_WEEK
    )
    rows = decomposed(
        decomposition.decompose_changing_seasons,
        {1: 1000 + daily + sine_wave(40 * SLOTS_PER_WEEK, SLOTS_PER_WEEK, 40)},
    )[1]
    assert rms(rows["seasonal_96"] - daily) < 1 and rms(rows["trend"] - 1000) < 1


def test_tiled_wavelet_coefficients_match_full_series_transform(decomposed):
    lengths = [1, 5, 32_767, 32_768, 32_769, 70_001]
    series = {size: seasonal_load(size, noise=0.1) for size in lengths}
    series |= {
        0: np.full(3, np.nan),
        9: blanked(seasonal_load(99, noise=0.1), (0, 3), (40, 7), (98, 1)),
    }
    by_zone = decomposed(
        decomposition.wavelet_decompose, series, order_by=("band", "level", "k")
    )

    assert set(by_zone) == set(series) - {0}
    for zone, rows in by_zone.items():
        approximation, details = (
            pd.Series(series[zone])
            .interpolate(limit_area="inside")
            .dropna()
            .to_numpy(),
            [],
        )
        for _ in range(10):
            approximation, detail = textbook.wavelet_level(approximation)
            details.append(detail)
        assert rows["k"].tolist() == [
            k for band in (approximation, *details) for k in range(len(band))
        ]
        assert_allclose(
            rows["coeff"], np.concatenate([approximation, *details]), atol=1e-6
        )


def test_wavelet_features_are_normalised_and_lagged_one_week(decomposed):
    loads = blanked(seasonal_load(24_000, noise=0.05), (12_990, 10))
    scaled_late_start = np.r_[[np.nan] * 500, 7 * loads[500:]]
    negated_tail = np.r_[loads[:13_000], -loads[13_000:]]
    by_zone = decomposed(
        decomposition.wavelet_features,
        {1: loads, 2: negated_tail, 3: scaled_late_start},
    )
    baseline, negated, scaled = (
        rows.filter(like="detail_") for rows in by_zone.values()
    )

    assert_allclose(
        baseline[: 13_000 + SLOTS_PER_WEEK],
        negated[: 13_000 + SLOTS_PER_WEEK],
        atol=1e-6,
    )
    assert not np.allclose(
        baseline.iloc[13_000 + SLOTS_PER_WEEK], negated.iloc[13_000 + SLOTS_PER_WEEK]
    )
    assert_allclose(baseline[11_500:], scaled[11_500:], atol=1e-6)
    assert (
        baseline[11_500:].notna().all(axis=None)
        and baseline[11_500:].apply(rms).between(0.5, 2).all()
    )
