"""Tests for approximate aggregates (checked against exact counts and ranks) and dataset job reports."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loadloom.columns import LOAD, TS, ZONE
from loadloom.plans import datasets, quality, scoring
from tests.builders import (
    MONDAY,
    blanked,
    collect_sorted,
    readings,
    seasonal_load,
    weather,
    write_data_dir,
)


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(spark, tmp_path):
    unique_pdf = pd.concat(
        readings(zone, blanked(np.ones(98), (3, 1))) for zone in range(500)
    )
    baseline, with_duplicates = (
        collect_sorted(
            quality.approx_daily_coverage(
                spark, write_data_dir(tmp_path / name, load_readings=data)
            ),
            "day",
        )
        for name, data in {
            "plain": unique_pdf,
            "repeated": [unique_pdf[::-1], unique_pdf, unique_pdf],
        }.items()
    )
    assert baseline["readings"].tolist() == [47_500, 1000]
    assert_allclose(
        baseline[["approx_zones", "approx_slots"]],
        [[500, 47_500], [500, 1000]],
        rtol=0.03,
    )
    assert with_duplicates.equals(baseline.assign(readings=3 * baseline["readings"]))


def test_forecast_errors_are_grouped_by_lead_day(spark, tmp_path):
    actuals = pd.concat(
        readings(zone, blanked(seasonal_load(300 + zone, noise=0.1), (50, 5)))
        for zone in (1, 2)
    )
    issued_at = MONDAY + pd.Timedelta(minutes=20)
    forecasts = actuals[[*ZONE, TS]].assign(issued_at=issued_at, load_forecast=1000.0)
    data_dir = write_data_dir(
        tmp_path, load_readings=actuals, load_forecasts=[forecasts, forecasts[::2]]
    )
    result = collect_sorted(
        scoring.approx_error_by_lead_day(spark, data_dir), "country", "lead_day"
    )

    scored = actuals[actuals[TS] >= issued_at].dropna().reset_index()
    group_keys = [
        scored["zone_id"].map({1: "DE", 2: "unknown"}),
        (scored[TS] - issued_at).dt.days + 1,
    ]
    for row, (key, errors) in zip(
        result.itertuples(),
        (scored[LOAD] - 1000).abs().groupby(group_keys),
        strict=True,
    ):
        assert (row.country, row.lead_day, row.scored, row.mae) == (
            *key,
            len(errors),
            pytest.approx(errors.mean()),
        )
        assert_near_quantile(row.p50, errors, 0.5)
        assert_near_quantile(row.p95, errors, 0.95)


def test_dataset_jobs_report_missing_loads_and_row_counts(spark, tmp_path, folder):
    tables = {
        "load_readings": readings(1, blanked(np.ones(9), (2, 3))),
        "weather_readings": weather(2, [5, 6]),
    }
    data_dir = write_data_dir(tmp_path, **tables)
    datasets.build_quarter_hour_dataset(spark, data_dir, folder.path)
    datasets.build_hourly_dataset(spark, data_dir, folder.path)
    assert collect_sorted(
        folder.table("reports/missing_loads").read(), *ZONE
    ).values.tolist() == [[1, LOAD, 9, 3]]
    assert collect_sorted(
        folder.table("reports/hourly_rows").read(), *ZONE
    ).values.tolist() == [[1, 3, 0], [2, 0, 2]]
