"""Job tests on small inputs with hand-calculated results, so they do not depend on a reference implementation."""

import numpy as np
import pandas as pd
import pytest
from numpy import nan
from numpy.testing import assert_allclose

from loadloom.cli import find_jobs
from loadloom.columns import LOAD, TS
from loadloom.operators.ordered import OrderedRows
from loadloom.operators.salting import join_lookup
from loadloom.operators.splits import time_series_folds
from tests.builders import (
    MONDAY,
    QUARTER_HOUR,
    SLOTS_PER_WEEK,
    blanked,
    collect_sorted,
    readings,
    slot_table,
    weather,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *sort_cols, **tables: collect_sorted(
        find_jobs()[job](spark, write_data_dir(tmp_path, **tables)), *sort_cols
    )


def make_masks(*gaps: tuple[int, int]) -> pd.DataFrame:
    starts, sizes = np.array(gaps).T
    gap_columns = {
        "start_ts": MONDAY + pd.Series(starts) * QUARTER_HOUR,
        "gap_size": sizes.astype("int32"),
    }
    return pd.DataFrame({"mask_id": range(len(gaps)), "zone_id": 1, **gap_columns})


def forecast(start_slot: int, values: list[float]) -> pd.DataFrame:
    pdf = readings(1, values, MONDAY + start_slot * QUARTER_HOUR)
    return pdf.rename(columns={LOAD: "load_forecast"}).assign(issued_at=MONDAY)


def slots(timestamps: pd.Series) -> list:
    return ((timestamps - MONDAY) / QUARTER_HOUR).tolist()


# Loads are the squares 0 to 36, plus a reading of 10 exactly one week after the 1. The first mask covers 1, 4 and 9,
# with 0 before it and 16, 25 after: linear interpolation gives 4, 8, 12 and nearest-neighbor gives 0, 0, 16.
# The other masks lack context: the second has no preceding slot and the third has only one of two following slots.
SQUARE_LOAD_TABLES = {
    "load_readings": [
        readings(1, np.arange(7) ** 2),
        readings(1, [10], MONDAY + (SLOTS_PER_WEEK + 1) * QUARTER_HOUR),
    ],
    "gap_masks": make_masks((1, 3), (0, 2), (4, 2)),
}


def test_backtest_computes_mae_on_masked_slots(run):
    result = run("backtest_hidden_slots", "method", **SQUARE_LOAD_TABLES)
    assert result["method"].tolist() == ["linear", "nearest", "profile", "quadratic"]
    assert result["scored"].tolist() == [3, 3, 1, 3]
    assert_allclose(result["mae"], [10 / 3, 12 / 3, 9, 0], atol=1e-9)


def test_backtest_computes_mae_over_full_window(run):
    assert_allclose(
        run("backtest_planned_gaps", "method", **SQUARE_LOAD_TABLES)["mae"],
        [10 / 6, 12 / 6, 4.5 / 6, 0],
        atol=1e-9,
    )


def test_classical_trend_is_weekly_moving_average_with_half_weight_endpoints(run):
    loads = np.zeros(3 * SLOTS_PER_WEEK)
    loads[1000] = 2 * SLOTS_PER_WEEK
    result = run(
        "decompose_classical",
        TS,
        load_readings=[readings(1, [nan, *loads]), readings(2, np.ones(1343))],
    )
    assert_allclose(
        result["trend"],
        [nan] * 336 + [0] * 328 + [1] + [2] * 671 + [1] + [0] * 343 + [nan] * 336,
    )
    # Each phase has two detrended values: 1344 - 2 and 0 at the spike's phase, and a pair summing to -2 elsewhere.
    assert_allclose(
        result["seasonal"],
        np.where(
            np.arange(3 * SLOTS_PER_WEEK) % SLOTS_PER_WEEK == 1000 - SLOTS_PER_WEEK,
            671,
            -1,
        ),
    )
    assert result["resid"][1000] == pytest.approx(671)


def test_mask_audit_accounts_for_every_planned_slot(run):
    tables = {"load_readings": readings(1, blanked(np.ones(2890), (2878, 2)))}
    result = run(
        "mask_count_audit",
        "zone_id",
        gap_masks=make_masks((2877, 5), (2881, 2), (2889, 3), (-1, 2)),
        **tables
    )
    assert result.values.tolist() == [[1, 12, 1, 3, 3, 1, 4]]


def test_masks_collide_when_overlapping_or_adjacent_to_any_earlier_mask(run):
    result = run(
        "overlapping_masks",
        "mask_id",
        gap_masks=make_masks((0, 10), (2, 3), (8, 4), (12, 1), (14, 1)),
    )
    assert_allclose(slots(result["earlier_end"]), [nan, 10, 10, 12, 13])
    assert result["collides"].tolist() == [False, True, True, True, False]
    assert result["shared_slots"].tolist() == [0, 3, 2, 0, 0]


def test_last_week_backtest_scores_ten_folds_against_previous_week(run):
    result = run(
        "last_week_backtest",
        "fold",
        load_readings=[readings(1, np.arange(750)), readings(2, np.ones(10))],
    )
    assert slots(result["test_start"]) == list(range(70, 750, 68))
    assert result["scored"].tolist() == [0] * 8 + [10, 68]
    assert_allclose(result["mae"], [nan] * 8 + [672, 672])
    assert result["mape"][8] == pytest.approx(np.mean(672 / np.arange(672, 682)))


def test_spliced_forecast_is_smoothed_with_one_actual_before_and_two_after(run):
    actuals = readings(1, [99, 6, 99, 99, 99, nan, 16, 99])
    result = run(
        "smooth_spliced_forecast",
        TS,
        load_readings=actuals,
        load_forecasts=forecast(2, [0, nan, 9]),
    )
    assert slots(result[TS]) == [1, 2, 4, 6]
    assert result["origin"].tolist() == ["actual", "forecast", "forecast", "actual"]
    assert_allclose(result["smoothed"], [6, 3 / 1.5, 10.5 / 1.75, 21.25 / 1.875])


def test_forecast_vs_actual_covers_four_full_days(run):
    tables = {
        "load_readings": readings(1, np.arange(700)),
        "load_forecasts": forecast(478, [480, 470, nan]),
    }
    result = run("forecast_vs_actual", TS, **tables)
    assert slots(result[TS]) == list(range(192, 576))
    assert result["error"].dropna().to_dict() == {478 - 192: 2, 479 - 192: -9}


def test_time_series_folds_respect_test_size_and_gap(spark):
    series = OrderedRows.by_slot(
        slot_table(spark, {1: np.ones(12), 2: np.ones(9)}, 0), ["zone_id"]
    )
    folds = collect_sorted(
        time_series_folds(series, folds=3, test_size=2, gap=3), "fold"
    )
    assert folds.values.tolist() == [
        [1, 1, 3, 2, 2, 6, 7],
        [1, 2, 5, 2, 4, 8, 9],
        [1, 3, 7, 2, 6, 10, 11],
    ]


@pytest.mark.parametrize("most_broadcast", [1, 10])
def test_join_lookup_returns_same_rows_for_broadcast_and_salted_joins(
    spark, most_broadcast
):
    df = spark.range(9).selectExpr("id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 5 AS name")
    result = collect_sorted(join_lookup(df, lookup_df, ["key"], most_broadcast), "key")
    assert_allclose(result["name"], np.repeat([5, 6, nan], 3))
