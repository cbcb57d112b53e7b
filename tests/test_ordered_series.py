"""Test that operators that split a series into blocks or tiles match the result on the unsplit series."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from loadloom.columns import LOAD, SLOT, TS, ZONE
from loadloom.operators import gaps, grid, points
from loadloom.operators.intervals import merge_intervals
from loadloom.operators.ordered import BLOCK, OrderedRows
from loadloom.operators.smoothing import ewm_smooth
from loadloom.operators.splits import time_series_folds
from loadloom.operators.tiles import MIN_TILE_SIZE
from tests.builders import (
    TILE_BOUNDARY,
    to_spark,
    blanked,
    collect_sorted,
    readings,
    seasonal_load,
    slot_table,
)

_ = float("nan")
LOADS = blanked(
    seasonal_load(900, noise=0.1), (0, 2), (95, 3), (200, 450), (651, 20), (895, 5)
)


def make_ordered_rows(spark, rows: pd.DataFrame, max_unsplit_rows: int) -> OrderedRows:
    deduplicate = partial(points.point_means, keys=ZONE, value=LOAD)
    return OrderedRows.by_size(
        to_spark(spark, rows), ZONE, [TS], deduplicate, max_unsplit_rows
    )


@pytest.fixture(scope="module")
def skewed(spark) -> OrderedRows:
    """Return two zones with the same loads. Zone 2 has three copies of each reading, all within one second."""
    return make_ordered_rows(
        spark,
        pd.concat([readings(1, LOADS), *[readings(2, LOADS, step="1ms")] * 3]),
        len(LOADS),
    )


def make_single_row_blocks(spark, loads) -> OrderedRows:
    rows = readings(1, loads).assign(slot=np.arange(len(loads)) * MIN_TILE_SIZE)
    return OrderedRows.by_slot(to_spark(spark, rows), ZONE)


def test_only_oversized_series_is_split_into_blocks(skewed):
    block_sizes = collect_sorted(skewed.blocked.groupBy(*ZONE, BLOCK).count(), BLOCK)
    assert (
        set(block_sizes["zone_id"]) == {2}
        and block_sizes["count"].max() < len(LOADS) / 2
    )


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (points.forward_fill, "filled", pd.Series.ffill),
        (points.interpolate_linear, "filled", pd.Series.interpolate),
        (points.difference, "diff_load_actual", pd.Series.diff),
        (
            lambda *args: points.difference(*args, periods=96),
            "diff_load_actual",
            lambda loads: loads.diff(96),
        ),
        (
            lambda *args: ewm_smooth(*args, {"mean": 0.25}),
            "mean",
            lambda loads: loads.ewm(alpha=0.25).mean(),
        ),
    ],
    ids=[
        "forward fill",
        "linear",
        "difference",
        "daily difference",
        "exponential mean",
    ],
)
def test_point_operators_match_pandas(skewed, operator, column, expected):
    result = collect_sorted(operator(skewed, LOAD), *ZONE, TS)
    assert_allclose(result[column], np.tile(expected(pd.Series(LOADS)), 2))


@pytest.mark.parametrize(
    ("operator", "loads", "expected"),
    [
        (
            points.interpolate_nearest,
            [_, 10, _, _, _, 50, _],
            [_, 10, 10, 10, 50, 50, _],
        ),
        (
            points.interpolate_quadratic,
            [_, 0, _, _, 9, _, 25, _],
            [_, 0, 1, 4, 9, 17, 25, 25],
        ),
    ],
)
def test_interpolation_uses_known_points_from_other_blocks(
    spark, operator, loads, expected
):
    assert_allclose(
        collect_sorted(operator(make_single_row_blocks(spark, loads), LOAD), TS)[
            "filled"
        ],
        expected,
    )


def test_folds_use_expanding_window_up_to_series_end(spark):
    folds = collect_sorted(
        time_series_folds(make_single_row_blocks(spark, range(9)), folds=3), "fold"
    )
    assert folds[["train_rows", "test_rows"]].values.tolist() == [
        [3, 2],
        [5, 2],
        [7, 2],
    ]
    assert (folds["train_end"] < folds["test_start"]).all()


def test_finds_gaps_across_tile_boundaries(spark):
    """Check every null pattern over six slots placed around two tile boundaries with an empty tile in between."""
    slot_ids = TILE_BOUNDARY + np.array(
        [-3, -1, 0, 2, 2 * MIN_TILE_SIZE, 2 * MIN_TILE_SIZE + 1]
    )
    rows, expected = [], []
    for zone in range(2 ** len(slot_ids)):
        known_slots = [
            int(slot) for bit, slot in enumerate(slot_ids) if zone >> bit & 1
        ]
        rows += [
            (zone, int(slot), float(slot) if slot in known_slots else None)
            for slot in slot_ids
        ]
        gap_bounds = [slot_ids[0] - 1, *known_slots, slot_ids[-1] + 1]
        for before, after in zip(gap_bounds, gap_bounds[1:]):
            adjacent_loads = [
                bound if bound in known_slots else _ for bound in (before, after)
            ]
            expected += [(zone, before + 1, after - before - 1, *adjacent_loads)] * int(
                after - before > 1
            )
    slots = spark.createDataFrame(rows, "zone_id long, slot long, load_actual double")
    np.testing.assert_array_equal(
        collect_sorted(gaps.find_gap_runs(slots, ZONE, LOAD), *ZONE, "gap_start"),
        expected,
    )


def test_histogram_bins_gap_lengths(spark):
    runs = gaps.find_gap_runs(slot_table(spark, {1: LOADS}), ZONE, LOAD)
    bins = collect_sorted(gaps.gap_length_histogram(runs, ZONE, bin_width=10), "length")
    assert bins.values.tolist() == [[0, 3, 1, 10], [20, 1, 1, 20], [450, 1, 1, 450]]


def test_upsample_yields_four_slots_per_hour_except_the_last(spark):
    slots = slot_table(
        spark, {1: [_, _, 1, 3, *[_] * 4, 10, 10, 10, 10]}, TILE_BOUNDARY - 4
    )
    hourly = grid.downsample(
        slots.withColumn("first", col(LOAD)), ZONE, means=[LOAD], firsts=["first"]
    )
    result = collect_sorted(
        grid.upsample(hourly, ZONE, interpolate=[LOAD], carry=["first"]), SLOT
    )
    assert_allclose(result[LOAD], range(2, 11))
    assert_allclose(result["first"], [1, 1, 1, 1, _, _, _, _, 10])


def test_merges_intervals_across_tiles_and_small_gaps(spark):
    distant_slot = 3 * MIN_TILE_SIZE
    spans = [
        (0, 2),
        (0, 5),
        (7, 8),
        (11, distant_slot),
        (MIN_TILE_SIZE, MIN_TILE_SIZE + 1),
        (distant_slot + 2, distant_slot + 2),
    ]
    intervals = spark.createDataFrame(
        [(1, *span) for span in spans], "zone_id long, first long, last long"
    )
    merged = merge_intervals(intervals, ZONE, min_hole=2).orderBy("first").collect()
    assert [tuple(row) for row in merged] == [
        (1, 0, 8, 11),
        (1, 11, distant_slot + 2, None),
    ]
