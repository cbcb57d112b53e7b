"""Test model-based gap imputation and the experiments that compare imputation methods."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loadloom.columns import SLOT, ZONE
from loadloom.operators.anchors import sample_anchors
from loadloom.operators.gaps import find_gap_runs
from loadloom.plans import gap_trials
from loadloom.sources.job_folder import JobFolder
from tests.builders import (
    MONDAY,
    QUARTER_HOUR,
    SLOTS_PER_WEEK,
    blanked,
    collect_sorted,
    write_messy_data_dir,
    readings,
    seasonal_load,
)


def slot_offsets(timestamps: pd.Series) -> np.ndarray:
    return ((timestamps - MONDAY) // QUARTER_HOUR).to_numpy()


def weekly_mean_profile(loads: np.ndarray) -> np.ndarray:
    return (
        pd.Series(loads)
        .groupby(np.arange(len(loads)) % SLOTS_PER_WEEK)
        .transform("mean")
        .round(2)
        .to_numpy()
    )


def test_gap_routing_evaluation_does_not_leak_masked_loads(spark, tmp_path):
    truth = seasonal_load(6000, noise=0.01)
    bands = {"short": (2879, 11), "middle": (3500, 100), "long": (4500, 200)}
    mask_spans = [(2870, 20), (3500, 60), (3540, 60), (4500, 200)]
    masks = pd.DataFrame(
        [
            (mask_id, 1, MONDAY + start * QUARTER_HOUR, size)
            for mask_id, (start, size) in enumerate(mask_spans)
        ],
        columns=["mask_id", "zone_id", "start_ts", "gap_size"],
    ).astype({"gap_size": "int32"})
    data_dir = write_messy_data_dir(
        tmp_path, load_readings=readings(1, truth), gap_masks=masks
    )
    result = collect_sorted(
        gap_trials.evaluate_gap_routing(spark, data_dir), "band"
    ).set_index("band")

    observed = blanked(truth, *bands.values())
    linear_errors = np.abs(pd.Series(observed).interpolate() - truth)
    for band, (start, length) in bands.items():
        assert result["slots"][band] == length
        assert result["linear_mae"][band] == pytest.approx(
            linear_errors[start : start + length].mean()
        )
    assert result["routed_mae"]["short"] == result["linear_mae"]["short"]
    assert result["routed_mae"]["middle"] < result["linear_mae"]["middle"] / 5
    assert result["routed_mae"]["long"] == pytest.approx(
        np.abs(weekly_mean_profile(observed) - truth)[4500:4700].mean()
    )


def test_anchors_are_distinct_uniform_and_independent_of_other_series(spark):
    bounds = spark.range(400).selectExpr(
        "id AS zone_id", "1000L AS first_slot", "1000 + 95 + id AS last_slot"
    )
    anchors = collect_sorted(
        sample_anchors(bounds, ZONE, before=1, after=95), *ZONE, "trial"
    )
    rank = anchors[SLOT] - 1000

    assert anchors.groupby("zone_id")[SLOT].nunique().to_dict() == {
        zone: min(zone, 24) for zone in range(1, 400)
    }
    assert rank.between(1, anchors["candidates"]).all()
    assert ((rank - 0.5) / anchors["candidates"]).mean() == pytest.approx(
        0.5, abs=1 / np.sqrt(len(anchors))
    )
    single_zone_anchors = collect_sorted(
        sample_anchors(bounds.where("zone_id = 399").repartition(2), ZONE, 1, 95),
        "trial",
    )
    assert single_zone_anchors[SLOT].tolist() == anchors[SLOT][-24:].tolist()


STUDY_LOADS = blanked(seasonal_load(2700, noise=0.02), (100, 10), (1900, 1))


@pytest.fixture(scope="module")
def study_folder(spark, tmp_path_factory) -> JobFolder:
    return JobFolder(spark, str(tmp_path_factory.mktemp("study")))


@pytest.fixture(scope="module")
def trials(spark, tmp_path_factory, study_folder) -> pd.DataFrame:
    one_anchor_short = readings(2, seasonal_load(1344 + 476 + 23))
    data_dir = write_messy_data_dir(
        tmp_path_factory.mktemp("data"),
        load_readings=[readings(1, STUDY_LOADS), one_anchor_short],
    )
    return collect_sorted(
        gap_trials.imputation_study(spark, data_dir, study_folder.path),
        "trial",
        "n",
        "method",
    )


def test_all_gap_sizes_use_the_same_gap_free_anchors(trials):
    assert len(trials) == 24 * 40 * 8 and set(trials["zone_id"]) == {1}
    anchors = slot_offsets(trials.drop_duplicates(["trial", "anchor_ts"])["anchor_ts"])
    assert len(set(anchors)) == len(anchors) == 24
    assert all(
        anchor >= 1354
        and np.isfinite(STUDY_LOADS[anchor - 1 : anchor + 477]).sum() == 478
        for anchor in anchors
    )


def test_study_writes_both_csv_exports_and_summary_table(trials, study_folder):
    for table_name, sizes in gap_trials.STUDY_SIZES.items():
        files = Path(study_folder.csv_table(table_name).locations()[0]).glob("*.csv")
        exported = pd.concat(rows for rows in map(pd.read_csv, files) if len(rows))
        assert list(exported) == list(trials) and set(exported["n"]) == set(sizes)
    summary = collect_sorted(study_folder.table("method_summary").read(), "n", "method")
    expected = trials.groupby(["n", "method"])["mae"].agg(["mean", "std"])
    assert_allclose(summary[["mae_mean", "mae_std"]], expected, atol=0.00051)
