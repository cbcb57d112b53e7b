"""Test clustering of daily load profiles against exact Ward clustering."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loadloom.columns import DAY, ZONE
from loadloom.kernels.ward import ward_cuts
from loadloom.operators.clustering import CLUSTER_COUNTS, label_column_name
from loadloom.plans.shapes import (
    assign_holdout_profiles,
    cluster_load_shapes,
    cluster_shares_and_shapes,
)
from tests import textbook
from tests.builders import collect_sorted, write_messy_data_dir, readings

HOLDOUT_READINGS = readings(9, np.ones(7 * 24), "2030-01-01", "h")


def random_profiles(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.lognormal(5, 0.5, (count, 1)) * rng.normal(1, 0.1, (count, 24))


def hourly_readings(zone: int, profiles: np.ndarray) -> pd.DataFrame:
    return readings(zone, profiles.ravel(), step="h")


@pytest.fixture
def labels_of(spark, tmp_path):
    def cluster_profiles(profiles: np.ndarray) -> dict[int, np.ndarray]:
        data_dir = write_messy_data_dir(
            tmp_path, load_readings=[hourly_readings(1, profiles), HOLDOUT_READINGS]
        )
        result = collect_sorted(cluster_load_shapes(spark, data_dir), *ZONE, DAY)
        return {
            count: result[label_column_name(count)].to_numpy()
            for count in CLUSTER_COUNTS
        }

    return cluster_profiles


def test_small_input_matches_exact_ward_clustering(labels_of):
    profiles = random_profiles(25)
    expected = textbook.ward_partitions(profiles)
    for count, labels in labels_of(profiles).items():
        ranked_clusters = sorted(
            expected[count], key=lambda members: (-len(members), min(members))
        )
        assert [
            set(np.flatnonzero(labels == label)) for label in range(count)
        ] == ranked_clusters


def test_large_input_yields_nested_clusters_with_inertia_close_to_exact_ward(labels_of):
    profiles = random_profiles(2500)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            textbook.within_cluster_sum_of_squares(profiles[labels == label])
            for label in np.unique(labels)
        )

    actual = labels_of(profiles)
    exact = ward_cuts(profiles, np.ones(len(profiles)), CLUSTER_COUNTS)
    assert all(
        compute_inertia(actual[count]) <= 1.25 * compute_inertia(exact[count])
        for count in CLUSTER_COUNTS
    )
    assert all(
        len(set(zip(actual[coarse_k], actual[fine_k]))) == fine_k
        for coarse_k, fine_k in pairwise(CLUSTER_COUNTS)
    )


def test_duplicate_profiles_share_a_cluster(labels_of):
    assert all(
        labels.tolist() == [1, 0, 0, 1, 0]
        for labels in labels_of(random_profiles(2)[[0, 1, 1, 0, 1]]).values()
    )


def test_returns_no_labels_when_all_days_are_held_out(labels_of):
    assert not len(labels_of(random_profiles(0))[2])


def test_cluster_summary_reconciles_with_profiles_excluding_luxembourg(spark, tmp_path):
    profiles = np.vstack([random_profiles(29), np.full(24, 9000.0)])
    zone_readings = [
        hourly_readings(1, profiles[:10]),
        hourly_readings(2, profiles[10:]),
        hourly_readings(3, profiles),
        HOLDOUT_READINGS,
    ]
    grid_zones = pd.DataFrame({"zone_id": [1, 3, 9], "country": ["DE", "LU", "LU"]})
    data_dir = write_messy_data_dir(
        tmp_path, load_readings=zone_readings, grid_zones=grid_zones
    )
    result = collect_sorted(
        cluster_shares_and_shapes(spark, data_dir), "k", "cluster", "hour"
    )

    assert len(result) == 24 * sum(CLUSTER_COUNTS) and set(
        result["total_profiles"]
    ) == {30}
    assert_allclose(result["percent"], (result["profiles"] / 0.3).round(2))
    weighted_mean = (
        (result["profiles"] * result["mean_load"] / 30)
        .groupby([result["k"], result["hour"]])
        .sum()
    )
    assert_allclose(
        weighted_mean, np.tile(profiles.mean(axis=0), len(CLUSTER_COUNTS)), atol=0.01
    )
    assert result["value"].isna().equals(result["mean_load"] == 9000)


def test_assigns_holdout_days_to_nearest_training_centroid(spark, tmp_path, labels_of):
    profiles = random_profiles(30)
    holdout = random_profiles(7)
    labels = labels_of(profiles)
    data_dir = write_messy_data_dir(
        tmp_path / "later",
        load_readings=hourly_readings(1, np.vstack([profiles, holdout])),
    )
    result = collect_sorted(assign_holdout_profiles(spark, data_dir), "k", DAY)

    assert result["train_profiles"].tolist() == [30] * 7 * len(CLUSTER_COUNTS)
    for count, rows in result.groupby("k"):
        centroids = np.array(
            [profiles[labels[count] == label].mean(axis=0) for label in range(count)]
        )
        distances = np.linalg.norm(holdout[:, None] - centroids, axis=2)
        assert rows["cluster"].tolist() == distances.argmin(axis=1).tolist()
        assert_allclose(rows["distance"], distances.min(axis=1))
        assert_allclose(np.stack(rows["centre"]), centroids[rows["cluster"]])


def test_holdout_assignment_is_empty_without_training_days(spark, tmp_path):
    assert assign_holdout_profiles(
        spark, write_messy_data_dir(tmp_path, load_readings=HOLDOUT_READINGS)
    ).isEmpty()
