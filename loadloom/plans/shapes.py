"""Daily load profiles and shapes by zone, country, weather regime and cluster."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import COUNTRY, DATASET_COUNTRY, DAY, LOAD, TEMPERATURE, ZONE
from loadloom.functions.weather import REGIME, degree_day_flags
from loadloom.operators import clustering, splits
from loadloom.operators.gaps import drop_null_values
from loadloom.operators.grid import downsample, join_on_slots, with_slots
from loadloom.operators.panel import filter_series, shift_series_clock
from loadloom.operators.quality import check_row_count
from loadloom.operators.shapes import (
    HOUR_COLUMNS,
    complete_days,
    hourly_pivot,
    load_shape,
)
from loadloom.plans.deliveries import trimmed_loads
from loadloom.plans.feeds import CLOCK_OFFSETS
from loadloom.plans.inputs import STUDY_PERIOD, Inputs
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import materialize
from loadloom.sources.wide_files import take_delivery


def day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot load into 24 hourly sums per zone and day, excluding days with a missing hour."""
    return hourly_pivot(Inputs(spark, data_dir).by_zone().slots(), ZONE, LOAD)


def _regime_profiles(inputs: Inputs) -> DataFrame:
    weather_df = inputs.weather(TEMPERATURE).withColumns(degree_day_flags(TEMPERATURE))
    hourly_df = join_on_slots(
        downsample(inputs.slots(), ZONE, [LOAD]), weather_df, ZONE, "inner"
    )
    return hourly_pivot(hourly_df, [*ZONE, *REGIME], LOAD)


def regime_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean loads for zone-days that fall entirely in the heating or entirely in the cooling regime."""
    return _regime_profiles(Inputs(spark, data_dir)).select(
        *ZONE, DAY, *REGIME, *HOUR_COLUMNS
    )


def degree_day_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's normalised mean daily profile per heating and cooling regime over the study period."""
    return load_shape(
        _regime_profiles(Inputs(spark, data_dir, STUDY_PERIOD)), [*ZONE, *REGIME]
    )


def country_load_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each country's normalised mean daily profile from the wide load files; store the clock-adjusted panel."""
    job_folder = JobFolder(spark, output_dir)
    panel_df = trimmed_loads(take_delivery(job_folder, data_dir, "load_wide"))
    adjusted_df = job_folder.table("clock_adjusted_panel").replace(
        shift_series_clock(panel_df, COUNTRY, CLOCK_OFFSETS),
        verify=lambda written_df: check_row_count(
            "Clock shift", panel_df.count(), written_df.count()
        ),
    )
    return load_shape(
        hourly_pivot(with_slots(adjusted_df), DATASET_COUNTRY, LOAD), DATASET_COUNTRY
    )


def holdout_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-days with a complete profile, marking the last seven dates as holdout for cluster validation."""
    return splits.holdout_last_days(
        complete_days(drop_null_values(Inputs(spark, data_dir).readings(), LOAD), ZONE)
    )


def _split_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the daily profiles into training and holdout sets."""
    profiles_df = materialize(
        splits.holdout_last_days(materialize(day_profiles(spark, data_dir)))
    )
    return profiles_df.filter("split = 'train'").drop("split"), profiles_df.filter(
        "split = 'holdout'"
    ).drop("split")


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training profiles hierarchically and label each zone-day for cuts of two to six clusters."""
    train_df, _ = _split_profiles(spark, data_dir)
    return clustering.cluster_load_shapes(train_df, [*ZONE, DAY]).drop(*HOUR_COLUMNS)


def cluster_shares_and_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's share of the profiles and its normalised shape, excluding zones with a clock offset."""
    with_country_df = Inputs(spark, data_dir).with_country(
        _split_profiles(spark, data_dir)[0]
    )
    profiles_df = materialize(
        filter_series(with_country_df, COUNTRY, exclude=list(CLOCK_OFFSETS))
    )
    return clustering.summarize_clusters(
        clustering.cluster_load_shapes(profiles_df, [*ZONE, DAY])
    )


def assign_holdout_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each holdout profile to its nearest stored centroid in every cut, to validate the clusters on unseen days.

    Centroids and cluster sizes are stored in the ``cluster_centres`` stage, so later runs assign new days without refitting.
    """
    train_df, holdout_df = _split_profiles(spark, data_dir)
    centroids_df = JobFolder(spark, output_dir).stage(
        "cluster_centres",
        lambda: clustering.cluster_centres(
            clustering.cluster_load_shapes(train_df, [*ZONE, DAY])
        ),
    )
    return clustering.assign_nearest_clusters(holdout_df, centroids_df).drop(
        *HOUR_COLUMNS
    )
