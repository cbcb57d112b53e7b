"""Data quality checks on the long-format feeds: missing values, gaps and coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, trunc

from loadloom.columns import COUNTRY, LOAD, SLOT, TS, WEATHER_MEASURES, ZONE
from loadloom.functions.clock import SLOTS_PER_HOUR, floor_slot, timestamp_to_slot
from loadloom.operators import gaps, panel, points, quality
from loadloom.operators.grid import with_timestamps
from loadloom.plans.inputs import Inputs


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, missing values and zones with missing values per country and variable."""
    inputs = Inputs(spark, data_dir)
    load_counts_df = quality.null_counts(inputs.readings(), ZONE, [LOAD])
    weather_counts_df = quality.null_counts(
        inputs.weather_readings(), ZONE, WEATHER_MEASURES
    )
    zone_counts_df = inputs.with_country(
        load_counts_df.unionByName(weather_counts_df), unlisted="unknown"
    )
    return zone_counts_df.groupBy(COUNTRY, "variable").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing").alias("missing"),
        count_if(col("missing") > 0).alias("zones_affected"),
    )


def unmatched_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours for which a zone has load but no weather, or weather but no load."""
    inputs = Inputs(spark, data_dir)
    hour_slot = floor_slot(timestamp_to_slot(), SLOTS_PER_HOUR)
    feeds = {
        "load": inputs.readings().withColumn(SLOT, hour_slot),
        "weather": inputs.weather_readings().withColumn(SLOT, hour_slot),
    }
    return with_timestamps(panel.unmatched_timestamps(feeds, [*ZONE, SLOT]), "hour_ts")


def series_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two and last two points of each load series."""
    edges_df = points.series_edges(
        points.point_means(Inputs(spark, data_dir).readings(), ZONE, LOAD),
        ZONE,
        count=2,
    )
    return edges_df.select(*ZONE, "edge", "edge_rank", TS, LOAD)


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and length of each run of slots without load, whether from absent rows or missing values."""
    return gaps.find_gaps(Inputs(spark, data_dir).presence(), ZONE, LOAD)


def gap_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps by length to show which imputation methods are relevant."""
    gaps_df = gaps.find_gap_runs(Inputs(spark, data_dir).presence(), ZONE, LOAD)
    return gaps.gap_length_histogram(gaps_df, ZONE).withColumnRenamed("series", "zones")


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the base, median and peak load per zone and month in one pass over the raw feed."""
    readings_df = gaps.drop_null_values(Inputs(spark, data_dir).readings(), LOAD)
    return readings_df.groupBy(
        *ZONE, trunc(to_date(TS), "month").alias("month_start")
    ).agg(
        count("*").alias("readings"),
        *quality.approx_quantiles(LOAD, {"p01": 0.01, "p50": 0.5, "p99": 0.99})
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily count of distinct zones and zone-slot pairs with load, without deduplicating first."""
    readings_df = gaps.drop_null_values(Inputs(spark, data_dir).readings(), LOAD)
    return quality.approx_daily_coverage(readings_df, ZONE).withColumnRenamed(
        "approx_series", "approx_zones"
    )
