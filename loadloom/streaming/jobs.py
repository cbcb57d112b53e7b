"""Streaming jobs. Each resumes from the checkpoint in ``output_dir``, processes the new files and stops.

Schedule a job to keep ingesting a feed directory. The first run backfills the full history in batches.
"""

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import TS, ZONE
from loadloom.operators.evaluation import get_latest_forecasts
from loadloom.plans.inputs import Inputs
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import materialize
from loadloom.streaming.feeds import read_feed_stream, read_wide_stream
from loadloom.streaming.live_tables import (
    CountryLoads,
    DailyForecastError,
    GapAlerts,
    HourlyLoad,
    LatestReadings,
    LoadWithWeather,
)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the most recently received value of each reading in the load feed."""
    folder = JobFolder(spark, output_dir)
    return LatestReadings(folder).catch_up(
        read_feed_stream(folder, data_dir, "load_readings")
    )


def stream_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the load feed to hourly load per zone, recomputing hours that receive late readings."""
    folder = JobFolder(spark, output_dir)
    return HourlyLoad(folder).catch_up(
        read_feed_stream(folder, data_dir, "load_readings")
    )


def stream_gap_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gaps too long to interpolate that remain after processing the entire load feed."""
    folder = JobFolder(spark, output_dir)
    return GapAlerts(folder).catch_up(
        read_feed_stream(folder, data_dir, "load_readings")
    )


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each zone's daily error against the latest forecast published in time, as actual readings arrive."""
    folder = JobFolder(spark, output_dir)
    predictions = materialize(
        get_latest_forecasts(Inputs(spark, data_dir).forecasts(), ZONE)
    )
    return DailyForecastError(folder, predictions).catch_up(
        read_feed_stream(folder, data_dir, "load_readings")
    )


def stream_load_weather_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each distinct load reading to the weather for its hour, regardless of which feed arrives first."""
    folder = JobFolder(spark, output_dir)
    load_stream = read_feed_stream(folder, data_dir, "load_readings")
    weather_stream = read_feed_stream(folder, data_dir, "weather_readings", arrival=TS)
    return LoadWithWeather(folder).catch_up(
        LoadWithWeather.combine(load_stream, weather_stream)
    )


def stream_wide_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append country loads from wide CSV files to a long-format table, exactly once, as the files land."""
    folder = JobFolder(spark, output_dir)
    return CountryLoads(folder).catch_up(
        read_wide_stream(folder, data_dir, "load_wide")
    )
