"""Accessors for the raw and preprocessed input tables that jobs read from a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.columns import COUNTRY, LOAD, SLOT, WEATHER_MEASURES, ZONE
from loadloom.functions.clock import timestamp_to_slot
from loadloom.operators.evaluation import deduplicate_forecasts
from loadloom.operators.gaps import GAP_LENGTH, GAP_START
from loadloom.operators.grid import (
    dense_grid,
    hourly_means,
    reading_bounds,
    slot_means,
    slot_presence,
    sort_based_means,
)
from loadloom.operators.layout import SeriesLayout
from loadloom.operators.ordered import OrderedRows
from loadloom.operators.panel import filter_series, filter_time_range
from loadloom.operators.points import ordered_points
from loadloom.operators.salting import join_lookup
from loadloom.session import read_with_small_partitions
from loadloom.sources.files import Folder
from loadloom.sources.holidays import national_holidays
from loadloom.sources.tables import read_table

Period = tuple[datetime | None, datetime | None]

# Start and end timestamps, both inclusive, of the datasets used for modelling.
STUDY_PERIOD: Period = (datetime(2015, 1, 1), datetime(2019, 4, 30))


@dataclass(frozen=True)
class Scope:
    """A job's filter on ``series`` (zone ids, or countries for wide files) and ``period``. Defaults to all data."""

    series: tuple | None = None
    period: Period = (None, None)

    def keep(self, readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter readings to this scope. The last column in ``keys`` identifies the series."""
        return filter_series(
            filter_time_range(readings_df, *self.period), keys[-1], self.series
        )

    def inputs(self, spark: SparkSession, data_dir: str) -> "Inputs":
        """Return the long-format feeds filtered to this scope."""
        return Inputs(spark, data_dir, self.period, self.series)


@dataclass(frozen=True)
class Inputs:
    """Lazy views of a data folder. ``period`` and ``zones`` filter the load and weather readings."""

    spark: SparkSession
    data_dir: str
    period: Period = (None, None)
    zones: tuple[int, ...] | None = None
    layout: SeriesLayout = SeriesLayout(ZONE)

    def by_zone(self, copies: int = 1) -> "Inputs":
        """Return inputs sized for per-zone work on ``copies`` copies of each zone, so large feeds shuffle only once."""
        return replace(
            self, layout=SeriesLayout.sized_for(self.readings(), ZONE, copies)
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table without filtering."""
        return read_table(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        """Return the raw load readings."""
        return self._bounded("load_readings")

    def slots(self) -> DataFrame:
        """Return the mean load per zone for each 15-minute slot that has readings."""
        return self.layout.reduce(
            self.readings(),
            lambda df: slot_means(df, ZONE, LOAD).drop("readings"),
            combine_placed=lambda df: sort_based_means(
                df.withColumn(SLOT, timestamp_to_slot()), ZONE, SLOT, LOAD
            ),
        )

    def presence(self) -> DataFrame:
        """Return a variant of :meth:`slots` for jobs that only check whether a load value is present."""
        return slot_presence(self.readings(), ZONE, LOAD)

    def bounds(self) -> DataFrame:
        """Return each zone's first and last slot."""
        return reading_bounds(self.readings(), ZONE)

    def grid(self) -> DataFrame:
        """Return each zone's load on a dense 15-minute grid from its first reading to its last."""
        return dense_grid(self.slots(), ZONE, tasks=self.layout.tasks)

    def points(self) -> OrderedRows:
        """Return each zone's load per exact reading timestamp, in time order."""
        readings_df = read_with_small_partitions(
            self.spark, lambda session: replace(self, spark=session).readings()
        )
        return ordered_points(readings_df, ZONE, LOAD)

    def weather_readings(self) -> DataFrame:
        """Return the raw weather readings."""
        return self._bounded("weather_readings")

    def weather(self, *measures: str) -> DataFrame:
        """Return the mean of ``measures`` (all by default) per zone for each hour that has readings."""
        measures = measures or WEATHER_MEASURES
        return self.layout.reduce(
            self.weather_readings(), lambda df: hourly_means(df, ZONE, measures)
        )

    def forecasts(self) -> DataFrame:
        """Return the published forecasts, deduplicated to one row per forecast and slot."""
        return deduplicate_forecasts(self.table("load_forecasts"), ZONE)

    def planned_gaps(self) -> DataFrame:
        """Return each mask as a gap start slot and length, with its ``mask_id``."""
        start = timestamp_to_slot("start_ts").alias(GAP_START)
        length = col("gap_size").cast("long").alias(GAP_LENGTH)
        return self.table("gap_masks").select("mask_id", *ZONE, start, length)

    def holidays(self) -> DataFrame:
        """Return the data folder's holiday calendar, falling back to the built-in one."""
        if Folder(self.spark, f"{self.data_dir}/holiday_calendar.parquet").exists():
            return self.table("holiday_calendar")
        return national_holidays(self.spark)

    def with_country(self, df: DataFrame, unlisted: str | None = None) -> DataFrame:
        """Add each zone's ``country``, defaulting to ``unlisted`` for zones missing from the lookup table."""
        joined_df = join_lookup(df, self.table("grid_zones"), ZONE)
        return joined_df if unlisted is None else joined_df.fillna({COUNTRY: unlisted})

    def _bounded(self, name: str) -> DataFrame:
        return Scope(self.zones, self.period).keep(self.table(name), ZONE)
