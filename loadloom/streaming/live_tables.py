"""Stored tables maintained by streaming queries."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from loadloom.columns import DATASET, DAY, LOAD, SLOT, TS, WEATHER_MEASURES, ZONE
from loadloom.functions.clock import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    floor_slot,
    slot_date,
    timestamp_to_slot,
    slot_to_timestamp,
)
from loadloom.operators.evaluation import FORECAST, forecast_metrics
from loadloom.operators.gaps import (
    MIN_MIDDLE_GAP_LENGTH,
    classify_gap_length,
    drop_null_values,
)
from loadloom.operators.grid import (
    hourly_means,
    join_on_slots,
    slot_means,
    with_timestamps,
)
from loadloom.operators.intervals import merge_intervals
from loadloom.operators.reshape import stack_panels
from loadloom.plans.deliveries import country_loads
from loadloom.session import copartitioned_joins, small_scan_partitions
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import temporary_tables
from loadloom.sources.storage import KeyedTable
from loadloom.sources.wide_files import bad_lines
from loadloom.streaming.ledger import IS_NEW, ZONE_DAY, Ledger, build_daily_layout

READING = (*ZONE, TS, LOAD)
_READING_COLUMNS = f"zone_id bigint, {TS} timestamp_ntz, {LOAD} double"


def _zone_and_day() -> list[Column]:
    return [*map(col, ZONE), to_date(TS)]


class LiveTable(ABC):
    """A stored ``table`` maintained from any stream with the expected schema. It owns its job folder's checkpoint."""

    columns: str

    def __init__(self, folder: JobFolder, table: KeyedTable | Ledger):
        self.table = table
        self._spark = folder.spark
        self._checkpoint = f"{folder.path}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, whether the previous attempt completed or was interrupted."""

    def read(self) -> DataFrame:
        """Read ``columns`` as of the last committed batch, or return an empty DataFrame if there is none."""
        empty_df = self._spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{self.columns}>>"))
        )
        return (
            self.table.read().filter(self._shown()).select(empty_df.columns)
            if self.table.exists()
            else empty_df
        )

    def _shown(self) -> Column:
        """Return the predicate that selects output rows and excludes rows stored only as internal state."""
        return lit(True)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that resumes from the checkpoint, ready for a trigger and ``start()``."""
        return stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self._checkpoint
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        with small_scan_partitions(self._spark):
            self.writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.read()


class CountryLoads(LiveTable):
    """Long-format country loads from wide CSV rows, deduplicated so that redelivered rows are appended only once."""

    columns = f"dataset_id bigint, country string, {TS} timestamp_ntz, {LOAD} double, {DAY} date"

    def __init__(self, folder: JobFolder):
        super().__init__(folder, Ledger(folder, "country_loads", DATASET))
        self._quarantine = folder.table("quarantine/load_wide")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self._quarantine.append(bad_lines(batch_df), batch_id)
            self.table.record(self.table.unseen(country_loads(batch_df)), batch_id)
        finally:
            batch_df.unpersist()


class LatestReadings(LiveTable):
    """The latest version of each reading by ``received_at``, with ties broken by the highest load."""

    columns = f"{_READING_COLUMNS}, received_at timestamp_ntz"

    def __init__(self, folder: JobFolder):
        super().__init__(
            folder,
            folder.keyed_table(
                "latest_readings", [*ZONE, TS], time=TS, cell=_zone_and_day()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def select_latest(df: DataFrame) -> DataFrame:
            latest_version = F.max(struct("received_at", LOAD)).alias("winner")
            aggregated_df = df.groupBy(*ZONE_DAY, TS).agg(
                latest_version, bool_or(IS_NEW).alias(IS_NEW)
            )
            return aggregated_df.filter(IS_NEW).select(*ZONE_DAY, TS, "winner.*")

        versions_df = batch_df.select(*READING, "received_at", lit(True).alias(IS_NEW))
        layout = build_daily_layout(batch_df, ranged=True)
        with temporary_tables(batch_df.sparkSession) as write_temp:
            if self.table.exists():
                versions_df = versions_df.unionByName(
                    write_temp(self.table.versions(batch_df)).withColumn(
                        IS_NEW, lit(False)
                    )
                )
            latest_df = layout.reduce(
                versions_df.withColumn(DAY, to_date(TS)), select_latest, write_temp
            )
            self.table.upsert(
                latest_df.drop(DAY), batch_id, in_place=bool(layout.tasks)
            )


class HourlyLoad(LiveTable):
    """Mean load per zone and hour, recomputed whenever a reading for that hour arrives."""

    columns = f"zone_id bigint, hour_ts timestamp_ntz, known_slots int, {LOAD} double"

    def __init__(self, folder: JobFolder):
        super().__init__(folder, folder.keyed_table("hourly_load", [*ZONE, "hour_ts"]))
        self.ledger = Ledger(folder, "readings")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_hourly(df: DataFrame) -> DataFrame:
            by_hour = slot_means(df, ZONE_DAY, LOAD).groupBy(
                *ZONE_DAY, floor_slot(SLOT, SLOTS_PER_HOUR).alias(SLOT)
            )
            return by_hour.agg(
                count(LOAD).cast("int").alias("known_slots"), avg(LOAD).alias(LOAD)
            )

        readings = batch_df.select(*READING)
        layout = build_daily_layout(batch_df)
        with self.ledger.revised(
            readings, SLOTS_PER_HOUR, aggregate_hourly, layout
        ) as hourly_df:
            self.table.upsert(with_timestamps(hourly_df.drop(DAY), "hour_ts"), batch_id)
        self.ledger.record(readings, batch_id, in_place=bool(layout.tasks))


class GapAlerts(LiveTable):
    """Alerts for gaps that are too long to interpolate. Late readings can split, shorten or clear an alert.

    The table stores each zone's covered intervals, each with the alert for the gap that follows it. No other
    state is needed, so a batch never rereads old readings.
    """

    columns = "zone_id bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, length bigint, band string"

    def __init__(self, folder: JobFolder, shortest: int = MIN_MIDDLE_GAP_LENGTH):
        super().__init__(folder, folder.keyed_table("gap_alerts", ZONE))
        self._shortest = shortest

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        non_null_df = drop_null_values(batch_df, LOAD).withColumn(
            SLOT, timestamp_to_slot()
        )
        # A bucket is too short to contain a reportable gap, so treat it as covered from its first to its last reading.
        by_bucket = non_null_df.groupBy(*ZONE, floor_slot(SLOT, self._shortest))
        intervals_df = by_bucket.agg(
            F.min(SLOT).alias("first"), F.max(SLOT).alias("last")
        ).select(*ZONE, "first", "last")
        if self.table.exists():
            existing_df = self.table.read(matching=non_null_df.select(*ZONE).distinct())
            intervals_df = intervals_df.unionByName(
                existing_df.select(intervals_df.columns)
            )

        gap_length = col("next_first") - col("last") - 1
        alert_cols = {
            "gap_start": slot_to_timestamp(col("last") + 1),
            "gap_end": slot_to_timestamp(col("next_first") - 1),
            "length": gap_length,
            "band": classify_gap_length(gap_length, self._shortest),
        }
        self.table.upsert(
            merge_intervals(intervals_df, ZONE, self._shortest).withColumns(alert_cols),
            batch_id,
        )

    def _shown(self) -> Column:
        return isnotnull("next_first")


class LoadWithWeather(LiveTable):
    """Distinct load readings joined to hourly weather. Weather columns are NULL until that hour's weather arrives."""

    columns = f"{_READING_COLUMNS}, temperature double, radi_direct double, radi_diffuse double"

    def __init__(self, folder: JobFolder):
        super().__init__(
            folder,
            folder.keyed_table("load_with_weather", READING, cell=_zone_and_day()),
        )
        self.ledger = Ledger(folder, "feeds")

    @staticmethod
    def combine(load_stream: DataFrame, weather_stream: DataFrame) -> DataFrame:
        """Union both feeds into this table's input stream so that they share one checkpoint."""
        return stack_panels(
            {"load": load_stream.select(*READING), "weather": weather_stream},
            label="feed",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def join_weather(df: DataFrame) -> DataFrame:
            readings = df.filter("feed = 'load'").select(*READING, DAY).distinct()
            weather = hourly_means(
                df.filter("feed = 'weather'"), ZONE_DAY, WEATHER_MEASURES
            )
            return join_on_slots(
                readings.withColumn(
                    SLOT, floor_slot(timestamp_to_slot(), SLOTS_PER_HOUR)
                ),
                weather,
                ZONE_DAY,
            )

        layout = build_daily_layout(batch_df)
        with copartitioned_joins(batch_df.sparkSession), self.ledger.revised(
            batch_df, SLOTS_PER_HOUR, join_weather, layout
        ) as joined_df:
            self.table.upsert(joined_df.drop(DAY, SLOT), batch_id)
        self.ledger.record(batch_df, batch_id, in_place=bool(layout.tasks))


class DailyForecastError(LiveTable):
    """Daily error per zone against ``predictions``, a materialized table of the effective forecast for each slot.

    All readings are recorded, so a day can be rescored when its forecast arrives late, changes or is withdrawn.
    """

    columns = f"zone_id bigint, {DAY} date, scored bigint, mae double, mape double"

    def __init__(self, folder: JobFolder, predictions: DataFrame):
        super().__init__(folder, folder.keyed_table("forecast_error", [*ZONE, DAY]))
        self.ledger = Ledger(folder, "readings")
        self._predictions = predictions
        self._scored_against = folder.keyed_table("forecast_days", [*ZONE, DAY])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Rescore the days whose predictions changed since the last run, then return the stream writer."""
        day_keys = [*ZONE, DAY]
        empty_digest = lit(0).cast("long")
        digest = bit_xor(xxhash64(SLOT, FORECAST)).alias("digest")
        changed_days = (
            self._predictions.withColumn(DAY, slot_date())
            .groupBy(*day_keys)
            .agg(digest)
        )
        if self._scored_against.exists():
            joined_df = changed_days.join(
                self._scored_against.read().withColumnRenamed("digest", "before"),
                day_keys,
                "full",
            )
            changed_days = joined_df.withColumn(
                "digest", coalesce("digest", empty_digest)
            ).filter("NOT digest <=> before")
        with temporary_tables(self._spark) as write_temp:
            changed_days = write_temp(changed_days.drop("before"))
            if self.ledger.exists() and not changed_days.isEmpty():
                self._score_days_of(
                    changed_days.withColumn(TS, col(DAY).cast("timestamp_ntz"))
                )
            self._scored_against.upsert(changed_days)
        return super().writer(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._score_days_of(self.ledger.record(batch_df.select(*READING), batch_id))

    def _shown(self) -> Column:
        return col("scored") > 0

    def _score_days_of(self, df: DataFrame) -> None:
        with self.ledger.touched_by(df, SLOTS_PER_DAY) as readings:
            joined_df = join_on_slots(
                slot_means(readings, ZONE, LOAD), self._predictions, ZONE
            )
            self.table.upsert(
                forecast_metrics(
                    joined_df.withColumn(DAY, slot_date()), [*ZONE, DAY], LOAD, FORECAST
                )
            )
