"""Tables updated incrementally by scheduled batch jobs, without a streaming query."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_and,
    col,
    collect_list,
    count,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from loadloom.columns import DAY, LOAD, TS, ZONE
from loadloom.functions.clock import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    timestamp_to_slot,
    utc_literal,
)
from loadloom.operators.points import point_means
from loadloom.plans.inputs import Inputs
from loadloom.session import small_scan_partitions
from loadloom.sources.files import Folder
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import temporary_tables
from loadloom.sources.tables import SCHEMAS, normalize_nulls
from loadloom.streaming.feeds import MIN_BATCHES
from loadloom.streaming.ledger import IS_NEW, Ledger, build_daily_layout


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` by timestamp into up to ``num_batches`` similarly sized batches. Empty input yields one empty batch."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        quantiles
        and df.select(percentile_approx(arrival_col, quantiles, 100)).first()[0]
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or ())), None]
    ):
        batch_df = (
            df
            if lower_bound is None
            else df.filter(col(arrival_col) > utc_literal(lower_bound))
        )
        yield (
            batch_df
            if upper_bound is None
            else batch_df.filter(col(arrival_col) <= utc_literal(upper_bound))
        )


class CorrectedLoads:
    """One load per zone and timestamp, with its merge ``action`` and the latest applied correction, if any."""

    def __init__(self, folder: JobFolder):
        self.table = folder.keyed_table("loads", [*ZONE, TS], time=TS)

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the table with the uncorrected loads if it does not exist yet."""
        if not self.table.exists():
            default_cols = {
                "action": lit("kept"),
                "correction_id": lit(None).cast("long"),
                "issued_at": lit(None).cast("timestamp_ntz"),
            }
            self.table.upsert(
                point_means(readings, ZONE, LOAD).withColumns(default_cols)
            )

    def apply(self, corrections: DataFrame) -> None:
        """Merge a batch of corrections, keeping the latest ``issued_at`` per key and breaking ties by highest ID.

        The merge is idempotent and independent of batch order.
        """
        keys = self.table.keys
        latest_df = corrections.groupBy(*keys).agg(
            F.max(struct("issued_at", "correction_id", LOAD)).alias("new")
        )
        joined_df = latest_df.join(
            self.table.read(matching=corrections.select(*keys).distinct()), keys, "left"
        )
        is_newer = col("issued_at").isNull() | (
            struct("new.issued_at", "new.correction_id")
            > struct("issued_at", "correction_id")
        )
        action = (
            when(col("action").isin("kept", "updated"), "updated")
            .otherwise("inserted")
            .alias("action")
        )
        changed_df = joined_df.filter(is_newer).select(
            *keys, f"new.{LOAD}", action, "new.correction_id", "new.issued_at"
        )
        self.table.upsert(changed_df)


class DailyStats:
    """Load statistics per zone and day, recomputed only for days affected by new, late or redelivered readings."""

    def __init__(self, folder: JobFolder):
        self.table = folder.keyed_table("daily_stats", [*ZONE, DAY])
        self.ledger = Ledger(folder, "readings")
        self._progress = folder.table("progress")
        self._finished_files = folder.table("finished_files")

    def catch_up(self, path: str, num_batches: int) -> None:
        """Ingest the load feed files that no previous run has completed, in batches by arrival time.

        Progress is tracked by file rather than by arrival time, so a row that lands with an old timestamp is still
        read; a modified file counts as new. Progress is saved after each batch, and a restart resumes from there.
        """
        spark = self._progress.spark
        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .drop("content")
        )
        if self._finished_files.exists():
            listing_df = listing_df.subtract(self._finished_files.read())
        with temporary_tables(spark) as write_temp:
            files_df = write_temp(listing_df)
            paths, files_hash = files_df.select(
                collect_list("path"), bit_xor(xxhash64(*files_df.columns))
            ).first()
            if not paths and self.table.exists():
                return
            read_options = {"basePath": path} if Folder(spark, path).is_folder() else {}
            readings = normalize_nulls(
                spark.read.schema(SCHEMAS["load_readings"])
                .options(**read_options)
                .parquet(*paths)
            )
            for batch_df in split_by_arrival_time(
                self._pending(readings, files_hash), "received_at", num_batches
            ):
                self.apply(batch_df)
                progress_cols = lit(files_hash).cast("long").alias("delivery"), F.max(
                    "received_at"
                ).alias("received_until")
                self._progress.append(batch_df.select(*progress_cols))
            self._finished_files.append(files_df)

    def apply(self, readings: DataFrame) -> None:
        """Process the new rows of a batch. The ledger is written last, so an interrupted batch is reprocessed."""

        def filter_new_rows(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*readings.columns, DAY)
                .agg(bool_and(IS_NEW).alias(IS_NEW))
                .filter(IS_NEW)
            )

        spark = readings.sparkSession
        layout = build_daily_layout(readings, ranged=True)
        with small_scan_partitions(spark), temporary_tables(spark) as write_temp:
            with self.ledger.revised(
                readings, SLOTS_PER_HOUR, filter_new_rows, layout
            ) as deduplicated_df:
                new_readings = write_temp(
                    deduplicated_df.select(readings.columns).sortWithinPartitions(
                        *ZONE, TS
                    )
                )
            if not self.ledger.exists() or not new_readings.isEmpty():
                with self.ledger.revised(
                    new_readings, SLOTS_PER_DAY, self._statistics, layout
                ) as daily_stats_df:
                    self.table.upsert(daily_stats_df)
            self.ledger.record(new_readings, None, in_place=bool(layout.tasks))

    @staticmethod
    def _statistics(full_days_df: DataFrame) -> DataFrame:
        max_received_at = F.max("received_at").alias("received_at")
        deduplicated_df = full_days_df.groupBy(*ZONE, DAY, TS, LOAD).agg(
            max_received_at
        )
        slots_df = deduplicated_df.groupBy(*ZONE, DAY, timestamp_to_slot()).agg(
            avg(LOAD).alias(LOAD), max_received_at
        )
        return slots_df.groupBy(*ZONE, DAY).agg(
            count(LOAD).alias("known_slots"),
            avg(LOAD).alias("mean_load"),
            stddev_samp(LOAD).alias("std_load"),
            F.max("received_at").alias("last_received_at"),
        )

    def _pending(self, readings: DataFrame, files_hash: int) -> DataFrame:
        if not self._progress.exists():
            return readings
        high_water_mark = (
            self._progress.read()
            .filter(col("delivery") == files_hash)
            .select(F.max("received_until"))
            .first()[0]
        )
        return (
            readings
            if high_water_mark is None
            else readings.filter(col("received_at") > utc_literal(high_water_mark))
        )


def upsert_load_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Store the loads, then upsert the corrections in batches, keyed by zone and timestamp."""
    inputs = Inputs(spark, data_dir)
    loads = CorrectedLoads(JobFolder(spark, output_dir))
    loads.start_from(inputs.readings())
    for batch_df in split_by_arrival_time(
        inputs.table("load_corrections"), "issued_at", num_batches
    ):
        loads.apply(batch_df)
    return loads.table.read()


def refresh_daily_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Update the stored daily statistics with the readings that have landed since the last run."""
    stats = DailyStats(JobFolder(spark, output_dir))
    stats.catch_up(f"{data_dir}/load_readings.parquet", num_batches)
    return stats.table.read()
