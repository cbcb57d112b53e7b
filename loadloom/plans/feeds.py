"""Jobs that clean, union and stage the long-format feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import COUNTRY, DAY, LOAD, TS, ZONE
from loadloom.functions.calendar import calendar_columns
from loadloom.operators import reshape
from loadloom.operators.gaps import build_filled_grid
from loadloom.operators.grid import dense_grid, slot_means, with_timestamps
from loadloom.operators.panel import deduplicate_rows, patch_column, shift_series_clock
from loadloom.plans.inputs import Inputs
from loadloom.sources.job_folder import JobFolder

# Luxembourg's daily load profile lags those of its neighbours by one hour.
CLOCK_OFFSETS = {"LU": timedelta(hours=-1)}


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the load feed. Readings with the same timestamp but different loads are all kept."""
    return deduplicate_rows(Inputs(spark, data_dir).readings(), [*ZONE, TS, LOAD])


def stack_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union readings, corrections and published forecasts, labelling each row with its ``source``."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: inputs.table(name)
        for name in ("load_readings", "load_corrections", "load_forecasts")
    }
    return reshape.stack_panels(tables).select(
        "source",
        *ZONE,
        TS,
        LOAD,
        "load_forecast",
        "received_at",
        "issued_at",
        "correction_id",
        "reason"
    )


def stage_load_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each zone's dense quarter-hour grid, partitioned by year and month. A rerun overwrites the table."""
    inputs = Inputs(spark, data_dir)
    grid = dense_grid(slot_means(inputs.readings(), ZONE, LOAD), ZONE).fillna(
        {"readings": 0}
    )
    partition_cols = ["year", "month"]
    # Rebalance so that small partitions get one file each and large ones are split across tasks.
    output_df = (
        with_timestamps(grid)
        .withColumns(calendar_columns(partition_cols))
        .hint("rebalance", *partition_cols)
    )
    return (
        JobFolder(spark, output_dir)
        .table("load_grid", partition_by=partition_cols)
        .replace(output_df)
    )


def shift_zone_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift Luxembourg's load readings back one hour, then derive calendar columns from the adjusted timestamps."""
    inputs = Inputs(spark, data_dir)
    shifted_df = shift_series_clock(
        inputs.with_country(inputs.readings()), COUNTRY, CLOCK_OFFSETS
    )
    return shifted_df.select(*ZONE, COUNTRY, TS, LOAD).withColumns(
        calendar_columns([DAY, "hour", "is_weekend"])
    )


def patch_load_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each reading's load with its slot's value in the linearly interpolated grid.

    Readings with off-grid timestamps have no match and get NULL.
    """
    inputs = Inputs(spark, data_dir)
    patch_df = with_timestamps(build_filled_grid(inputs.slots(), ZONE, LOAD))
    return patch_column(inputs.readings(), patch_df, [*ZONE, TS], LOAD)
