"""Load and weather aligned on a quarter-hour or an hourly grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from loadloom.columns import (
    DAILY_TEMPERATURES,
    DAY,
    LOAD,
    SLOT,
    TEMPERATURE,
    WEATHER_MEASURES,
    ZONE,
)
from loadloom.functions.clock import SLOTS_PER_DAY, SLOTS_PER_HOUR, slot_date
from loadloom.functions.weather import REGIME, degree_day_flags
from loadloom.operators.grid import (
    downsample,
    join_on_slots,
    upsample,
    with_slots,
    with_timestamps,
)
from loadloom.operators.periods import daily_extremes, join_days
from loadloom.operators.quality import check_row_count, null_counts, spanned_slots
from loadloom.plans.inputs import STUDY_PERIOD, Inputs
from loadloom.session import copartitioned_joins
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import materialize


def upsample_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample each zone's weather to quarter-hours, interpolating measures and forward-filling degree-day flags."""
    hourly = (
        Inputs(spark, data_dir).weather().withColumns(degree_day_flags(TEMPERATURE))
    )
    return with_timestamps(upsample(hourly, ZONE, WEATHER_MEASURES, REGIME))


def build_quarter_hour_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every load slot of the study period joined with upsampled weather, and report missing loads.

    Daily temperatures are aggregated across all zones over full days. The job fails if upsampling drops
    a weather hour or the join changes the number of slots.
    """
    folder = JobFolder(spark, output_dir)
    inputs = Inputs(spark, data_dir, STUDY_PERIOD).by_zone()
    all_temperatures = (
        Inputs(spark, data_dir)
        .by_zone()
        .weather(TEMPERATURE)
        .withColumn(DAY, slot_date())
    )
    daily = materialize(daily_extremes(all_temperatures, TEMPERATURE))
    hourly = materialize(
        join_days(inputs.weather(), daily).withColumns(degree_day_flags(TEMPERATURE))
    )
    weather = upsample(
        hourly,
        ZONE,
        WEATHER_MEASURES,
        [*DAILY_TEMPERATURES, *REGIME],
        inputs.layout.tasks,
    )

    def validate(output_df: DataFrame) -> None:
        # Upsampled rows always have flags, so a NULL flag means the slot had no matching weather row.
        lost_hours = join_on_slots(
            with_slots(output_df.filter(isnull(REGIME[0]))), hourly, ZONE, "left_semi"
        )
        check_row_count("Weather hours lost by upsampling", 0, lost_hours.count())
        check_row_count(
            "Attaching weather", spanned_slots(inputs.bounds()), output_df.count()
        )
        folder.report("missing_loads", null_counts(output_df, ZONE, [LOAD]))

    dataset = with_timestamps(join_on_slots(inputs.grid(), weather, ZONE))
    with copartitioned_joins(spark):
        return folder.table("quarter_hour_dataset").replace(dataset, validate)


def build_hourly_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly mean load of the study period joined with weather, and report both row counts per zone."""
    folder = JobFolder(spark, output_dir)
    inputs = Inputs(spark, data_dir, STUDY_PERIOD)
    grid = inputs.grid().withColumn(
        "hour_minute", col(SLOT) % SLOTS_PER_DAY / SLOTS_PER_HOUR
    )
    mean_cols = ["hour_minute", LOAD]
    hourly_load = downsample(grid, ZONE, mean_cols).select(
        *ZONE, SLOT, slot_date().alias(DAY), *mean_cols
    )
    weather = inputs.weather().withColumns(degree_day_flags(TEMPERATURE))
    output_df = folder.table("hourly_dataset").replace(
        with_timestamps(join_on_slots(hourly_load, weather, ZONE))
    )

    load_counts = output_df.groupBy(*ZONE).agg(count("*").alias("load_rows"))
    weather_counts = weather.groupBy(*ZONE).agg(count("*").alias("weather_rows"))
    folder.report(
        "hourly_rows", load_counts.join(weather_counts, list(ZONE), "full").fillna(0)
    )
    return output_df
