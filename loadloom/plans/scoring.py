"""Evaluation of published forecasts and a seasonal naive baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from loadloom.columns import COUNTRY, LOAD, ZONE
from loadloom.functions.clock import (
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    SLOTS_PER_WEEK,
    slot_to_timestamp,
)
from loadloom.functions.metrics import absolute_error
from loadloom.functions.numeric import int_div
from loadloom.operators import evaluation
from loadloom.operators.evaluation import FORECAST, ISSUED_AT
from loadloom.operators.gaps import drop_null_values
from loadloom.operators.grid import join_on_slots, with_timestamps
from loadloom.operators.quality import approx_quantiles
from loadloom.plans.inputs import Inputs


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and MAPE of each published forecast over the slots that have an actual value."""
    inputs = Inputs(spark, data_dir)
    joined_df = join_on_slots(inputs.forecasts(), inputs.slots(), ZONE)
    return evaluation.forecast_metrics(joined_df, [*ZONE, ISSUED_AT], LOAD, FORECAST)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the end of each forecast with the actual load on its last four dates, for plotting."""
    inputs = Inputs(spark, data_dir)
    comparison_df = evaluation.forecast_vs_actual(
        inputs.forecasts(), inputs.slots(), inputs.bounds(), ZONE, LOAD
    )
    return with_timestamps(comparison_df)


def smooth_spliced_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each forecast into the surrounding actual load and smooth the transitions."""
    inputs = Inputs(spark, data_dir)
    return with_timestamps(
        evaluation.smooth_spliced_forecasts(
            inputs.forecasts(), inputs.slots(), ZONE, LOAD
        )
    )


def approx_error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, approximate median and approximate p95 of the absolute error per country and lead day."""
    inputs = Inputs(spark, data_dir)
    forecasts_df = drop_null_values(inputs.forecasts(), FORECAST).filter(
        slot_to_timestamp() >= col(ISSUED_AT)
    )
    lead_days = int_div(
        (slot_to_timestamp() - col(ISSUED_AT)).cast("long"),
        SLOTS_PER_DAY * SLOT_SECONDS,
    )
    errors_df = join_on_slots(
        forecasts_df, drop_null_values(inputs.slots(), LOAD), ZONE, "inner"
    ).select(
        *ZONE,
        (lead_days + 1).cast("int").alias("lead_day"),
        absolute_error(LOAD, FORECAST).alias("error")
    )
    return (
        inputs.with_country(errors_df, unlisted="unknown")
        .groupBy(COUNTRY, "lead_day")
        .agg(
            count("*").alias("scored"),
            avg("error").alias("mae"),
            *approx_quantiles("error", {"p50": 0.5, "p95": 0.95})
        )
    )


def last_week_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of a seasonal naive forecast with a one-week lag, per zone and fold."""
    inputs = Inputs(spark, data_dir)
    scores_df = evaluation.seasonal_naive_backtest(
        inputs.slots(), inputs.bounds(), ZONE, LOAD, SLOTS_PER_WEEK, folds=10
    )
    return scores_df.withColumn("test_start", slot_to_timestamp("test_start"))
