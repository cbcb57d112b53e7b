"""Daily load profiles and their average shapes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    transform,
    try_divide,
)

from loadloom.columns import DAY, SLOT, TS
from loadloom.functions.clock import slot_date, slot_hour
from loadloom.functions.numeric import round_aggregate
from loadloom.operators.panel import drop_incomplete

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))


def hourly_pivot(
    slots: DataFrame, by: Sequence[str], value: str, null_as_zero: bool = False
) -> DataFrame:
    """Pivot to hourly sums ``h00`` to ``h23`` per group and ``day``, keeping only days that have all 24 hours.

    If ``by`` includes hourly flags, only days on which the flags never change are kept. A day with an
    all-null hour is dropped, unless ``null_as_zero`` is set to treat that hour as zero load.
    """
    amount = coalesce(value, lit(0.0)) if null_as_zero else col(value)
    long_df = slots.select(
        *by,
        slot_date(SLOT).alias(DAY),
        slot_hour(SLOT).alias("hour"),
        amount.alias("amount"),
    )
    sums = (
        expr(f"sum(amount) FILTER (WHERE hour = {hour}) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    return drop_incomplete(long_df.groupBy(*by, DAY).agg(*sums), HOUR_COLUMNS)


def complete_days(readings: DataFrame, keys: Sequence[str], ts: str = TS) -> DataFrame:
    """Return the days on which a series has a row in every hour, using a bitmask of the hours present."""
    hour_mask = bit_or(call_function("shiftleft", lit(1), F.hour(ts)))
    daily_df = readings.groupBy(*keys, col(ts).cast("date").alias(DAY)).agg(
        bit_count(hour_mask).alias("hours")
    )
    return daily_df.filter(col("hours") == len(HOUR_COLUMNS)).drop("hours")


def load_shape(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average the daily profiles into one row per group and ``hour``.

    ``days`` is the number of days averaged and ``mean_load`` is rounded to 2 decimals. ``value`` is the
    rounded mean, min-max scaled to [0, 1] within the group, or NULL if the profile is flat.
    """
    means = transform(
        array(*map(avg, HOUR_COLUMNS)), lambda mean: round_aggregate(mean, 2)
    )
    shapes_df = profiles.groupBy(*by).agg(
        count("*").alias("days"), means.alias("means")
    )
    min_load = array_min("means")
    max_load = array_max("means")
    hourly_df = shapes_df.select("*", posexplode("means").alias("hour", "mean_load"))
    scaled = try_divide(col("mean_load") - min_load, max_load - min_load)
    return hourly_df.select(*by, "hour", "days", "mean_load", scaled.alias("value"))
