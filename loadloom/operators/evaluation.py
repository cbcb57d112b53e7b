"""Compare forecasts with actuals and compute error metrics.

A published forecast is identified by its series keys and ``issued_at``. Forecast tables have one row
per forecast and slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    sequence,
)

from loadloom.columns import SLOT
from loadloom.functions.clock import (
    SLOTS_PER_DAY,
    floor_slot,
    timestamp_to_slot,
    slot_to_timestamp,
)
from loadloom.functions.metrics import error_metrics
from loadloom.functions.numeric import int_div
from loadloom.operators.gaps import drop_null_values
from loadloom.operators.grid import (
    explode_range,
    join_on_slots,
    mean_of_distinct,
    series_bounds,
    repartition_by_columns,
)
from loadloom.operators.ordered import OrderedRows
from loadloom.operators.smoothing import ewm_at_known
from loadloom.operators.splits import FOLD
from loadloom.operators.tiles import Tiling

ISSUED_AT = "issued_at"
FORECAST = "load_forecast"


def deduplicate_forecasts(raw_forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per forecast and slot by averaging the distinct values."""
    return raw_forecasts.groupBy(*keys, ISSUED_AT, timestamp_to_slot().alias(SLOT)).agg(
        mean_of_distinct(FORECAST)
    )


def get_latest_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest non-null forecast for each slot, among those issued at or before the slot's start."""
    eligible_forecasts = drop_null_values(forecasts, FORECAST).filter(
        col(ISSUED_AT) <= slot_to_timestamp()
    )
    return eligible_forecasts.groupBy(*keys, SLOT).agg(
        max_by(FORECAST, ISSUED_AT).alias(FORECAST)
    )


def forecast_metrics(
    df: DataFrame, group_columns: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute the ``scored`` row count, ``mae`` and ``mape`` per group."""
    return df.groupBy(*group_columns).agg(*error_metrics(actual, predicted))


def forecast_vs_actual(
    forecasts: DataFrame,
    slots: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value: str,
    lookback_days: int = 3,
) -> DataFrame:
    """Join each forecast to the actuals for its last date and the preceding ``lookback_days``, and add ``error``."""
    last_dates = forecasts.groupBy(*keys, ISSUED_AT).agg(
        floor_slot(F.max(SLOT), SLOTS_PER_DAY).alias("last_midnight")
    )
    range_start = greatest(
        col("last_midnight") - lookback_days * SLOTS_PER_DAY, "first_slot"
    )
    range_end = least(col("last_midnight") + SLOTS_PER_DAY - 1, "last_slot")
    comparison_slots = explode_range(
        repartition_by_columns(last_dates.join(bounds, list(keys)), *keys, ISSUED_AT),
        range_start,
        range_end,
    ).select(*keys, ISSUED_AT, SLOT)
    joined = join_on_slots(
        join_on_slots(comparison_slots, forecasts, [*keys, ISSUED_AT]), slots, keys
    )
    return joined.select(
        *keys,
        ISSUED_AT,
        SLOT,
        value,
        FORECAST,
        (col(FORECAST) - col(value)).alias("error")
    )


def smooth_spliced_forecasts(
    forecasts: DataFrame,
    slots: DataFrame,
    keys: Sequence[str],
    value: str,
    alpha: float = 0.5,
) -> DataFrame:
    """Pad each forecast with one actual before and two after (``spliced``), and add its EWMA (``smoothed``)."""
    forecast_keys = [*keys, ISSUED_AT]
    non_null_forecasts = drop_null_values(forecasts, FORECAST)
    adjacent_slots = array(
        col("first_slot") - 1, col("last_slot") + 1, col("last_slot") + 2
    )
    padding_slots = series_bounds(non_null_forecasts, forecast_keys).select(
        *forecast_keys, explode(adjacent_slots).alias(SLOT)
    )
    actuals = drop_null_values(slots, value).join(padding_slots, [*keys, SLOT])

    def select_with_origin(df: DataFrame, origin: str, column: str) -> DataFrame:
        return df.select(
            *forecast_keys,
            SLOT,
            lit(origin).alias("origin"),
            col(column).alias("spliced")
        )

    spliced = select_with_origin(non_null_forecasts, "forecast", FORECAST).unionByName(
        select_with_origin(actuals, "actual", value)
    )
    smoothed = ewm_at_known(
        OrderedRows.by_slot(spliced, forecast_keys), "spliced", {"smoothed": alpha}
    )
    return smoothed.select(*spliced.columns, "smoothed")


def seasonal_naive_backtest(
    slots: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value: str,
    season_length: int,
    folds: int,
) -> DataFrame:
    """Compute error metrics per series and fold, predicting each slot from the value ``season_length`` slots earlier.

    Each series is split into ``folds + 1`` equal blocks, of which the last ``folds`` are the test sets.
    ``test_start`` is the first slot of a test block.
    """
    block_size, fold = col("block"), col(FOLD)
    block_size_expr = nullif(
        int_div(col("last_slot") - col("first_slot") + 1, folds + 1), lit(0)
    )
    series_blocks = drop_null_values(
        bounds.select(*keys, "last_slot", block_size_expr.alias("block")), "block"
    )

    tiling = Tiling(before=season_length)
    seasonal_lag = F.max(value).over(
        tiling.window(keys).rangeBetween(-season_length, -season_length)
    )
    predictions = tiling.trim(
        tiling.cut(drop_null_values(slots, value)).withColumn("predicted", seasonal_lag)
    )
    test_fold = (folds - int_div(col("last_slot") - col(SLOT), block_size)).cast("int")
    with_folds = predictions.join(series_blocks, list(keys)).withColumn(FOLD, test_fold)
    scores = forecast_metrics(with_folds, [*keys, FOLD], value, "predicted")

    all_folds = series_blocks.withColumn(FOLD, explode(sequence(lit(1), lit(folds))))
    fold_starts = all_folds.select(
        *keys,
        FOLD,
        (col("last_slot") + 1 - (folds + 1 - fold) * block_size).alias("test_start")
    )
    return fold_starts.join(scores, [*keys, FOLD], "left").fillna({"scored": 0})
