"""Backtest imputation methods by masking observed slots and scoring the imputed values against the actuals.

A trial's window is its gap plus one slot before and two after, as required for quadratic interpolation.
Trials are independent of each other.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loadloom.columns import SLOT
from loadloom.functions.clock import SLOTS_PER_WEEK
from loadloom.functions.interpolation import Anchor, nearest_value, on_line, on_parabola
from loadloom.functions.metrics import absolute_error
from loadloom.functions.numeric import round_aggregate, int_div
from loadloom.kernels.gap_errors import INTERPOLATIONS, window_errors
from loadloom.operators.gap_forecasts import ETS, REGRESSION, fit_before_gaps
from loadloom.operators.gaps import GAP_LENGTH, GAP_START, gap_end
from loadloom.operators.grid import explode_range, join_on_slots, repartition_by_columns
from loadloom.operators.groups import extend_schema
from loadloom.operators.impute import WEEK_SLOT, weekday_profile, with_profile
from loadloom.operators.layout import estimate_num_partitions

OFFSET = "slot_offset"
SLOTS_BEFORE, SLOTS_AFTER = 1, 2
_CONTEXT_SLOTS = SLOTS_BEFORE + SLOTS_AFTER
_TRIAL_BATCH_SIZE = 96
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


def _is_masked() -> Column:
    return (col(OFFSET) >= 0) & (col(OFFSET) < col(GAP_LENGTH))


def build_gap_windows(
    slots: DataFrame,
    gaps: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value: str,
    before: int = SLOTS_BEFORE,
    after: int = SLOTS_AFTER,
) -> DataFrame:
    """Return the window of slots around each gap, clipped to the series ``bounds``.

    ``to_impute`` is the value column with the gap set to NULL. Exploding each window into its slots
    turns the range join into an equi-join.
    """
    bounded_gaps = repartition_by_columns(gaps.join(bounds, list(keys)), *gaps.columns)
    first = greatest(col(GAP_START) - before, "first_slot")
    last = least(gap_end() + after, "last_slot")
    window_slots = explode_range(bounded_gaps, first, last).select(*gaps.columns, SLOT)
    joined_df = join_on_slots(window_slots, slots.select(*keys, SLOT, value), keys)
    windows = joined_df.withColumn(OFFSET, col(SLOT) - col(GAP_START))
    return windows.withColumn("to_impute", when(~_is_masked(), col(value)))


def _interpolations(
    left_value: Column, right_value: Column, second_right_value: Column
) -> dict[str, Column]:
    """Build the nearest, linear and quadratic interpolations of a masked slot from the window's context values."""
    offset = col(OFFSET)
    gap_length = col(GAP_LENGTH)
    left = Anchor(lit(-1), left_value)
    right = Anchor(gap_length, right_value)
    return {
        "nearest": nearest_value(offset, left, right),
        "linear": on_line(offset, left, right),
        "quadratic": on_parabola(
            offset, left, right, Anchor(gap_length + 1, second_right_value)
        ),
    }


def _score_imputations(
    windows: DataFrame,
    trial_keys: Sequence[str],
    actual_col: str,
    imputations: Mapping[str, Column],
) -> DataFrame:
    """Compute the number of imputed slots (``scored``) and their ``mae`` per trial and ``method``."""

    def score_method(method: str, imputed: Column) -> Column:
        error = absolute_error(actual_col, imputed)
        return struct(
            lit(method).alias("method"),
            count(error).alias("scored"),
            avg(error).alias("mae"),
        )

    results = array(
        *(score_method(method, imputed) for method, imputed in imputations.items())
    )
    return (
        windows.groupBy(*trial_keys)
        .agg(results.alias("results"))
        .select(*trial_keys, inline("results"))
    )


def backtest_imputation(
    slots: DataFrame,
    gaps: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value: str,
    score: Literal["window", "gap"] = "window",
) -> DataFrame:
    """Score the three interpolations and the weekly profile on each distinct row of ``gaps`` with a complete window.

    ``score="window"`` averages the error over the whole window; its profile includes the masked values and
    also replaces the context slots. ``score="gap"`` avoids data leakage: it averages over the masked slots
    only and excludes them from the profile.
    """
    if score not in ("window", "gap"):
        raise ValueError(f"score must be 'window' or 'gap', not {score!r}")
    actual = col(value)
    by_trial = Window.partitionBy(*gaps.columns)

    def value_at(offset: Column) -> Column:
        return F.max(when(col(OFFSET) == offset, actual)).over(by_trial)

    profiled_df = with_profile(
        build_gap_windows(slots, gaps, bounds, keys, value),
        weekday_profile(slots, keys, value),
        keys,
    )
    context_offsets = {
        "_before": lit(-1),
        "_after": col(GAP_LENGTH),
        "_beyond": col(GAP_LENGTH) + 1,
    }
    windows = profiled_df.withColumns(
        {
            "_known": count(value).over(by_trial),
            **{name: value_at(offset) for name, offset in context_offsets.items()},
        }
    ).where(col("_known") == col(GAP_LENGTH) + _CONTEXT_SLOTS)
    imputations = _interpolations(*map(col, context_offsets))

    if score == "window":
        window_imputations = {
            method: when(_is_masked(), imputed).otherwise(actual)
            for method, imputed in imputations.items()
        }
        return _score_imputations(
            windows,
            gaps.columns,
            value,
            {**window_imputations, "profile": col("profile")},
        )

    by_week_slot = Window.partitionBy(*gaps.columns, WEEK_SLOT)
    holdout_profile = try_divide(
        col("total") - F.sum(value).over(by_week_slot),
        col("known_slots") - count("*").over(by_week_slot),
    )
    masked_df = windows.where(_is_masked()).withColumn("profile", holdout_profile)
    return _score_imputations(
        masked_df, gaps.columns, value, {**imputations, "profile": col("profile")}
    )


def _flatten_to_numpy(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False)


def compare_imputation_methods(
    slots: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    value: str,
    gap_lengths: Sequence[int],
    alpha: float = 0.5,
) -> DataFrame:
    """Mask each of ``gap_lengths`` at every anchor (``trial``, ``slot``) and score eight methods over the window.

    The methods are the four from :func:`backtest_imputation`, two forecasts fitted on the slots before the anchor
    and inserted between the actual context values, and both of those smoothed with ``alpha``. The forecast for a
    shorter gap is a prefix of the forecast for a longer one, so each anchor is fitted, fetched and smoothed only
    once. Each window stays a single row of arrays and is scored in the partition where it was fitted.
    ``slots`` should be materialized.
    """
    models, gap_lengths, trial_keys = (
        (ETS, REGRESSION),
        list(gap_lengths),
        [*keys, "trial", GAP_START],
    )
    model_names = [model.name for model in models]
    offsets = range(-SLOTS_BEFORE, max(gap_lengths) + SLOTS_AFTER)
    methods = [
        *INTERPOLATIONS,
        *model_names,
        "profile",
        *(f"{name}_smooth" for name in model_names),
    ]

    profile_list = collect_list(struct(WEEK_SLOT, "profile")).alias("week")
    profiles_df = weekday_profile(slots, keys, value).groupBy(*keys).agg(profile_list)
    profiles_df = profiles_df.select(*keys, f"week.{WEEK_SLOT}", "week.profile")
    longest_gaps = anchors.select(
        *keys,
        "trial",
        col(SLOT).alias(GAP_START),
        lit(max(gap_lengths)).alias(GAP_LENGTH),
    )
    gaps = longest_gaps.join(profiles_df, list(keys), "left")
    num_partitions = estimate_num_partitions(slots.sparkSession, slots.count())
    fits_df = fit_before_gaps(
        slots, gaps, keys, value, models, window=offsets, tasks=num_partitions
    )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        steps = np.array(offsets)
        weekly_profiles = np.full((len(batch), SLOTS_PER_WEEK), np.nan)
        row_indices = np.arange(len(batch)).repeat(
            batch[WEEK_SLOT].value_lengths().to_numpy()
        )
        weekly_profiles[row_indices, _flatten_to_numpy(batch[WEEK_SLOT])] = (
            _flatten_to_numpy(batch["profile"])
        )
        profile = np.take_along_axis(
            weekly_profiles,
            (batch[GAP_START].to_numpy()[:, None] + steps) % SLOTS_PER_WEEK,
            axis=1,
        )
        forecast_steps = steps[SLOTS_BEFORE:-SLOTS_AFTER]
        actuals = _flatten_to_numpy(batch["window_values"]).reshape(len(batch), -1)
        forecasts = [
            _flatten_to_numpy(batch[f"{name}_week"]).reshape(len(batch), -1)[
                :, forecast_steps % SLOTS_PER_WEEK
            ]
            + np.outer(
                batch[f"{name}_slope"].to_numpy(zero_copy_only=False), forecast_steps
            )
            for name in model_names
        ]
        errors = window_errors(actuals, forecasts, profile, gap_lengths, alpha).reshape(
            len(batch), -1
        )
        return batch.select(trial_keys).append_column(
            "errors", pa.array(list(errors), _DOUBLE_LIST_TYPE, from_pandas=True)
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                score_batch(batch.slice(start, _TRIAL_BATCH_SIZE))
                for start in range(0, len(batch), _TRIAL_BATCH_SIZE)
            )

    scored_df = fits_df.mapInArrow(
        score_partition, extend_schema(fits_df, trial_keys, "errors array<double>")
    )
    gap_length = lit(gap_lengths)[int_div("_place", len(methods))]
    method = lit(methods)[col("_place") % len(methods)]
    exploded_df = scored_df.select(
        *trial_keys, posexplode("errors").alias("_place", "mae")
    )
    return exploded_df.select(
        *trial_keys, gap_length.alias(GAP_LENGTH), method.alias("method"), "mae"
    )


def summarize_trials(trials: DataFrame, gap_length_col: str) -> DataFrame:
    """Compute the trial count, MAE mean and standard deviation (3 decimals), and rank per gap length and method."""
    summary = trials.groupBy(gap_length_col, "method").agg(
        count("*").alias("trials"),
        round_aggregate(avg("mae"), 3).alias("mae_mean"),
        round_aggregate(stddev_samp("mae"), 3).alias("mae_std"),
    )
    rank_window = Window.partitionBy(gap_length_col).orderBy("mae_mean", "method")
    return summary.withColumn("method_rank", row_number().over(rank_window))
