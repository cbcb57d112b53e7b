"""Additive decomposition into trend, seasonal and residual components.

Inputs must be dense and contain no NULLs; see :func:`loadloom.operators.gaps.fill_interior_gaps`.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from loadloom.columns import SLOT
from loadloom.functions.numeric import as_non_nullable
from loadloom.kernels.loess import Season, fit_stl
from loadloom.operators.gaps import drop_null_values
from loadloom.operators.tiles import Tiling

_PHASE = "_phase"


def _phase(period: int) -> Column:
    return as_non_nullable(col(SLOT) % period)


def _average_column_name(period: int) -> str:
    return f"_average_{period}"


def _seasonal_column_name(period: int) -> str:
    return f"seasonal_{period}"


def _with_centred_averages(
    series: DataFrame, keys: Sequence[str], value: str, periods: Sequence[int]
) -> DataFrame:
    """Add a centred moving average per period, NULL near the edges; even periods half-weight both endpoints.

    Each average is a difference of the same cumulative sum, so the cost does not depend on the period.
    """
    half_window = max(periods) // 2
    tiling = Tiling(before=half_window, after=half_window)
    tile_window = tiling.window(keys)
    with_cumsum = tiling.cut(series).withColumn(
        "_sum", F.sum(value).over(tile_window.rowsBetween(Window.unboundedPreceding, 0))
    )

    def moving_average(period: int) -> Column:
        end_weight = 1.0 if period % 2 else 0.5
        upper_cumsum = lead(
            col("_sum") - (1 - end_weight) * col(value), period // 2
        ).over(tile_window)
        lower_cumsum = lag(col("_sum") - end_weight * col(value), period // 2).over(
            tile_window
        )
        return (upper_cumsum - lower_cumsum) / period

    return tiling.trim(
        with_cumsum.withColumns(
            {_average_column_name(period): moving_average(period) for period in periods}
        )
    ).drop("_sum")


def _with_seasonal_component(
    with_averages: DataFrame,
    keys: Sequence[str],
    signal: str,
    period: int,
    min_slots: int,
) -> DataFrame:
    """Add the zero-centred mean of the detrended ``signal`` per phase; NULL for series shorter than ``min_slots``.

    No window crosses a series boundary, so input that is partitioned by series needs no shuffle for any period.
    """
    detrended = col(signal) - col(_average_column_name(period))
    series_window = Window.partitionBy(*keys)
    phase_window = Window.partitionBy(*keys, _PHASE).orderBy(SLOT)
    phase_mean = avg(detrended).over(
        phase_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_means = with_averages.withColumn(_PHASE, _phase(period)).withColumns(
        {"_mean": phase_mean, "_nth": row_number().over(phase_window)}
    )
    overall_mean = avg(when(col("_nth") == 1, col("_mean"))).over(series_window)
    series_length = count(detrended).over(series_window) + period // 2 * 2
    seasonal = when(series_length >= min_slots, col("_mean") - overall_mean)
    return with_means.withColumn(_seasonal_column_name(period), seasonal).drop(
        _PHASE, "_mean", "_nth"
    )


def _with_residual(
    components: DataFrame,
    keys: Sequence[str],
    value: str,
    seasonal_columns: Sequence[str],
) -> DataFrame:
    fitted = sum(map(col, seasonal_columns), col("trend"))
    return components.select(
        *keys,
        SLOT,
        value,
        "trend",
        *seasonal_columns,
        (col(value) - fitted).alias("resid"),
    )


def decompose_classical(
    series: DataFrame, keys: Sequence[str], value: str, period: int
) -> DataFrame:
    """Decompose series of at least two periods into a moving-average ``trend``, a fixed ``seasonal`` and ``resid``."""
    with_averages = _with_centred_averages(series, keys, value, [period])
    components = drop_null_values(
        _with_seasonal_component(with_averages, keys, value, period, 2 * period),
        _seasonal_column_name(period),
    )
    renamed = components.withColumnsRenamed(
        {
            _average_column_name(period): "trend",
            _seasonal_column_name(period): "seasonal",
        }
    )
    return _with_residual(renamed, keys, value, ["seasonal"])


def _decompose_moving_average(
    series: DataFrame, keys: Sequence[str], value: str, periods: Sequence[int]
) -> DataFrame:
    """Estimate fixed seasonal components from moving averages, shortest period first.

    A period that is a multiple of all shorter ones (e.g. weekly and daily) is estimated from the values,
    then the shorter components are subtracted. Any other period (e.g. yearly) is estimated from the
    previous moving average, which has already smoothed out the shorter components.
    """
    components = _with_centred_averages(series, keys, value, periods)
    seasonals = {}
    trend = lit(None)
    for index, period in enumerate(periods):
        shorter_periods, name = periods[:index], _seasonal_column_name(period)
        is_nested = all(period % other == 0 for other in shorter_periods)
        components = _with_seasonal_component(
            components,
            keys,
            value if is_nested else _average_column_name(shorter_periods[-1]),
            period,
            2 * period + 1,
        )
        nested_seasonal_sum = sum(seasonals.values(), lit(0.0)) if is_nested else 0.0
        seasonals[name] = coalesce(col(name) - nested_seasonal_sum, lit(0.0))
        trend = when(
            col(name).isNotNull(), col(_average_column_name(period))
        ).otherwise(trend)
    return drop_null_values(components, _seasonal_column_name(periods[0])).withColumns(
        {**seasonals, "trend": trend}
    )


def _decompose_loess(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    seasons: Sequence[Season],
    spare_slots: int,
) -> DataFrame:
    """Fit the seasonal components and trend iteratively with loess.

    A season is fitted only if the series covers two periods plus ``spare_slots``. Loess is local, so
    tiles with a halo that covers its range give the same result as fitting the whole series.
    """
    num_iterations = min(len(seasons), 2)
    halo_slots = num_iterations * sum(season.reach for season in seasons)
    column_by_season = {
        season: _seasonal_column_name(season.period) for season in seasons
    }
    output_columns = [SLOT, value, "trend", *column_by_season.values()]

    def decompose_tile(pdf: pd.DataFrame, core_slots: range) -> pd.DataFrame:
        eligible_seasons = [
            season for season in seasons if len(pdf) >= 2 * season.period + spare_slots
        ]
        if not eligible_seasons:
            return pd.DataFrame(columns=output_columns)
        seasonals = {name: np.zeros(len(pdf)) for name in column_by_season.values()}
        deseasonalized = pdf[value].to_numpy()
        for season in eligible_seasons * min(len(eligible_seasons), num_iterations):
            deseasonalized = deseasonalized + seasonals[column_by_season[season]]
            seasonals[column_by_season[season]], trend = fit_stl(deseasonalized, season)
            deseasonalized = deseasonalized - seasonals[column_by_season[season]]
        return pdf.assign(trend=trend, **seasonals).loc[
            pdf[SLOT].between(core_slots.start, core_slots.stop - 1), output_columns
        ]

    schema = f"{SLOT} bigint, " + ", ".join(
        f"{name} double" for name in output_columns[1:]
    )
    return Tiling(before=halo_slots, after=halo_slots).apply(
        series.select(*keys, SLOT, value), keys, decompose_tile, schema
    )


def decompose_stl(
    series: DataFrame, keys: Sequence[str], value: str, period: int, span: int = 7
) -> DataFrame:
    """Decompose each series into a loess ``trend``, a ``seasonal`` that varies over ``span`` cycles and ``resid``.

    The result has no NULLs at the edges. Series shorter than two periods are dropped.
    """
    components = _decompose_loess(
        series, keys, value, [Season(period, span)], spare_slots=0
    )
    return _with_residual(
        components.withColumnRenamed(_seasonal_column_name(period), "seasonal"),
        keys,
        value,
        ["seasonal"],
    )


def decompose_multi_seasonal(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    periods: Sequence[int],
    method: Literal["classical", "stl"] = "classical",
) -> DataFrame:
    """Decompose each series into ``trend``, one ``seasonal_<period>`` per period and ``resid``.

    A period is fitted only if the series covers it more than twice; otherwise its component is 0. Series
    with no fitted period are dropped. ``classical`` gives fixed seasonality and a NULL trend near the edges.
    ``stl`` gives time-varying seasonality (Bandara, Hyndman and Bergmeir, 2021); its tiles span a few hundred
    times the longest period, so it suits daily and weekly periods better than yearly ones.
    """
    periods = sorted(periods)
    if method == "classical":
        components = _decompose_moving_average(series, keys, value, periods)
    elif method == "stl":
        seasons = [
            Season(period, span=7 + 4 * rank)
            for rank, period in enumerate(periods, start=1)
        ]
        components = _decompose_loess(series, keys, value, seasons, spare_slots=1)
    else:
        raise ValueError(f"method must be 'classical' or 'stl', not {method!r}")
    return _with_residual(
        components, keys, value, [_seasonal_column_name(period) for period in periods]
    )
