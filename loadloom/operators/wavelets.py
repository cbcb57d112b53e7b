"""Daubechies-4 wavelet coefficients and the model features derived from them."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadloom.columns import SLOT
from loadloom.functions.clock import SLOTS_PER_WEEK
from loadloom.kernels.wavelet import OVERLAP, dwt_step, causal_swt_step
from loadloom.operators.gaps import (
    build_filled_grid,
    drop_null_values,
    fill_interior_gaps,
)
from loadloom.operators.grid import series_bounds
from loadloom.operators.points import POSITION
from loadloom.operators.tiles import Tiling

LEVELS = 10
_SCALE_SLOTS = 4 * SLOTS_PER_WEEK
# Detail coefficients below this fraction of the load are rounding noise, which normalisation must not amplify.
_NOISE_FLOOR = 1e-6


def wavelet_decompose(
    slots: DataFrame, keys: Sequence[str], value: str, levels: int = LEVELS
) -> DataFrame:
    """Compute the discrete wavelet transform of each series, with one ``coeff`` per ``level``, ``band`` and ``k``.

    Returns the detail coefficients of every level and the approximation of the last. Each series runs from its
    first to its last non-null value, with gaps linearly interpolated and edges mirrored.
    Tiles start at multiples of ``2**levels``, so all levels are computed with a single shuffle.
    """
    halo = OVERLAP * 2**levels

    def decompose_tile(pdf: pd.DataFrame, tile_range: range) -> pd.DataFrame:
        first_position = pdf[POSITION].iloc[0]
        is_last_tile = pdf[POSITION].iloc[-1] < tile_range.stop

        def build_band(
            level: int, is_detail: bool, coefficients: np.ndarray
        ) -> pd.DataFrame:
            k = np.arange(len(coefficients)) + (first_position >> level)
            mask = (k >= tile_range.start >> level) & (
                (k < tile_range.stop >> level) | is_last_tile
            )
            return pd.DataFrame(
                {
                    "level": level,
                    "is_detail": is_detail,
                    "k": k[mask],
                    "coeff": coefficients[mask],
                }
            )

        bands, approximation = [], pdf[value].to_numpy()
        for level in range(1, levels + 1):
            approximation, detail = dwt_step(approximation)
            bands.append(build_band(level, True, detail))
        return pd.concat([*bands, build_band(levels, False, approximation)])

    series = fill_interior_gaps(slots, keys, value).join(
        series_bounds(drop_null_values(slots, value), keys), list(keys)
    )
    indexed_df = series.select(
        *keys, (col(SLOT) - col("first_slot")).alias(POSITION), value
    )
    tiling = Tiling(before=halo, after=1, axis=POSITION)
    coeffs_df = tiling.apply(
        indexed_df,
        keys,
        decompose_tile,
        "level int, is_detail boolean, k bigint, coeff double",
    )
    band = when(col("is_detail"), "detail").otherwise("approx")
    return coeffs_df.select(*keys, "level", band.alias("band"), "k", "coeff")


def wavelet_features(
    slots: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: int = LEVELS,
    horizon: int = SLOTS_PER_WEEK,
    tasks: int | None = None,
) -> DataFrame:
    """Return a dense grid with ``detail_<level>`` columns: the wavelet details lagged by ``horizon`` slots.

    To prevent data leakage, gaps are forward-filled rather than interpolated, the filters are causal,
    and each detail is normalised by its own root mean square over the trailing four weeks.
    A level is NULL until there is enough history for its filter, which spans ``7 * (2**level - 1)`` slots.
    Input that is already partitioned by series into ``tasks`` partitions is not shuffled.
    """
    feature_cols = [f"detail_{level}" for level in range(1, levels + 1)]

    def compute_features(pdf: pd.DataFrame, tile_range: range) -> pd.DataFrame:
        features = {SLOT: pdf[SLOT], value: pdf[value].mask(pdf["imputed"])}
        approximation = pdf[value].to_numpy()
        noise_floor = _NOISE_FLOOR * np.maximum(np.abs(approximation), 1)
        for level, name in enumerate(feature_cols, start=1):
            approximation, detail = causal_swt_step(approximation, level)
            power = (
                pd.Series(detail * detail).rolling(_SCALE_SLOTS, min_periods=1).mean()
            )
            features[name] = (
                detail / np.sqrt(np.maximum(power, noise_floor * noise_floor))
            ).shift(horizon)
        return pd.DataFrame(features)[
            pdf[SLOT].between(tile_range.start, tile_range.stop - 1)
        ]

    grid = build_filled_grid(slots, keys, value, fill=col("value_before"), tasks=tasks)
    schema = f"{SLOT} bigint, " + ", ".join(
        f"{name} double" for name in [value, *feature_cols]
    )
    return Tiling(before=OVERLAP * 2**levels + _SCALE_SLOTS + horizon).apply(
        grid, keys, compute_features, schema
    )
