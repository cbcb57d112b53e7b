"""Seasonal-trend and wavelet decompositions of each zone's load.

The decompositions run from a zone's first non-null load to its last, with interior gaps linearly interpolated.
"""

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import LOAD, ZONE
from loadloom.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from loadloom.operators import decompose, wavelets
from loadloom.operators.gaps import fill_interior_gaps
from loadloom.operators.grid import with_timestamps
from loadloom.plans.inputs import Inputs

# Daily, weekly and yearly seasonal periods, in slots.
SEASONS = (96, 672, 34968)


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir).by_zone()
    return fill_interior_gaps(inputs.slots(), ZONE, LOAD, inputs.layout.tasks)


def decompose_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the load into a moving-average trend, fixed weekly seasonality and a residual."""
    return with_timestamps(
        decompose.decompose_classical(
            _load_series(spark, data_dir), ZONE, LOAD, SLOTS_PER_WEEK
        )
    )


def decompose_stl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the load into a LOESS trend, slowly varying weekly seasonality and a residual."""
    return with_timestamps(
        decompose.decompose_stl(
            _load_series(spark, data_dir), ZONE, LOAD, SLOTS_PER_WEEK
        )
    )


def decompose_multi_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the load into a trend, fixed daily, weekly and yearly seasonality, and a residual.

    Each seasonal component is only estimated for zones with enough history.
    """
    return with_timestamps(
        decompose.decompose_multi_seasonal(
            _load_series(spark, data_dir), ZONE, LOAD, SEASONS
        )
    )


def decompose_changing_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the load into a LOESS trend, time-varying daily and weekly seasonality, and a residual."""
    series = _load_series(spark, data_dir)
    periods = (SLOTS_PER_DAY, SLOTS_PER_WEEK)
    return with_timestamps(
        decompose.decompose_multi_seasonal(series, ZONE, LOAD, periods, method="stl")
    )


def wavelet_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten levels of Daubechies-4 wavelet coefficients."""
    return wavelets.wavelet_decompose(Inputs(spark, data_dir).slots(), ZONE, LOAD)


def wavelet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten normalised wavelet detail features per slot, using only loads that are at least a week old."""
    inputs = Inputs(spark, data_dir).by_zone()
    return with_timestamps(
        wavelets.wavelet_features(inputs.slots(), ZONE, LOAD, tasks=inputs.layout.tasks)
    )
