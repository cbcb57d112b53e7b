"""Builders for small test tables and data directories. All values are synthetic."""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.operators.tiles import MIN_TILE_SIZE
from loadloom.sources.tables import normalize_nulls

QUARTER_HOUR = pd.Timedelta(minutes=15)
SLOTS_PER_WEEK = 672
MONDAY = pd.Timestamp("2018-01-01")
# The slot at 2019-08-10 00:00, which is a tile boundary for every tile size.
TILE_BOUNDARY = MIN_TILE_SIZE * 4320


def slot_number(timestamp: pd.Timestamp) -> int:
    return (
        (timestamp.toordinal() - 1) * 96 + timestamp.hour * 4 + timestamp.minute // 15
    )


def slot_time(slot: int) -> pd.Timestamp:
    return MONDAY + (slot - slot_number(MONDAY)) * QUARTER_HOUR


def sine_wave(length: int, period: float, amplitude: float = 1.0) -> np.ndarray:
    return amplitude * np.sin(2 * np.pi * np.arange(length) / period)


def seasonal_load(
    length: int, level: float = 1000.0, noise: float = 0.0, slope: float = 0.0
) -> np.ndarray:
    """Generate a linear trend with daily and weekly seasonality. ``noise`` is a fraction of ``level``."""
    seasonality = (
        1 + sine_wave(length, 96, 0.15) + sine_wave(length, SLOTS_PER_WEEK, 0.05)
    )
    return level * (
        seasonality + np.random.default_rng(length).normal(0, noise, length)
    ) + slope * np.arange(length)


def blanked(values: np.ndarray, *gaps: tuple[int, int]) -> np.ndarray:
    """Return a copy of ``values`` with each (start, length) gap set to NaN."""
    values = np.array(values, dtype=float)
    for start, length in gaps:
        values[start : start + length] = np.nan
    return values


def readings(
    zone_id: int, loads: Sequence[float], start=MONDAY, step=QUARTER_HOUR
) -> pd.DataFrame:
    timestamps = pd.date_range(start, periods=len(loads), freq=step)
    columns = {
        "utc_timestamp": timestamps,
        "load_actual": np.array(loads, dtype=float),
        "received_at": timestamps + QUARTER_HOUR,
    }
    return pd.DataFrame({"zone_id": zone_id, **columns})


def weather(zone_id: int, temperatures: Sequence[float], start=MONDAY) -> pd.DataFrame:
    values = np.array(temperatures, dtype=float)
    timestamps = pd.date_range(start, periods=len(temperatures), freq="h")
    measures = {
        "temperature": values,
        "radi_direct": np.roll(values, 3) * 9,
        "radi_diffuse": values[::-1] + 40,
    }
    return pd.DataFrame({"zone_id": zone_id, "utc_timestamp": timestamps, **measures})


def _wide_lines(dataset_id: int, timestamps: pd.DatetimeIndex) -> dict:
    return {
        "dataset_id": dataset_id,
        "utc_timestamp": timestamps.strftime("%Y-%m-%dT%H:%M:%SZ"),
    }


def to_arrow(pdf: pd.DataFrame) -> pa.Table:
    """Convert to an Arrow table. Missing doubles alternate between NULL and NaN, as in the real feeds."""

    def to_arrow_array(values: pd.Series) -> pa.Array:
        if values.dtype == float:
            return pa.array(
                values.to_numpy(),
                mask=values.isna().to_numpy() & (np.arange(len(values)) % 2 == 0),
            )
        return pa.array(
            values, pa.timestamp("us") if values.dtype.kind == "M" else None
        )

    return pa.table({name: to_arrow_array(values) for name, values in pdf.items()})


def to_spark(spark: SparkSession, table: pa.Table | pd.DataFrame) -> DataFrame:
    """Create a DataFrame as the library would read it, with TIMESTAMP_NTZ timestamps and NaN normalized to NULL."""
    table = table if isinstance(table, pa.Table) else to_arrow(table)
    return normalize_nulls(
        spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
    )


def write_data_dir(
    path: Path, **tables: pa.Table | pd.DataFrame | Sequence[pd.DataFrame]
) -> str:
    """Write the tables as Parquet. By default, weather is empty and ``grid_zones`` has only zone 1, in Germany."""
    path.mkdir(exist_ok=True)
    defaults = {
        "weather_readings": weather(1, []),
        "grid_zones": pa.table({"zone_id": [1], "country": ["DE"]}),
    }
    for name, table in (defaults | tables).items():
        table = pd.concat(table) if isinstance(table, Sequence) else table
        pq.write_table(
            table if isinstance(table, pa.Table) else to_arrow(table),
            path / f"{name}.parquet",
        )
    return str(path)


def write_messy_data_dir(
    path: Path, load_readings: pd.DataFrame | Sequence[pd.DataFrame], **tables
) -> str:
    """Like :func:`write_data_dir`, but inject data quality issues that leave every slot's load unchanged.

    Load readings are shuffled, and some are duplicated: exactly, with an off-grid timestamp or with a null load.
    Some readings whose load was already null are dropped.
    """
    pdf = pd.concat(
        load_readings if isinstance(load_readings, Sequence) else [load_readings],
        ignore_index=True,
    )
    is_interior = pdf.duplicated("zone_id") & pdf.duplicated("zone_id", keep="last")
    is_dropped = is_interior & pdf["load_actual"].isna() & (pdf.index % 3 == 0)
    off_grid = pdf[::7].assign(
        utc_timestamp=pdf["utc_timestamp"] + pd.Timedelta(seconds=61)
    )
    messy_pdf = pd.concat(
        [pdf[~is_dropped], pdf[::5], off_grid, pdf[::11].assign(load_actual=np.nan)]
    )
    return write_data_dir(
        path, load_readings=messy_pdf.sample(frac=1, random_state=0), **tables
    )


def slot_table(
    spark: SparkSession,
    loads_by_zone: dict[int, Sequence[float]],
    start_slot: int = slot_number(MONDAY),
) -> DataFrame:
    """Build ``zone_id``, ``slot``, ``load_actual`` rows, with each series starting at ``start_slot``. NaN becomes NULL."""
    frames = [
        pd.DataFrame(
            {
                "zone_id": zone_id,
                "slot": start_slot + np.arange(len(loads)),
                "load_actual": np.array(loads, float),
            }
        )
        for zone_id, loads in loads_by_zone.items()
    ]
    return to_spark(spark, pd.concat(frames))


def collect_sorted(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)
