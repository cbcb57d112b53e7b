"""Split series into bounded, overlapping tiles for windowed computations.

Lags, moving averages and fits on recent history only need a bounded range of rows. Splitting a series into
tiles and replicating that range from the neighbouring tiles (the halo) gives the same result as processing
the whole series, while no task has to hold more than one tile and its halo at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from loadloom.columns import SLOT
from loadloom.functions.numeric import as_non_nullable, over, int_div
from loadloom.operators.groups import extend_schema

TILE = "_tile"
MIN_TILE_SIZE = 16_384


@dataclass(frozen=True)
class Tiling:
    """Tiles along an integer ``axis``, with a halo of ``before`` preceding and ``after`` following steps."""

    before: int = 0
    after: int = 0
    axis: str = SLOT

    @property
    def size(self) -> int:
        """Steps per tile: a power of two, large enough that halos increase the row count by at most a third."""
        return (
            1 << (max(MIN_TILE_SIZE, 3 * (self.before + self.after)) - 1).bit_length()
        )

    def tile_of(self, step: Column | str) -> Column:
        """Return the ID of the tile that owns the given step of the axis."""
        return as_non_nullable(int_div(step, self.size))

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own tile and replicate it to every tile whose halo includes it."""
        step = col(self.axis)
        if not self.before and not self.after:
            return df.withColumn(TILE, self.tile_of(step))
        tile_ids = sequence(
            self.tile_of(step - self.after), self.tile_of(step + self.before)
        )
        return df.withColumn(TILE, explode(tile_ids))

    def window(self, keys: Sequence[str]) -> WindowSpec:
        """Return a window over one tile and its halo, ordered by the axis."""
        return Window.partitionBy(*keys, TILE).orderBy(self.axis)

    def over(self, keys: Sequence[str], frame: str = "") -> str:
        """Return :meth:`window` as a SQL ``OVER`` clause."""
        return over([*keys, TILE], self.axis, frame)

    def trim(self, tiled_df: DataFrame) -> DataFrame:
        """Drop the replicated halo rows and the tile column."""
        return tiled_df.where(col(TILE) == self.tile_of(self.axis)).drop(TILE)

    def apply(
        self,
        df: DataFrame,
        keys: Sequence[str],
        func: Callable[[pd.DataFrame, range], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Call ``func(pdf, tile_range)`` on each tile, passing its sorted rows and the range of steps it owns.

        ``func`` must return the columns in ``schema`` for ``tile_range`` only, excluding the halo.
        The key columns are added automatically.
        """
        axis, size = self.axis, self.size
        output_schema = extend_schema(df, keys, schema)
        output_cols = output_schema.names

        def process_tile(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            tile_range = range(group_key[-1] * size, (group_key[-1] + 1) * size)
            if not pdf[axis].between(tile_range.start, tile_range.stop - 1).any():
                return pd.DataFrame(columns=output_cols)
            return func(pdf.sort_values(axis, ignore_index=True), tile_range).assign(
                **dict(zip(keys, group_key))
            )

        return (
            self.cut(df).groupBy(*keys, TILE).applyInPandas(process_tile, output_schema)
        )
