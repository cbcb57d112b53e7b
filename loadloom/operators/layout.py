"""Size shuffles by row count, so that partition size stays bounded as tables grow.

Adaptive query execution only coalesces partitions, and does so by compressed size, which is very small per reading.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from loadloom.session import shuffle_partitions
from loadloom.sources.scratch import Store, materialize

ROWS_PER_TASK = 500_000
_MAX_BROADCAST_KEYS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count for ``rows``, rounded up to a multiple of the core count; None if one task suffices."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(rows / ROWS_PER_TASK / num_cores) * num_cores
        if rows > ROWS_PER_TASK
        else None
    )


def hash_partition(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` into ``tasks`` partitions. If ``tasks`` is None, leave partitioning to Spark."""
    return df.repartition(tasks, *columns) if tasks else df


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Hash-partition by series for expensive per-row work, using the shuffle partition count or more if ``rows`` requires."""
    spark = df.sparkSession
    return df.repartition(
        max(estimate_num_partitions(spark, rows) or 0, shuffle_partitions(spark)), *keys
    )


class SplitSeries(NamedTuple):
    """A table split into short and long series, with the row count of each. ``long`` is None if there are none."""

    short: DataFrame
    long: DataFrame | None
    short_rows: int
    long_rows: int


def split_by_length(
    df: DataFrame, keys: Sequence[str], max_rows: int, store: Store = materialize
) -> SplitSeries:
    """Count the rows per series of a materialized table and split off series with more than ``max_rows`` rows."""
    row_counts = store(df.groupBy(*keys).count())
    is_long = col("count") > max_rows
    totals = row_counts.select(
        count_if(is_long), F.sum("count"), F.sum(when(is_long, col("count")))
    ).first()
    num_long_series, total_rows, long_rows = (total or 0 for total in totals)
    if not num_long_series:
        return SplitSeries(df, None, total_rows, 0)
    long_keys = row_counts.filter(is_long).select(*keys)
    long_keys = (
        broadcast(long_keys) if num_long_series <= _MAX_BROADCAST_KEYS else long_keys
    )
    splits = (df.join(long_keys, list(keys), how) for how in ("left_anti", "left_semi"))
    return SplitSeries(*splits, total_rows - long_rows, long_rows)


@dataclass(frozen=True)
class SeriesLayout:
    """A partitioning that assigns each series to one of ``tasks`` partitions, consistently across tables.

    Co-partitioned tables can be unioned, grouped and windowed by series without another shuffle.
    A ``ranged`` layout uses range partitioning to keep adjacent keys together, and is valid for one table only.
    """

    keys: Sequence[str]
    tasks: int | None = None
    ranged: bool = False

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], row_multiplier: int = 1
    ) -> Self:
        """Create a layout sized for ``row_multiplier`` times the row count of a materialized table."""
        return cls(
            keys, estimate_num_partitions(df.sparkSession, row_multiplier * df.count())
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by series according to this layout."""
        if self.tasks and self.ranged:
            return df.repartitionByRange(self.tasks, *self.keys)
        return hash_partition(df, self.tasks, *self.keys)

    def reduce(
        self,
        rows: DataFrame,
        combine: Transform,
        store: Store = materialize,
        combine_placed: Transform | None = None,
    ) -> DataFrame:
        """Apply the per-series aggregation ``combine`` to a materialized table and return the result in this layout.

        Rows are shuffled once and then aggregated, using ``combine_placed`` if given as a variant optimized for
        partitioned input. Series too long for one task are aggregated before they are repartitioned.
        """
        if not self.tasks:
            return combine(rows)
        split = split_by_length(rows, self.keys, ROWS_PER_TASK, store)
        aggregated = (combine_placed or combine)(self.place(split.short))
        return (
            aggregated
            if split.long is None
            else aggregated.unionByName(self.place(combine(split.long)))
        )
