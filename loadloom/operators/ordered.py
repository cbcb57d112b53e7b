"""Running columns over series of any length, without sorting an unbounded number of rows in one task.

A row number or a last non-null value can depend on rows arbitrarily far away, so long series are split
into consecutive blocks. Each block computes the column locally and produces a one-row summary.
A window over those summaries then gives each block the state of the blocks before and after it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loadloom.columns import SLOT
from loadloom.functions.numeric import all_not_null_sql, quoted
from loadloom.operators.layout import (
    Transform,
    split_by_length,
    estimate_num_partitions,
)
from loadloom.operators.tiles import Tiling
from loadloom.session import shuffle_partitions, shuffles_into
from loadloom.sources.scratch import materialize_with_small_partitions

BLOCK = "_block"
# Series with up to this many rows (over five years of 15-minute data) are not split into blocks.
LONGEST_WHOLE = 200_000
# Blocks are hash-partitioned, so tasks are only balanced if each one gets several blocks.
_BLOCKS_PER_TASK = 4


class Running(NamedTuple):
    """Specification of a running column. The window steps receive the name of their input column."""

    source: Column
    within: Callable[[str, WindowSpec], Column]
    """Computes the partial result using only the rows of the current block."""
    summary: Callable[[Column, Column, Column], Column]
    """Aggregates the source, the sort key and the ``within`` result into a block summary."""
    across: Callable[[str, WindowSpec], Column]
    """Computes the value carried into a block from the block summaries of its series."""
    merge: Callable[[Column, Column], Column]
    """Combines the ``within`` and ``across`` results into the final column."""


def _repartition(df: DataFrame, columns: Sequence[str], tasks: int | None) -> DataFrame:
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def _repartition_by_block(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by series and block.

    Applying the join's not-null filter first lets the window, the summaries and their join reuse one shuffle.
    """
    return _repartition(
        df.filter(all_not_null_sql([*keys, BLOCK])), [*keys, BLOCK], tasks
    )


@dataclass(frozen=True)
class OrderedRows:
    """Ordered series whose rows are unique by ``keys`` and ``order``.

    ``whole`` holds the series known to be short. ``blocked`` holds the rest, split into blocks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocked: DataFrame | None = None
    whole: DataFrame | None = None
    block_tasks: int | None = None

    @classmethod
    def by_slot(cls, df: DataFrame, keys: Sequence[str], axis: str = SLOT) -> Self:
        """Split each series into fixed-width blocks along the slot column or another integer axis."""
        return cls(
            keys,
            [axis],
            _repartition_by_block(df.withColumn(BLOCK, Tiling().tile_of(axis)), keys),
        )

    @classmethod
    def by_size(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        make_unique: Transform = lambda df: df,
        max_whole_rows: int | None = None,
        make_whole_unique: Transform | None = None,
    ) -> Self:
        """Count the rows per series of a stored table and range-partition only the long series into equal blocks.

        Works with any sort order. The ``make_unique`` aggregation reuses the single shuffle of the short series,
        and runs before range partitioning for the long ones. ``make_whole_unique`` overrides it for the short
        series and may assume that each is in a single partition.
        The number of partitions is derived from the row count, regardless of the session's configuration.
        """
        spark = df.sparkSession
        series = split_by_length(df, keys, max_whole_rows or LONGEST_WHOLE)
        whole = (make_whole_unique or make_unique)(
            _repartition(
                series.short, keys, estimate_num_partitions(spark, series.short_rows)
            )
        )
        if series.long is None:
            return cls(keys, order, whole=whole)

        tasks = estimate_num_partitions(spark, series.long_rows)
        num_blocks = _BLOCKS_PER_TASK * tasks if tasks else shuffle_partitions(spark)
        partitioned_df = make_unique(series.long).repartitionByRange(
            num_blocks, *keys, *order
        )
        # Spark samples the range bounds, so materialize the block IDs before anything depends on them.
        with shuffles_into(spark, tasks):
            blocked = materialize_with_small_partitions(
                partitioned_df.withColumn(BLOCK, spark_partition_id())
            )
        return cls(keys, order, blocked, whole, tasks).regrouped()

    def in_tiles(self, func: Callable[..., DataFrame]) -> Self:
        """Add columns with ``func(df, tasks=...)``, which distributes tiles over ``tasks`` partitions.

        Whole series are passed ``tasks=None`` and keep their partitioning.
        """
        return self._changed(
            lambda df: func(df, tasks=self.block_tasks), lambda df: func(df, tasks=None)
        )

    def regrouped(self) -> Self:
        """Repartition so that the rows of each block are co-located."""
        return self._changed(
            lambda df: _repartition_by_block(df, self.keys, self.block_tasks),
            lambda df: df,
        )

    def annotate(self, **columns: Running) -> Self:
        """Add running columns under the given names."""
        sources = {f"_{name}_source": spec.source for name, spec in columns.items()}
        series_window = Window.partitionBy(*self.keys).orderBy(*self.order)

        def annotate_whole(df: DataFrame) -> DataFrame:
            within = {
                name: columns[name].within(source, series_window)
                for name, source in zip(columns, sources)
            }
            return df.withColumns(sources).withColumns(within).drop(*sources)

        return self._changed(
            lambda df: self._across_blocks(df, columns, sources), annotate_whole
        )

    def transform(self, func: Transform) -> Self:
        """Apply a row-wise transformation, such as a filter or a new column."""
        return self._changed(func, func)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, without the block column."""
        if self.blocked is None:
            return self.whole
        return (
            self.blocked.drop(BLOCK)
            if self.whole is None
            else self.whole.unionByName(self.blocked.drop(BLOCK))
        )

    def _changed(self, blocked: Transform, whole: Transform) -> Self:
        return replace(
            self,
            blocked=None if self.blocked is None else blocked(self.blocked),
            whole=None if self.whole is None else whole(self.whole),
        )

    def _across_blocks(
        self, df: DataFrame, columns: dict[str, Running], sources: dict[str, Column]
    ) -> DataFrame:
        block_keys = [*self.keys, BLOCK]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        order = col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

        within, summaries, across, merged = {}, [], {}, {}
        for (name, spec), source in zip(columns.items(), sources):
            carry_col = f"_{name}_carried"
            within[name] = spec.within(source, block_window)
            summaries.append(
                spec.summary(col(source), order, col(name)).alias(carry_col)
            )
            across[carry_col] = spec.across(carry_col, summary_window)
            merged[name] = spec.merge(col(name), col(carry_col))

        partial_df = df.withColumns(sources).withColumns(within)
        # Spark only reuses a shuffle between branches that read the same columns, so make the summaries read them all.
        summaries.append(F.max(F.hash(*map(quoted, df.columns))).alias("_all_columns"))
        summary_df = (
            partial_df.groupBy(*block_keys)
            .agg(*summaries)
            .filter(col("_all_columns").isNotNull())
        )
        carry_df = (
            summary_df.drop("_all_columns").withColumns(across).hint("shuffle_hash")
        )
        return (
            partial_df.join(carry_df, block_keys)
            .withColumns(merged)
            .drop(*sources, *across)
        )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _known(function_name: str, offset: int = 1) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: expr(
        f"{function_name}({quoted(name)}, {offset}) IGNORE NULLS"
    ).over(window)


def position() -> Running:
    """Return the zero-based index of each row within its series."""
    return Running(
        source=lit(1),
        within=lambda _, window: row_number().over(window).cast("long") - 1,
        summary=lambda source, *_: count(source),
        across=lambda name, window: coalesce(
            F.sum(name).over(_earlier(window)), lit(0)
        ),
        merge=lambda local_index, offset: local_index + offset,
    )


def series_aggregate(
    agg_func: Callable[[Column | str], Column], column: Column
) -> Running:
    """Aggregate a column over the whole series with ``F.min``, ``F.max`` or ``F.sum``."""

    def aggregate_all(name: str, window: WindowSpec) -> Column:
        return agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Running(
        column,
        aggregate_all,
        lambda source, *_: agg_func(source),
        aggregate_all,
        lambda _, total: total,
    )


def preceding_max(column: Column) -> Running:
    """Return the maximum over all preceding rows, excluding the current row."""

    def running_max(name: str, window: WindowSpec) -> Column:
        return F.max(name).over(_earlier(window))

    return Running(
        column, running_max, lambda source, *_: F.max(source), running_max, greatest
    )


def previous_non_null(column: Column) -> Running:
    """Return the last non-null value before the current row."""

    def last_non_null(source: Column, order: Column, _: Column) -> Column:
        return max_by(source, when(source.isNotNull(), order))

    return Running(column, _known("lag"), last_non_null, _known("lag"), coalesce)


def following(column: Column) -> Running:
    """Return the first non-null value after the current row."""

    def first_non_null(source: Column, order: Column, _: Column) -> Column:
        return min_by(source, when(source.isNotNull(), order))

    return Running(column, _known("lead"), first_non_null, _known("lead"), coalesce)


def following_two(column: Column) -> Running:
    """Return the next two non-null values as a struct with fields ``first`` and ``second``."""

    def make_pair(first: Column, second: Column) -> Column:
        return struct(first.alias("first"), second.alias("second"))

    def merge_pairs(earlier: Column, later: Column) -> Column:
        return when(earlier["first"].isNull(), later).otherwise(
            make_pair(earlier["first"], coalesce(earlier["second"], later["first"]))
        )

    def first_two_non_null(source: Column, order: Column, local_pair: Column) -> Column:
        sort_key = when(source.isNotNull(), order)
        first = min_by(source, sort_key)
        return when(
            first.isNotNull(), make_pair(first, min_by(local_pair["first"], sort_key))
        )

    lead_1, lead_2 = _known("lead"), _known("lead", 2)
    return Running(
        source=column,
        within=lambda name, window: make_pair(
            lead_1(name, window), lead_2(name, window)
        ),
        summary=first_two_non_null,
        across=lambda name, window: merge_pairs(
            lead_1(name, window), lead_2(name, window)
        ),
        merge=merge_pairs,
    )
