"""Merge overlapping slot intervals using a running maximum instead of pairwise comparison.

An interval is a row with a ``first`` and a ``last`` slot, both inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead

from loadloom.operators.tiles import TILE, Tiling


def _merge_within(
    intervals: DataFrame, group_columns: Sequence[str], min_hole: int
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_columns).orderBy("first")
    previous_max_end = F.max("last").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("_opens", col("first") - previous_max_end > min_hole)
    runs = flagged.withColumn("_run", count_if("_opens").over(ordered_window)).groupBy(
        *group_columns, "_run"
    )
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "_run"
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], min_hole: int = 1
) -> DataFrame:
    """Merge intervals separated by fewer than ``min_hole`` slots; ``next_first`` is the next merged interval's start.

    Intervals are merged within each tile first, so only the pre-merged intervals are shuffled by series.
    If many intervals share a start, reduce them to the longest beforehand.
    """
    merged_per_tile = _merge_within(
        intervals.withColumn(TILE, Tiling().tile_of("first")), [*keys, TILE], min_hole
    )
    merged = _merge_within(merged_per_tile, keys, min_hole)
    return merged.withColumn(
        "next_first", lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    )
