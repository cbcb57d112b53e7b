"""Compute global prefix sums from per-partition totals, avoiding a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loadloom.llm.expressions import long_array
from loadloom.session import shuffle_partitions
from loadloom.sources.scratch import Store, materialize

# The low 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_into_partitions(
    df: DataFrame, order: Sequence[Column], num_partitions: int
) -> DataFrame:
    """Range-partition and sort the rows, returning each as a ``row`` struct with its partition id in ``part``.

    The input partition id breaks ties, so even a heavily skewed sort key is split across partitions.
    """
    keyed = df.select(
        struct("*").alias("row"),
        struct(*order).alias("key"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed.repartitionByRange(
        num_partitions, "key", "origin"
    ).sortWithinPartitions("key")
    return sorted_df.select("row", spark_partition_id().alias("part"))


def collect_partition_offsets(
    materialized_df: DataFrame, *weights: Column
) -> list[list[int]]:
    """For each weight, return its cumulative sum before each ``part``, followed by the grand total.

    Collects one row per partition to the driver.
    """
    totals = {
        part: sums
        for part, *sums in materialized_df.groupBy("part")
        .agg(*map(F.sum, weights))
        .collect()
    }
    ordered_totals = [
        totals.get(part, [0] * len(weights))
        for part in range(max(totals, default=0) + 1)
    ]
    return [list(accumulate(sums, initial=0)) for sums in zip(*ordered_totals)]


def partition_offset(offsets: Sequence[int]) -> Column:
    """Look up the row's ``part`` in a list of offsets from :func:`collect_partition_offsets`."""
    return long_array(offsets)[col("part")]


def with_row_numbers(
    df: DataFrame, order: Sequence[Column], store: Store = materialize
) -> DataFrame:
    """Return each row as a ``row`` struct with its zero-based global row ``number``."""
    sorted_df = _materialize_sorted(df, order, store)
    [row_offsets] = collect_partition_offsets(sorted_df, lit(1))
    return sorted_df.select(
        "row", (partition_offset(row_offsets) + col("place")).alias("number")
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], weight_col: str, store: Store = materialize
) -> DataFrame:
    """Like :func:`with_row_numbers`, but also add ``offset``, the sum of ``weight_col`` over all preceding rows.

    Only queries that read ``offset`` incur an extra shuffle.
    """
    sorted_df = _materialize_sorted(df, order, store)
    row_weight = col("row")[weight_col]
    row_offsets, weight_offsets = collect_partition_offsets(
        sorted_df, lit(1), row_weight
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = partition_offset(row_offsets) + col("place")
    offset = (
        partition_offset(weight_offsets)
        + F.sum(row_weight).over(running_window)
        - row_weight
    )
    return sorted_df.select("row", row_number.alias("number"), offset.alias("offset"))


def _materialize_sorted(
    df: DataFrame, order: Sequence[Column], store: Store
) -> DataFrame:
    """Sort the rows and add ``place``, the row index within each partition.

    The result is materialized so that totals and rows stay consistent if tasks are retried.
    """
    sorted_df = sort_into_partitions(df, order, shuffle_partitions(df.sparkSession))
    return store(
        sorted_df.withColumn(
            "place", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
