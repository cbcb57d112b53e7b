"""Split a corpus into contiguous shards of nearly equal size in bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from loadloom.llm.expressions import long_array, nulls_last_key, quotient, text_or_empty
from loadloom.llm.prefix_sums import with_running_totals


def stored_size() -> Column:
    """Return the text length in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's zero-based index within its shard.

    Rows are sorted by ``order``, which defaults to ``doc_id`` and then a hash of the text. The cumulative size
    is split into equal ranges and each row goes to the range containing its midpoint, so no shard deviates from
    its target size by more than the largest row. Shards may be empty if a row exceeds the target size. Tied rows
    get consecutive positions in arbitrary order.

    ``size`` defaults to :func:`stored_size` and is clamped to at least 1. NULL text has size 1, NULL ids sort
    last, and empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized = docs.withColumn(
        "size", stored_size() if size is None else greatest(size.cast("long"), lit(1))
    )
    sized = sized.drop("shard", "slot")
    with_offsets = with_running_totals(
        sized, order or [nulls_last_key("doc_id"), xxhash64(text_or_empty())], "size"
    )
    start_rows = _shard_start_rows(with_offsets, num_shards)
    assigned = with_offsets.select(
        "row", "number", _binary_search_floor(start_rows, col("number")).alias("shard")
    )
    return assigned.select(
        "row.*",
        "shard",
        (col("number") - long_array(start_rows)[col("shard")]).alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet partitioned by shard, without a shuffle."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_start_rows(with_offsets: DataFrame, num_shards: int) -> list[int]:
    """Return the first row number of each shard. An empty shard gets the start row of the next shard."""
    num_rows, total_size = with_offsets.agg(count("*"), F.sum("row.size")).first()
    doubled_midpoint = (2 * col("offset") + col("row.size")).cast("decimal(20, 0)")
    shard = quotient(doubled_midpoint * num_shards, 2 * (total_size or 1))
    start_row_by_shard = dict(
        with_offsets.groupBy(shard).agg(F.min("number")).collect()
    )
    start_rows = [num_rows]
    for shard_id in reversed(range(num_shards)):
        start_rows.append(start_row_by_shard.get(shard_id, start_rows[-1]))
    return start_rows[:0:-1]


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last entry that does not exceed ``value``."""
    entries = long_array(sorted_values)
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(entries, index + step) <= value, index + step
        ).otherwise(index),
    )
