"""Aggregate raw readings into slot tables and resample between resolutions.

A slot table has at most 35,136 rows per series and year, regardless of reporting frequency. Once readings are
aggregated into slots, one shuffle by series is safe, and densifying, filling and lagging all reuse that partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    when,
)

from loadloom.columns import SLOT, TS
from loadloom.functions.clock import (
    SLOTS_PER_HOUR,
    floor_slot,
    timestamp_to_slot,
    slot_to_timestamp,
)
from loadloom.functions.interpolation import Anchor, on_line
from loadloom.functions.numeric import ColumnOrName, as_column, over, quoted
from loadloom.operators.ordered import OrderedRows, following, previous_non_null
from loadloom.session import shuffle_partitions

_MAX_SEQUENCE_LENGTH = 4096


def mean_of_distinct(name: str) -> Column:
    """Return the mean of a column's distinct values, so that duplicates count once."""
    return expr(f"avg(DISTINCT {quoted(name)})").alias(name)


def slot_means(
    readings: DataFrame, keys: Sequence[str], value: str, ts: str = TS
) -> DataFrame:
    """Return the mean and count of the distinct (time, value) pairs for each slot that has readings.

    Both steps aggregate map-side before the shuffle, so neither heavy duplication nor a series with
    millions of readings per slot skews a single task.
    """
    deduplicated = readings.select(*keys, ts, value).distinct()
    grouped = deduplicated.groupBy(*keys, timestamp_to_slot(ts).alias(SLOT))
    return grouped.agg(avg(value).alias(value), count(value).alias("readings"))


def sort_based_means(
    readings: DataFrame, keys: Sequence[str], time_column: str, value: str, ts: str = TS
) -> DataFrame:
    """Average the distinct (time, value) pairs per series and ``time_column``, a timestamp or slot.

    Intended for input that is already partitioned by series. A single sort then replaces four hash tables that
    would each hold all rows, and leaves each series sorted.
    """
    group_window = Window.partitionBy(*keys, time_column)
    ordered_window = (
        group_window.orderBy(value)
        if time_column == ts
        else group_window.orderBy(ts, value)
    )
    same_time, same_value = (
        lag(name).over(ordered_window).eqNullSafe(col(name)) for name in (ts, value)
    )
    flagged = readings.withColumns(
        {
            "_opens": row_number().over(ordered_window) == 1,
            "_repeats": same_time & same_value,
        }
    )
    means = flagged.filter("_opens OR NOT _repeats").withColumn(
        value, avg(value).over(group_window)
    )
    return means.filter("_opens").select(*keys, time_column, value)


def slot_presence(
    readings: DataFrame, keys: Sequence[str], value: str, ts: str = TS
) -> DataFrame:
    """Build a slot table without deduplicating, for callers that only check whether a slot has a value."""
    return readings.groupBy(*keys, timestamp_to_slot(ts).alias(SLOT)).agg(
        F.max(value).alias(value)
    )


def hourly_means(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str], ts: str = TS
) -> DataFrame:
    """Average each measure's distinct values for each hour that has readings, keyed by the hour's first slot."""
    hour_slot = floor_slot(timestamp_to_slot(ts), SLOTS_PER_HOUR).alias(SLOT)
    distinct_values = readings.select(
        *keys, hour_slot, posexplode(array(*measures)).alias("_measure", "_value")
    ).distinct()
    means = (
        expr(f"avg(_value) FILTER (WHERE _measure = {index})").alias(name)
        for index, name in enumerate(measures)
    )
    return distinct_values.groupBy(*keys, SLOT).agg(*means)


def series_bounds(
    df: DataFrame, keys: Sequence[str], slot: ColumnOrName = SLOT
) -> DataFrame:
    """Return the ``first_slot`` and ``last_slot`` of each series."""
    return df.groupBy(*keys).agg(
        F.min(slot).alias("first_slot"), F.max(slot).alias("last_slot")
    )


def reading_bounds(readings: DataFrame, keys: Sequence[str], ts: str = TS) -> DataFrame:
    """Compute :func:`series_bounds` directly from raw readings, shuffling only one row per series and task."""
    return readings.groupBy(*keys).agg(
        timestamp_to_slot(F.min(ts)).alias("first_slot"),
        timestamp_to_slot(F.max(ts)).alias("last_slot"),
    )


def repartition_by_columns(
    df: DataFrame, *columns: ColumnOrName, tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``columns`` into ``tasks`` partitions, defaulting to the shuffle partition count.

    Use this for small tables with expensive rows: adaptive query execution sizes partitions by bytes and
    would coalesce such a table into a single task.
    """
    return df.repartition(tasks or shuffle_partitions(df.sparkSession), *columns)


def explode_range(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, output_column: str = SLOT
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive; empty ranges yield no rows.

    The range is exploded in two steps, chunks and then values, to keep arrays small even for long ranges.
    """
    first, last = as_column(first), as_column(last)
    chunk_starts = when(first <= last, sequence(first, last, lit(_MAX_SEQUENCE_LENGTH)))
    chunk_values = sequence(
        "_piece", least(col("_piece") + (_MAX_SEQUENCE_LENGTH - 1), last)
    )
    return (
        df.withColumn("_piece", explode(chunk_starts))
        .withColumn(output_column, explode(chunk_values))
        .drop("_piece")
    )


def join_on_slots(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join two slot tables on the series keys and slot.

    Both sides grow with the data, and Spark's size estimates ignore :func:`explode_range`, so neither is
    safe to broadcast.
    """
    return left.join(right.hint("merge"), [*keys, SLOT], how)


def generate_slots(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate the keys and ``slot`` for every slot within ``bounds``, splitting long series across tasks."""
    chunk_starts = sequence("first_slot", "last_slot", lit(_MAX_SEQUENCE_LENGTH))
    chunks = repartition_by_columns(
        bounds.withColumn("first_slot", explode(chunk_starts)), *keys, "first_slot"
    )
    chunk_end = least(col("first_slot") + (_MAX_SEQUENCE_LENGTH - 1), "last_slot")
    return chunks.select(*keys, explode(sequence("first_slot", chunk_end)).alias(SLOT))


def dense_grid(
    slots: DataFrame,
    keys: Sequence[str],
    asof_df: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return every slot from each series' first row to its last, with NULL values for missing slots.

    The columns of a second slot table, ``asof_df``, are as-of joined using the last non-null value at or before
    each slot, which prevents look-ahead leakage. Tables already partitioned by series into ``tasks`` partitions
    are not shuffled.
    """
    combined, asof_columns = slots.withColumn("_own", col(SLOT)), []
    value_columns = [
        quoted(name) for name in slots.columns if name not in (*keys, SLOT)
    ]
    if asof_df is not None:
        asof_columns = [
            quoted(name) for name in asof_df.columns if name not in (*keys, SLOT)
        ]
        combined = combined.unionByName(asof_df, allowMissingColumns=True)
    # Within a slot, the row from `slots` sorts last, so it is the one that generates the slots up to the next row.
    with_sort_key = repartition_by_columns(combined, *keys, tasks=tasks).withColumn(
        "_order", expr(f"2 * {SLOT} + nvl2(_own, 1, 0)")
    )
    cumulative_window = over(keys, "_order", "ROWS UNBOUNDED PRECEDING")
    unbounded_window = over(
        keys, "_order", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    slot_ranges = with_sort_key.selectExpr(
        *map(quoted, keys),
        *value_columns,
        *(
            f"last({name}) IGNORE NULLS {cumulative_window} AS {name}"
            for name in asof_columns
        ),
        "_own",
        f"greatest(min(_own) {unbounded_window}, {SLOT}) AS _first",
        f"max(_own) {unbounded_window} - greatest(max(_own) {unbounded_window} + 1 - lead({SLOT}) {over(keys, '_order')}, 0) AS _last",
    )
    value_exprs = (
        f"if({SLOT} = _own, {name}, NULL) AS {name}" for name in value_columns
    )
    return explode_range(slot_ranges, "_first", "_last").selectExpr(
        *map(quoted, keys), SLOT, *value_exprs, *asof_columns
    )


def with_timestamps(slots: DataFrame, ts: str = TS) -> DataFrame:
    """Replace the slot number with the slot's start timestamp, preserving column order."""
    return slots.withColumn(SLOT, slot_to_timestamp()).withColumnRenamed(SLOT, ts)


def with_slots(df: DataFrame, ts: str = TS) -> DataFrame:
    """Replace the timestamp with its slot number, preserving column order."""
    return df.withColumn(ts, timestamp_to_slot(ts)).withColumnRenamed(ts, SLOT)


def downsample(
    slots: DataFrame,
    keys: Sequence[str],
    means: Sequence[str],
    firsts: Sequence[str] = (),
    step: int = SLOTS_PER_HOUR,
) -> DataFrame:
    """Aggregate to one row per ``step`` slots, averaging ``means`` and taking the first non-null of ``firsts``.

    A dense input gives a dense output.
    """
    return slots.groupBy(*keys, floor_slot(SLOT, step).alias(SLOT)).agg(
        *(avg(name).alias(name) for name in means),
        *(
            min_by(name, when(col(name).isNotNull(), col(SLOT))).alias(name)
            for name in firsts
        ),
    )


def upsample(
    coarse: DataFrame,
    keys: Sequence[str],
    interpolate: Sequence[str],
    carry: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Upsample to a dense slot table from each series' first row to its last.

    Each ``interpolate`` column is linearly interpolated between its non-null values, NULL before the first
    and constant after the last. The ``carry`` columns are forward-filled from the latest row, including NULLs.
    """
    slot = col(SLOT)
    neighbours = {"_next_row": following(slot)}
    interpolated_columns = []
    for name in interpolate:
        value = col(name)
        left_slot, left_value, right_slot, right_value = (
            f"_{name}_{suffix}" for suffix in ("left_at", "left", "right_at", "right")
        )
        observed_slot = when(value.isNotNull(), slot)
        neighbours |= {
            left_slot: previous_non_null(observed_slot),
            left_value: previous_non_null(value),
        }
        neighbours |= {
            right_slot: following(observed_slot),
            right_value: following(value),
        }
        left_anchor = Anchor(
            coalesce(observed_slot, left_slot), coalesce(value, left_value)
        )
        interpolated_columns.append(
            on_line(
                col("_fine"), left_anchor, Anchor(col(right_slot), col(right_value))
            ).alias(name)
        )

    partitioned = repartition_by_columns(
        coarse.select(*keys, SLOT, *interpolate, *carry), *keys, tasks=tasks
    )
    with_neighbours = (
        OrderedRows(keys, [SLOT], whole=partitioned).annotate(**neighbours).rows()
    )
    upsampled = explode_range(
        with_neighbours, slot, coalesce(col("_next_row") - 1, slot), "_fine"
    )
    return upsampled.select(
        *keys, col("_fine").alias(SLOT), *interpolated_columns, *carry
    )
