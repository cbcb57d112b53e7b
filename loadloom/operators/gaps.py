"""Detect runs of missing slots and fill them to build dense grids.

A series spans the slots from its first row to its last, including rows with NULL values. A gap is a
maximal run of slots in that span whose rows are missing or have a NULL value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from loadloom.columns import SLOT
from loadloom.functions.clock import slot_to_timestamp
from loadloom.functions.interpolation import Anchor, on_line
from loadloom.functions.numeric import (
    ColumnOrName,
    all_not_null_sql,
    as_column,
    over,
    quoted,
    int_div,
)
from loadloom.operators.grid import explode_range, repartition_by_columns
from loadloom.operators.layout import hash_partition
from loadloom.operators.tiles import Tiling

GAP_START = "gap_start"
GAP_LENGTH = "gap_length"

# Gap length thresholds, in slots, for choosing an imputation method: interpolation performs best below
# the minimum, a seasonal forecast up to the maximum, and the typical weekly profile above it.
MIN_MIDDLE_GAP_LENGTH = 30
MAX_MIDDLE_GAP_LENGTH = 150


def classify_gap_length(
    length: ColumnOrName,
    min_middle: int = MIN_MIDDLE_GAP_LENGTH,
    max_middle: int = MAX_MIDDLE_GAP_LENGTH,
) -> Column:
    """Classify a gap length as ``short``, ``middle`` (``min_middle`` to ``max_middle`` inclusive) or ``long``."""
    length = as_column(length)
    return (
        when(length < min_middle, "short")
        .when(length <= max_middle, "middle")
        .when(length > max_middle, "long")
    )


def gap_end() -> Column:
    """Return the last slot of a gap."""
    return expr(f"{GAP_START} + {GAP_LENGTH} - 1")


def drop_null_values(df: DataFrame, value: str) -> DataFrame:
    """Drop rows where the ``value`` column is NULL."""
    return df.filter(all_not_null_sql([value]))


def find_gap_runs(slots: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per gap, without generating the missing slots.

    Columns: the keys, ``gap_start``, ``gap_length``, and ``value_before`` and ``value_after``, which are
    NULL for a gap at the start or end of its series. Gaps within a tile are detected locally. The rest are
    derived from each tile's first and last row and first and last non-null row, so only those boundary
    rows and the detected gaps are shuffled by series.
    """
    return _gaps_by_series(slots, keys, value).drop("first_slot")


def _gaps_by_series(slots: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the :func:`find_gap_runs` rows with each series' ``first_slot``, partitioned by series."""
    tiling = Tiling()
    tile_window = tiling.over(keys)
    series_window = over(keys, SLOT)
    unbounded_window = over(
        keys, SLOT, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    tiled = (
        tiling.cut(slots)
        .withColumnRenamed(value, "_value")
        .selectExpr("*", "nvl2(_value, slot, NULL) AS _known")
    )
    with_neighbours = tiled.selectExpr(
        "*",
        f"lag(_known) IGNORE NULLS {tile_window} AS _previous",
        f"lead(_known) IGNORE NULLS {tile_window} AS _next",
        f"lead(_value) IGNORE NULLS {tile_window} AS _next_value",
        f"lag(slot) {tile_window} IS NULL OR lead(slot) {tile_window} IS NULL AS _outermost",
    )
    is_tile_boundary = (
        "_outermost OR (_known IS NOT NULL AND (_previous IS NULL OR _next IS NULL))"
    )
    candidate_gaps = with_neighbours.filter(
        f"{is_tile_boundary} OR _next > _known + 1"
    ).selectExpr(
        *map(quoted, keys),
        f"min(slot) {unbounded_window} AS first_slot",
        f"coalesce(_known + 1, if(slot = min(slot) {unbounded_window}, slot, NULL)) AS {GAP_START}",
        f"coalesce(_next, lead(_known) IGNORE NULLS {series_window}, max(slot) {unbounded_window} + 1) AS _stop",
        "_value AS value_before",
        f"coalesce(_next_value, lead(_value) IGNORE NULLS {series_window}) AS value_after",
    )
    gaps = candidate_gaps.filter(f"_stop > {GAP_START}").withColumn(
        GAP_LENGTH, expr(f"_stop - {GAP_START}")
    )
    return gaps.select(
        *keys, GAP_START, GAP_LENGTH, "value_before", "value_after", "first_slot"
    )


def explode_gap_slots(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each gap into one row per missing slot."""
    return explode_range(
        repartition_by_columns(gaps, *keys, GAP_START), GAP_START, gap_end()
    )


def linear_gap_fill() -> Column:
    """Linearly interpolate between the values on either side of a gap, for rows of :func:`explode_gap_slots`.

    Trailing gaps are forward-filled; leading gaps stay NULL.
    """
    left_anchor = Anchor(col(GAP_START) - 1, col("value_before"))
    return on_line(col(SLOT), left_anchor, Anchor(gap_end() + 1, col("value_after")))


def build_filled_grid(
    slots: DataFrame,
    keys: Sequence[str],
    value: str,
    fill: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build a dense grid in which gaps are filled with ``fill`` and flagged as ``imputed``.

    ``fill`` is an expression over :func:`explode_gap_slots` rows and defaults to linear interpolation.
    If ``slots`` is partitioned by series into ``tasks`` partitions, so is the result.
    """
    fill = linear_gap_fill() if fill is None else fill
    missing_slots = explode_gap_slots(find_gap_runs(slots, keys, value), keys)
    observed = drop_null_values(slots, value).select(
        *keys, SLOT, value, lit(False).alias("imputed")
    )
    imputed = missing_slots.select(
        *keys, SLOT, fill.alias(value), lit(True).alias("imputed")
    )
    return observed.unionByName(hash_partition(imputed, tasks, *keys))


def fill_interior_gaps(
    slots: DataFrame, keys: Sequence[str], value: str, tasks: int | None = None
) -> DataFrame:
    """Return every slot from the first non-null value to the last, with gaps linearly interpolated."""
    interior_fill = when(col("value_after").isNotNull(), linear_gap_fill())
    return drop_null_values(
        build_filled_grid(slots, keys, value, interior_fill, tasks), value
    ).drop("imputed")


def find_gaps(slots: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each series' gaps, numbered from 1, with their bounds as timestamps and zero-based positions."""
    return _gaps_by_series(slots, keys, value).select(
        *keys,
        expr(f"bigint(row_number() {over(keys, GAP_START)}) AS gap_id"),
        slot_to_timestamp(GAP_START).alias("start_ts"),
        slot_to_timestamp(gap_end()).alias("end_ts"),
        (col(GAP_START) - col("first_slot")).alias("first_pos"),
        (gap_end() - col("first_slot")).alias("last_pos"),
        col(GAP_LENGTH).alias("length"),
    )


def gap_length_histogram(
    gaps: DataFrame, keys: Sequence[str], bin_width: int = 1
) -> DataFrame:
    """Count gaps, affected series and missing slots per gap length bin; ``length`` is the bin's lower edge."""
    return gaps.groupBy(
        (int_div(GAP_LENGTH, bin_width) * bin_width).alias("length")
    ).agg(
        count("*").alias("gaps"),
        count_distinct(*keys).alias("series"),
        F.sum(GAP_LENGTH).alias("missing_slots"),
    )
