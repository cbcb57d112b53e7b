"""Mask observed values to evaluate imputation accuracy.

A planned gap is a synthetic gap to mask: a row with ``gap_start`` and ``gap_length``, like a real one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from loadloom.columns import SLOT
from loadloom.functions.metrics import absolute_error
from loadloom.operators.gaps import GAP_LENGTH, GAP_START, gap_end, drop_null_values
from loadloom.operators.grid import explode_range, join_on_slots, repartition_by_columns
from loadloom.operators.impute import fill_gap_slots
from loadloom.operators.intervals import merge_intervals
from loadloom.operators.ordered import OrderedRows, preceding_max
from loadloom.sources.scratch import materialize

# Number of leading slots per series that are never masked, so that imputation methods have a month of history.
PROTECTED_PREFIX_SLOTS = 2879


def flag_overlapping_gaps(
    planned_gaps: DataFrame, keys: Sequence[str], tie_break: str
) -> DataFrame:
    """Compare each planned gap with all earlier gaps in its series, ordered by start and then ``tie_break``.

    Adds ``earlier_stop`` (the first slot after all earlier gaps), ``collides`` (whether the gap overlaps or
    is adjacent to one) and ``shared_slots`` (how many of its slots they already cover).
    """
    start = col(GAP_START)
    stop = gap_end() + 1
    earlier_stop = col("earlier_stop")
    ordered = OrderedRows.by_size(planned_gaps, keys, [GAP_START, tie_break])
    collides = coalesce(start <= earlier_stop, lit(False))
    overlap_length = when(collides, least(stop, earlier_stop) - start).otherwise(0)
    with_earlier_stop = ordered.annotate(earlier_stop=preceding_max(stop)).rows()
    return with_earlier_stop.withColumns(
        {"collides": collides, "shared_slots": overlap_length}
    )


def _merge_planned_gaps(
    planned_gaps: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge planned gaps into disjoint intervals and left join the bounds of their series."""
    longest_per_start = planned_gaps.groupBy(*keys, col(GAP_START).alias("first")).agg(
        F.max(gap_end()).alias("last")
    )
    return merge_intervals(longest_per_start, keys).join(bounds, list(keys), "left")


def _clip_to_series_bounds(skip_slots: int) -> tuple[Column, Column]:
    """Clip an interval to its series, excluding the first ``skip_slots`` slots; the start is NULL if there is no series."""
    first = when(
        col("first_slot").isNotNull(), greatest("first", col("first_slot") + skip_slots)
    )
    return first, least("last", "last_slot")


def get_masked_slots(
    planned_gaps: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    protected_slots: int = PROTECTED_PREFIX_SLOTS,
) -> DataFrame:
    """Return the distinct slots masked by the planned gaps.

    Intervals are merged and clipped to ``bounds`` before they are exploded, so the result is
    never larger than the series.
    """
    return explode_range(
        repartition_by_columns(
            _merge_planned_gaps(planned_gaps, bounds, keys), *keys, "first"
        ),
        *_clip_to_series_bounds(protected_slots),
    ).select(*keys, SLOT)


def mask_gaps(
    slots: DataFrame, masked_slots: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add a ``masked`` flag and ``to_impute``, the value set to NULL at the slots from :func:`get_masked_slots`."""
    flagged = join_on_slots(
        slots, masked_slots.withColumn("masked", lit(True)), keys
    ).fillna({"masked": False})
    return flagged.select(
        *slots.columns, when(~col("masked"), col(value)).alias("to_impute"), "masked"
    )


def mask_count_audit(
    slots: DataFrame,
    planned_gaps: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value: str,
    protected_slots: int = PROTECTED_PREFIX_SLOTS,
) -> DataFrame:
    """Break down the ``planned`` slot count into its five outcomes, for each series with planned gaps."""

    def sum_interval_lengths(first: Column, last: Column) -> Column:
        return F.sum(greatest(last - first + 1, lit(0)))

    planned_counts = planned_gaps.groupBy(*keys).agg(F.sum(GAP_LENGTH).alias("planned"))
    coverage_counts = (
        _merge_planned_gaps(planned_gaps, bounds, keys)
        .groupBy(*keys)
        .agg(
            sum_interval_lengths(col("first"), col("last")).alias("covered"),
            sum_interval_lengths(*_clip_to_series_bounds(0)).alias("inside"),
            sum_interval_lengths(*_clip_to_series_bounds(protected_slots)).alias(
                "hidden"
            ),
        )
    )
    masked_observations = join_on_slots(
        drop_null_values(slots, value),
        get_masked_slots(planned_gaps, bounds, keys, protected_slots),
        keys,
        "left_semi",
    )
    masked_counts = masked_observations.groupBy(*keys).agg(count("*").alias("blanked"))
    counts = (
        planned_counts.join(coverage_counts, list(keys))
        .join(masked_counts, list(keys), "left")
        .fillna({"blanked": 0})
    )
    return counts.select(
        *keys,
        "planned",
        (col("planned") - col("covered")).alias("lost_to_overlap"),
        (col("covered") - col("inside")).alias("outside_series"),
        (col("inside") - col("hidden")).alias("protected"),
        (col("hidden") - col("blanked")).alias("already_missing"),
        "blanked",
    )


def evaluate_routing(
    slots: DataFrame, masked_slots: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compare the MAE of imputation routed by gap length with linear interpolation, per series and gap ``band``.

    A masked slot is scored only if it had a value and an observed slot precedes it. Masked values never
    leak into the imputation.
    """
    masked = materialize(
        mask_gaps(slots.select(*keys, SLOT, value), masked_slots, keys, value)
    )
    imputed = drop_null_values(
        fill_gap_slots(masked.select(*keys, SLOT, "to_impute"), keys, "to_impute"),
        "line",
    )
    with_actuals = join_on_slots(
        imputed, drop_null_values(masked.filter("masked"), value), keys, "inner"
    )
    return with_actuals.groupBy(*keys, "band").agg(
        count("*").alias("slots"),
        avg(absolute_error(value, "line")).alias("linear_mae"),
        avg(absolute_error(value, "filled")).alias("routed_mae"),
    )
