"""Reproducible random sampling of anchor slots for backtesting gap imputation.

Samples are derived from hashes of the seed and the series keys, so they are independent of row order,
other series and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from loadloom.columns import SLOT
from loadloom.operators.gap_forecasts import HISTORY_SLOTS, REGRESSION
from loadloom.operators.gaps import drop_null_values
from loadloom.operators.tiles import Tiling

ANCHORS_PER_SERIES = 24
ANCHOR_SEED = 24


def sample_anchors(
    bounds: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    count: int = ANCHORS_PER_SERIES,
    seed: int = ANCHOR_SEED,
) -> DataFrame:
    """Sample up to ``count`` distinct slots per series, with at least ``before`` preceding and ``after`` following slots.

    The ``candidates`` column holds the number of eligible slots. Floyd's sampling algorithm needs only the
    series bounds, so the cost depends on ``count`` rather than on the series length.
    """
    num_candidates = col("candidates")

    def append_sample(selected: Column, upper_bound: Column) -> Column:
        offset = pmod(xxhash64(lit(seed), *keys, upper_bound), upper_bound + 1)
        return array_append(
            selected,
            when(array_contains(selected, offset), upper_bound).otherwise(offset),
        )

    upper_bounds = sequence(
        greatest(num_candidates - count, lit(0)), num_candidates - 1
    )
    sampled_offsets = aggregate(
        upper_bounds, array().cast("array<bigint>"), append_sample
    )
    candidates_df = bounds.withColumn(
        "candidates", col("last_slot") - col("first_slot") + 1 - before - after
    )
    sampled_df = candidates_df.filter(num_candidates > 0).withColumn(
        "_pick", explode(sampled_offsets)
    )
    slots = sampled_df.select(
        *keys, "candidates", (col("first_slot") + before + col("_pick")).alias(SLOT)
    )
    return _sample_by_hash(slots, keys, count, seed)


def sample_clean_anchors(
    slots: DataFrame,
    keys: Sequence[str],
    value: str,
    max_gap_length: int,
    count: int = ANCHORS_PER_SERIES,
    seed: int = ANCHOR_SEED,
) -> DataFrame:
    """Sample ``count`` distinct slots per series where every method can be scored on gaps up to ``max_gap_length``.

    A slot is eligible if its trial window has no missing values and there is enough history to fit a
    forecast. Series with fewer than ``count`` eligible slots are dropped.
    """
    tiling = Tiling(before=HISTORY_SLOTS, after=max_gap_length + 1)
    tile_window = tiling.window(keys)
    slot = col(SLOT)
    is_eligible = (
        (lag(slot).over(tile_window) == slot - 1)
        & (
            lead(slot, max_gap_length + 1).over(tile_window)
            == slot + max_gap_length + 1
        )
        & (lag(slot, REGRESSION.min_known).over(tile_window) >= slot - HISTORY_SLOTS)
    )
    flagged_df = tiling.cut(
        drop_null_values(slots, value).select(*keys, SLOT)
    ).withColumn("usable", is_eligible)
    sampled_df = _sample_by_hash(
        tiling.trim(flagged_df).filter("usable").drop("usable"), keys, count, seed
    )
    counted_df = sampled_df.withColumn(
        "_drawn", F.count("*").over(Window.partitionBy(*keys))
    )
    return counted_df.filter(col("_drawn") == count).drop("_drawn")


def _sample_by_hash(
    slots: DataFrame, keys: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Keep the first ``count`` slots per series in hash order and number them as ``trial``.

    Each task applies the limit before the shuffle.
    """
    hash_window = Window.partitionBy(*keys).orderBy(
        xxhash64(*keys, SLOT, lit(seed)), SLOT
    )
    return slots.withColumn("trial", row_number().over(hash_window)).filter(
        col("trial") <= count
    )
