"""Backtests that mask known load values to compare imputation methods across gap sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.columns import LOAD, TS, ZONE
from loadloom.functions.clock import slot_to_timestamp
from loadloom.operators import anchors, backtest, masks
from loadloom.operators.gaps import GAP_LENGTH, GAP_START, gap_end
from loadloom.operators.grid import with_timestamps
from loadloom.operators.reshape import stack_panels
from loadloom.plans.inputs import Inputs
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import materialize

# Gap sizes, in slots, for the two parts of the study.
STUDY_SIZES = {
    "small_gap_trials": range(2, 95, 4),
    "large_gap_trials": range(100, 476, 25),
}


def sample_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 24 reproducible random anchors per zone, each with room for a small-gap trial window."""
    slots_after = max(STUDY_SIZES["small_gap_trials"]) + backtest.SLOTS_AFTER - 1
    anchors_df = anchors.sample_anchors(
        Inputs(spark, data_dir).bounds(), ZONE, backtest.SLOTS_BEFORE, slots_after
    )
    return with_timestamps(anchors_df, "anchor_ts").select(
        *ZONE, "trial", "candidates", "anchor_ts"
    )


def overlapping_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all masks, flagging those that adjoin or overlap an earlier mask and would merge into a longer gap."""
    return masks.flag_overlapping_gaps(
        Inputs(spark, data_dir).planned_gaps(), ZONE, "mask_id"
    ).select(
        "mask_id",
        *ZONE,
        slot_to_timestamp(GAP_START).alias("start_ts"),
        slot_to_timestamp(gap_end() + 1).alias("end_ts"),
        slot_to_timestamp("earlier_stop").alias("earlier_end"),
        "collides",
        "shared_slots",
    )


def mask_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense test series per zone, with masked slots set to null except in the zone's first month."""
    inputs = Inputs(spark, data_dir)
    masked_slots_df = masks.get_masked_slots(
        inputs.planned_gaps(), inputs.bounds(), ZONE
    )
    return with_timestamps(masks.mask_gaps(inputs.grid(), masked_slots_df, ZONE, LOAD))


def mask_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the planned and actual number of masked values for each zone."""
    inputs = Inputs(spark, data_dir)
    return masks.mask_count_audit(
        inputs.presence(), inputs.planned_gaps(), inputs.bounds(), ZONE, LOAD
    )


def gap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window around each mask, with only that mask applied, as input for an imputation method."""
    inputs = Inputs(spark, data_dir)
    windows_df = with_timestamps(
        backtest.build_gap_windows(
            inputs.slots(), inputs.planned_gaps(), inputs.bounds(), ZONE, LOAD
        )
    )
    return windows_df.select(
        "mask_id", col(backtest.OFFSET).cast("int"), *ZONE, TS, LOAD, "to_impute"
    )


def backtest_planned_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each mask independently and score the four closed-form imputation methods over its full window."""
    inputs = Inputs(spark, data_dir)
    scores_df = backtest.backtest_imputation(
        inputs.slots(), inputs.planned_gaps(), inputs.bounds(), ZONE, LOAD
    )
    return scores_df.select(
        "mask_id", "method", *ZONE, col(GAP_LENGTH).cast("int").alias("gap_size"), "mae"
    )


def backtest_hidden_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the four closed-form methods on masked slots only, excluding them from the profile to avoid leakage."""
    inputs = Inputs(spark, data_dir)
    scores_df = backtest.backtest_imputation(
        inputs.slots(), inputs.planned_gaps(), inputs.bounds(), ZONE, LOAD, "gap"
    )
    return scores_df.select("mask_id", "method", "scored", "mae")


def summarize_gap_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the errors of :func:`backtest_planned_gaps` as CSV and rank the methods per gap size from that export."""
    trials_df = (
        JobFolder(spark, output_dir)
        .csv_table("gap_trials")
        .replace(backtest_planned_gaps(spark, data_dir))
    )
    return backtest.summarize_trials(trials_df, "gap_size")


def evaluate_gap_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all masks at once, impute by gap length, and compare the error with plain linear interpolation."""
    inputs = Inputs(spark, data_dir)
    masked_slots_df = masks.get_masked_slots(
        inputs.planned_gaps(), inputs.bounds(), ZONE
    )
    return masks.evaluate_routing(inputs.slots(), masked_slots_df, ZONE, LOAD)


def imputation_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes_by_part: Mapping[str, Sequence[int]] = STUDY_SIZES,
) -> DataFrame:
    """Compare eight imputation methods across gap sizes at 24 random anchors per zone.

    Each part of the study is exported as CSV, and the result is read back from those exports. The
    ``method_summary`` table stores the mean and standard deviation of the error per gap size and method.
    """
    job_folder = JobFolder(spark, output_dir)
    inputs = Inputs(spark, data_dir).by_zone()
    slots_df = materialize(inputs.slots())
    gap_sizes = sorted(
        {size for part_sizes in sizes_by_part.values() for size in part_sizes}
    )
    anchors_df = materialize(
        anchors.sample_clean_anchors(
            inputs.layout.place(slots_df), ZONE, LOAD, max(gap_sizes)
        )
    )
    scores_df = backtest.compare_imputation_methods(
        slots_df, anchors_df, ZONE, LOAD, gap_sizes
    )
    anchor_ts = slot_to_timestamp(GAP_START).alias("anchor_ts")
    trials_df = materialize(
        scores_df.select(
            *ZONE, col(GAP_LENGTH).alias("n"), "trial", "method", anchor_ts, "mae"
        )
    )
    trials_by_part = {
        name: trials_df.filter(col("n").isin(*sizes_by_part[name]))
        for name in sizes_by_part
    }
    exports_by_part = {
        name: job_folder.csv_table(name).replace(df)
        for name, df in trials_by_part.items()
    }
    job_folder.table("method_summary").replace(
        backtest.summarize_trials(stack_panels(trials_by_part), "n")
    )
    return stack_panels(exports_by_part).select(trials_df.columns)
