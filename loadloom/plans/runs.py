"""Feature importance analysis and comparison of logged training runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from loadloom.columns import ZONE
from loadloom.functions.numeric import nan_to_null
from loadloom.operators import importance
from loadloom.plans.inputs import Inputs
from loadloom.sources.job_folder import JobFolder

RUN = ("run_id",)


def _filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(col("run_status") == "FINISHED")


def rank_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's features by descending importance, with shares and running totals for choosing a threshold."""
    importances_df = importance.logged_importances(
        Inputs(spark, data_dir).table("model_runs"), RUN
    )
    return importance.rank_importance(importances_df, RUN)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features with at least 0.2% of total importance in each zone's latest finished run with importances."""
    runs_df = _filter_finished_runs(Inputs(spark, data_dir).table("model_runs")).filter(
        importance.has_importance("importances")
    )
    recency_window = Window.partitionBy(*ZONE).orderBy(
        desc("started_at"), desc("run_id")
    )
    latest_runs_df = runs_df.withColumn(
        "age", row_number().over(recency_window)
    ).filter(col("age") == 1)
    selected_df = importance.select_features(
        importance.logged_importances(latest_runs_df, [*ZONE, *RUN]), [*ZONE, *RUN]
    )
    return selected_df.select(*ZONE, "feature", *RUN, "importance", "share")


def compare_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed runs into the results table, then rank finished runs per experiment and zone.

    Only the latest state of each run is stored, so a run in progress is ranked once a later export marks it finished.
    """
    results_table = JobFolder(spark, output_dir).keyed_table("run_results", RUN)
    runs_df = Inputs(spark, data_dir).table("model_runs").drop("importances")
    results_table.upsert(
        runs_df.subtract(results_table.read()) if results_table.exists() else runs_df
    )
    return importance.compare_runs(
        _filter_finished_runs(results_table.read()), ["experiment_name", *ZONE]
    ).select(
        *RUN,
        "experiment_name",
        *ZONE,
        "run_rank",
        "is_best",
        "mae",
        "mape",
        "mae_over_best",
        "params.max_depth",
        nan_to_null("params.learning_rate").alias("learning_rate"),
        "params.n_estimators",
        nan_to_null("params.subsample").alias("subsample"),
    )
