"""Chronological train/test splits, in which the test data always follows the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from loadloom.columns import DAY
from loadloom.functions.clock import SLOTS_PER_DAY
from loadloom.functions.numeric import int_div
from loadloom.operators.ordered import OrderedRows, series_aggregate, position

HOLDOUT_DAYS = 7
FOLD = "fold"


def time_split(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``split``: 'train' where ``day`` is more than ``days`` before the table's last day, else 'test'."""
    first_test_day = df.select(date_sub(F.max(DAY), days)).scalar()
    return df.withColumn(
        "split", when(col(DAY) < first_test_day, "train").otherwise("test")
    )


def first_test_slot(bounds: DataFrame, days: int = HOLDOUT_DAYS) -> int:
    """Return the first slot of the :func:`time_split` test period for series with the given bounds."""
    last_slot = bounds.select(F.max("last_slot")).first()[0] or 0
    return (last_slot // SLOTS_PER_DAY - days) * SLOTS_PER_DAY


def holdout_last_days(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``split``: 'holdout' for the last ``days`` distinct dates, consecutive or not, else 'train'."""
    first_holdout_day = (
        df.select(DAY)
        .distinct()
        .orderBy(desc(DAY))
        .limit(days)
        .select(F.min(DAY))
        .scalar()
    )
    return df.withColumn(
        "split", when(col(DAY) < first_holdout_day, "train").otherwise("holdout")
    )


def assign_folds(
    series: OrderedRows, folds: int, test_size: int | None = None, gap: int = 0
) -> OrderedRows:
    """Assign rows to expanding-window cross-validation folds.

    Adds ``fold``, the fold whose test set contains the row (0 if none), and ``trains_from``, the first fold
    whose training set contains it. Each test set has ``test_size`` consecutive rows, by default
    ``n div (folds + 1)`` for a series of n rows, and the last one ends at the end of the series. A fold trains on
    all earlier rows except the ``gap`` rows just before its test set. Series with too few rows are dropped.
    """
    test_rows = (
        lit(test_size) if test_size else greatest(int_div("_rows", folds + 1), lit(1))
    )

    def fold_at(row_index: Column) -> Column:
        remaining = col("_rows") - 1 - row_index
        return (
            when(remaining < 0, folds)
            .otherwise(greatest(folds - int_div(remaining, test_rows), lit(0)))
            .cast("int")
        )

    fold_cols = {
        FOLD: fold_at(col("_position")),
        "trains_from": fold_at(col("_position") + gap) + 1,
    }
    return series.annotate(
        _position=position(), _rows=series_aggregate(F.sum, lit(1))
    ).transform(
        lambda df: df.filter(col("_rows") > folds * test_rows + gap)
        .withColumns(fold_cols)
        .drop("_position", "_rows")
    )


def time_series_folds(
    series: OrderedRows, folds: int, test_size: int | None = None, gap: int = 0
) -> DataFrame:
    """Return the train and test row counts and time boundaries for each series and fold of :func:`assign_folds`."""
    keys, time_col = series.keys, series.order[0]
    assigned_df = assign_folds(series, folds, test_size, gap).rows()
    segments_df = assigned_df.groupBy(
        *keys, col(FOLD).alias("tested_by"), "trains_from"
    ).agg(
        count("*").alias("rows"),
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
    )
    per_fold = segments_df.withColumn(
        FOLD, explode(lit(list(range(1, folds + 1))))
    ).groupBy(*keys, FOLD)
    train_filter = f"FILTER (WHERE trains_from <= {FOLD})"
    test_filter = f"FILTER (WHERE tested_by = {FOLD})"
    return per_fold.agg(
        expr(f"sum(`rows`) {train_filter} AS train_rows"),
        expr(f"sum(`rows`) {test_filter} AS test_rows"),
        expr(f"max(`end`) {train_filter} AS train_end"),
        expr(f"min(`start`) {test_filter} AS test_start"),
        expr(f"max(`end`) {test_filter} AS test_end"),
    )
