"""Test column expressions against known expected values."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadloom.functions import clock, numeric
from loadloom.functions.metrics import error_metrics
from tests.awkward_tables import MALFORMED_TIMESTAMPS
from tests.builders import to_spark


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression with the given values as column ``x``."""
    return (
        lambda column, values: to_spark(spark, pa.table({"x": values}))
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


def test_slots_round_down_before_epoch_and_across_dst_transition(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2019, 3, 10, 2, 31),
    ]
    slot_starts = [datetime(1969, 12, 31, 23, 45), datetime(2019, 3, 10, 2, 30)]
    assert (
        evaluate(clock.slot_to_timestamp(clock.timestamp_to_slot("x")), timestamps)
        == slot_starts
    )
    assert evaluate(clock.slot_date(clock.timestamp_to_slot("x")), timestamps) == [
        start.date() for start in slot_starts
    ]


def test_parse_utc_returns_null_for_malformed_or_invalid_timestamps(evaluate):
    parsed = evaluate(
        clock.parse_utc("x"),
        ["2016-02-29T23:45:00Z", "2015-06-30T23:59:60Z", *MALFORMED_TIMESTAMPS],
    )
    assert parsed[0] == datetime(2016, 2, 29, 23, 45)
    assert set(parsed[1:]) == {None}


def test_round_to_matches_numpy(evaluate):
    values = [0.125, 1.015, 2.675, -0.135, 7.0]
    assert evaluate(numeric.round_to("x", 2), values) == np.round(values, 2).tolist()


def test_scaled_ratio_rounds_half_to_even(evaluate):
    assert evaluate(numeric.scaled_ratio("x", lit(800), 10_000), [1, 3, 800]) == [
        12,
        38,
        10_000,
    ]
    assert evaluate(numeric.scaled_ratio("x", "x", 10_000), [0, 2**62]) == [
        None,
        10_000,
    ]


def test_error_metrics_skip_rows_with_null_actual_or_prediction(spark):
    df = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 180.0), (None, 1.0), (1.0, None)], "y double, p double"
    )
    assert tuple(df.select(error_metrics("y", "p")).first()) == pytest.approx(
        (2, 15, 0.1)
    )
