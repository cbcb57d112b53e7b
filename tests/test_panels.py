"""Tests for wide-format input files, reshaping and panel data operators."""

import re
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from loadloom.columns import LOAD, TS, ZONE
from loadloom.operators import panel
from loadloom.operators.salting import join_salted
from loadloom.operators.shapes import hourly_pivot
from loadloom.plans.inputs import STUDY_PERIOD, Inputs
from loadloom.sources.holidays import national_holidays
from tests.builders import (
    MONDAY,
    QUARTER_HOUR,
    to_spark,
    blanked,
    collect_sorted,
    readings,
    slot_table,
)
from tests.comparison import get_physical_plan

GERMAN_LOAD = "de_load_actual_entsoe_transparency"


def write_input_files(data_dir: Path, *pdfs: pd.DataFrame) -> str:
    (data_dir / "load_wide.csv").mkdir()
    for file_index, pdf in enumerate(pdfs):
        pdf.to_csv(data_dir / "load_wide.csv" / f"{file_index}.csv", index=False)
    return str(data_dir)


def test_trim_to_common_start_without_grouping(spark):
    readings_pdf = pd.concat(
        [
            readings(1, [1, 2, 3]),
            readings(2, [np.nan, 5, np.nan]),
            readings(3, [np.nan] * 3),
        ]
    )
    trimmed_df = panel.trim_to_common_start(
        to_spark(spark, readings_pdf), ZONE, LOAD, by=()
    )
    assert (
        collect_sorted(trimmed_df, TS)[TS].tolist()
        == [MONDAY + QUARTER_HOUR] * 3 + [MONDAY + 2 * QUARTER_HOUR] * 3
    )


def test_null_key_matches_neither_include_nor_exclude_list(spark):
    df = spark.createDataFrame([("DE",), ("LU",), (None,)], "country string")
    assert {
        row.country
        for row in panel.filter_series(df, "country", include=["LU"]).collect()
    } == {"LU"}
    assert {
        row.country
        for row in panel.filter_series(df, "country", exclude=["LU"]).collect()
    } == {"DE", None}


def test_conform_columns_renames_reorders_casts_and_rounds(spark):
    df = spark.createDataFrame(
        [(1.23456, 1, "x")], "temp double, flag long, other string"
    )
    conformed_df = panel.conform_columns(
        df, {"temp": "temperature"}, {"flag": "tinyint", "temperature": "double"}, 2
    )
    assert conformed_df.dtypes == [("flag", "tinyint"), ("temperature", "double")]
    assert tuple(conformed_df.first()) == (1, 1.23)


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark):
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, id, 0) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS found")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], rows_per_salt=100)
    result = collect_sorted(joined_df, "key")
    assert len(result) == 6000 and result["found"].equals(
        (result["key"] + 1).where(result["key"] < 3000)
    )
    assert re.search(r"hashpartitioning\(key\S+ _salt", get_physical_plan(joined_df))


def test_hourly_pivot_drops_day_with_null_hour_unless_null_as_zero(spark):
    slots_df = slot_table(spark, {1: blanked(np.ones(96), (4, 5))})
    assert hourly_pivot(slots_df, ZONE, LOAD).isEmpty()
    assert hourly_pivot(slots_df, ZONE, LOAD, null_as_zero=True).first()[2:5] == (
        4,
        0,
        3,
    )


def test_national_holidays_handle_easter_offsets_and_exceptions(spark):
    holidays = {tuple(row) for row in national_holidays(spark, [2014, 2017]).collect()}
    assert {
        ("DE", date(2017, 4, 14)),
        ("AT", date(2017, 6, 15)),
        ("DE", date(2017, 10, 31)),
    } <= holidays
    assert ("NL", date(2014, 4, 26)) in holidays
    assert (
        not {
            ("DE", date(2014, 10, 31)),
            ("HU", date(2014, 4, 18)),
            ("NL", date(2014, 4, 27)),
        }
        & holidays
    )


def test_scan_pushes_down_period_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(Inputs(spark, sample_dir, STUDY_PERIOD).slots())
    assert (
        f"GreaterThanOrEqual(utc_timestamp,{datetime(2015, 1, 1):%Y-%m-%dT%H:%M})"
        in plan
    )
    assert "received_at" not in plan
