"""Test that large feeds are partitioned by row count, shuffled once, and produce the same results as small feeds."""

import re

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from loadloom.cli import find_jobs
from loadloom.operators import layout, ordered
from loadloom.plans.inputs import Inputs
from loadloom.sources.storage import StoredTable
from loadloom.sql_statements import sql_statements
from tests.builders import (
    SLOTS_PER_WEEK,
    blanked,
    write_messy_data_dir,
    readings,
    seasonal_load,
    sine_wave,
    weather,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

JOBS, ROWS_PER_TASK = find_jobs(), 4000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write one zone with gaps, one skewed zone too large for a single task, and many zones with short histories."""
    readings_with_gaps = readings(
        1,
        blanked(
            seasonal_load(4 * SLOTS_PER_WEEK, noise=0.05), (0, 2), (300, 40), (2500, 3)
        ),
    )
    skewed_readings = readings(
        2, seasonal_load(12 * SLOTS_PER_WEEK, noise=0.05), step=pd.Timedelta(minutes=5)
    )
    zone_readings = [
        readings_with_gaps,
        skewed_readings,
        *(readings(zone, seasonal_load(150, noise=0.05)) for zone in range(3, 43)),
    ]
    hourly_weather = [weather(zone, 10 + sine_wave(4 * 168, 50, 5)) for zone in (1, 2)]
    return write_messy_data_dir(
        tmp_path_factory.mktemp("uneven"),
        load_readings=zone_readings,
        weather_readings=hourly_weather,
    )


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(layout, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(ordered, "LONGEST_WHOLE", 1000)


@pytest.fixture
def stored_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each stored table, keyed by table name."""
    plans, original_replace = {}, StoredTable.replace

    def replace_spy(table, df, verify=None):
        plans[table.path.rpartition("/")[2]] = get_physical_plan(df)
        return original_replace(table, df, verify)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    return plans


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning columns and partition count of each hash shuffle in the plan."""
    return [
        re.sub(r"#\d+L?", "", partitioning)
        for partitioning in re.findall(r"Arguments: hashpartitioning\((.*)\), ", plan)
    ]


def test_skewed_zone_is_pre_aggregated_before_partitioning_by_zone(
    spark, data_dir, small_tasks
):
    inputs = Inputs(spark, data_dir)
    slots = inputs.by_zone().slots()
    assert_same_rows(slots, inputs.slots().toArrow())
    assert "zone_id, utc_timestamp, load_actual, 3" in get_shuffle_partitionings(
        get_physical_plan(slots)
    )
    assert slots.select("zone_id", spark_partition_id()).distinct().count() == 42


def test_wavelet_features_do_not_shuffle_by_tile(spark, data_dir, monkeypatch):
    expected = JOBS["wavelet_features"](spark, data_dir).toArrow()
    monkeypatch.setattr(layout, "ROWS_PER_TASK", ROWS_PER_TASK)
    result = JOBS["wavelet_features"](spark, data_dir)
    assert "_tile" not in str(get_shuffle_partitionings(get_physical_plan(result)))
    assert_same_rows(result, expected)


def max_tasks_per_stage(spark, job_name: str, data_dir: str) -> int:
    """Run a job, check it against its SQL equivalent, and return the largest task count of any stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    result = JOBS[job_name](spark, data_dir)
    sc.setLocalProperty("spark.jobGroup.id", job_name)
    try:
        assert_same_rows(result, run_sql(sql_statements()[job_name], data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_zone_partitioned_slots_filter_before_shuffle_and_avoid_aggregation(
    spark, data_dir, monkeypatch
):
    inputs = Inputs(spark, data_dir)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", inputs.readings().count() - 1)
    slots, expected = (
        source.slots().where("slot % 977 > 5") for source in (inputs.by_zone(), inputs)
    )
    plan = get_physical_plan(slots)
    assert "Aggregate" not in plan and plan.index("% 977") < plan.index(
        "hashpartitioning"
    )
    assert_same_rows(slots, expected.toArrow())
