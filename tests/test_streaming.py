"""Tests for streaming tables with late-arriving data, replays and interrupted batches."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv

from loadloom.columns import DAY, LOAD, TS
from loadloom.sources.files import Folder
from loadloom.sources.scratch import get_shared_folder
from loadloom.streaming import incremental, jobs
from loadloom.streaming.live_tables import GapAlerts, HourlyLoad
from tests.builders import (
    MONDAY,
    QUARTER_HOUR,
    to_arrow,
    to_spark,
    readings,
    write_data_dir,
)
from tests.comparison import get_physical_plan


def fail_before_next_commit(monkeypatch, table_name: str) -> None:
    """Simulate a job crash by failing the table's next write after its files are written but before the commit."""
    original_publish = Folder.publish_text

    def failing_publish(marker_folder: Folder, name: str, text: str) -> None:
        if f"/{table_name}/" in marker_folder.path:
            monkeypatch.undo()
            raise InterruptedError("stopped")
        original_publish(marker_folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", failing_publish)


def write_feed_half(source_dir: str, data_dir: Path, offset: int) -> None:
    """Write every other row of each feed, so the second half contains late data for nearly every hour."""
    for name in ("load_readings.parquet", "weather_readings.parquet", "load_wide.csv"):
        feed_dir = data_dir / name
        arrow_table = pq.read_table(Path(source_dir, name).with_suffix(".parquet"))[
            offset::2
        ]
        feed_dir.mkdir(exist_ok=True)
        (write_csv if feed_dir.suffix == ".csv" else pq.write_table)(
            arrow_table, feed_dir / f"{offset}{feed_dir.suffix}"
        )


def test_late_readings_split_and_retract_gap_alert(spark, folder):
    alerts = GapAlerts(folder)

    def apply_and_get_alerts(
        batch_id: int, start_slot: int, step: int, count: int
    ) -> list[tuple]:
        batch_pdf = readings(
            1, [1.0] * count, MONDAY + start_slot * QUARTER_HOUR, step * QUARTER_HOUR
        )
        alerts.apply(to_spark(spark, batch_pdf), batch_id)
        return [
            (row.length, row.band)
            for row in alerts.read().orderBy("gap_start").collect()
        ]

    assert apply_and_get_alerts(0, start_slot=0, step=200, count=2) == [(199, "long")]
    assert apply_and_get_alerts(1, start_slot=31, step=30, count=2) == [
        (30, "middle"),
        (138, "middle"),
    ]
    assert apply_and_get_alerts(2, start_slot=1, step=30, count=7) == []


def test_refresh_replays_interrupted_batch_and_rewrites_only_affected_days(
    spark, tmp_path, folder, monkeypatch
):
    early_pdf = readings(1, [10.0] * 3, step="1D")
    late_pdf = readings(1, [30.0], MONDAY + QUARTER_HOUR).assign(
        received_at=MONDAY + 9000 * QUARTER_HOUR
    )
    incremental.refresh_daily_stats(
        spark,
        write_data_dir(tmp_path / "early", load_readings=early_pdf),
        folder.path,
        1,
    )

    data_dir = write_data_dir(tmp_path / "late", load_readings=[early_pdf, late_pdf])
    fail_before_next_commit(monkeypatch, "progress")
    with pytest.raises(InterruptedError):
        incremental.refresh_daily_stats(spark, data_dir, folder.path, 1)
    daily_stats = (
        incremental.refresh_daily_stats(spark, data_dir, folder.path, 1)
        .orderBy(DAY)
        .collect()
    )

    assert [(row.known_slots, row.mean_load) for row in daily_stats] == [
        (2, 20),
        (1, 10),
        (1, 10),
    ]
    assert spark.read.parquet(folder.table("daily_stats").locations()[-1]).count() == 1


def write_readings_file(data_dir: Path, name: str, pdf) -> None:
    (data_dir / "load_readings.parquet").mkdir(exist_ok=True)
    pq.write_table(
        to_arrow(pdf), data_dir / "load_readings.parquet" / f"{name}.parquet"
    )


def test_refresh_ingests_new_rows_with_equal_or_older_received_at(
    spark, tmp_path, folder
):
    for i, (load, received_slot) in enumerate([(10, 50), (30, 50), (80, 9)]):
        pdf = readings(1, [load], MONDAY + i * QUARTER_HOUR).assign(
            received_at=MONDAY + received_slot * QUARTER_HOUR
        )
        write_readings_file(tmp_path, f"part {i}", pdf)
        [stats] = incremental.refresh_daily_stats(
            spark, str(tmp_path), folder.path, 1
        ).collect()
    assert (stats.known_slots, stats.mean_load, stats.last_received_at) == (
        3,
        40,
        MONDAY + 50 * QUARTER_HOUR,
    )
    assert incremental.refresh_daily_stats(
        spark, str(tmp_path), folder.path
    ).collect() == [stats]
    assert folder.table("readings").read().count() == 3


def test_daily_errors_are_recomputed_for_late_or_retracted_forecasts(
    spark, tmp_path, folder
):
    def publish_and_score(*row_indices: int) -> list[tuple]:
        forecasts = actuals.iloc[list(row_indices)].rename(
            columns={LOAD: "load_forecast"}
        )
        write_data_dir(
            tmp_path,
            load_forecasts=forecasts.assign(issued_at=MONDAY, load_forecast=0.0),
        )
        errors_df = jobs.stream_forecast_error(spark, str(tmp_path), folder.path)
        return sorted((row.day.day, row.scored, row.mae) for row in errors_df.collect())

    actuals = readings(1, [1, 3, 10, 30], step="12h")
    write_readings_file(tmp_path, "all", actuals)
    assert publish_and_score(0) == [(1, 1, 1)]
    assert publish_and_score(0, 1, 2, 3) == [(1, 2, 2), (2, 2, 20)]
    assert publish_and_score(2, 3) == [(2, 2, 20)]


def test_refresh_returns_no_rows_for_empty_feed(spark, tmp_path):
    (tmp_path / "load_readings.parquet").mkdir()
    assert incremental.refresh_daily_stats(spark, str(tmp_path)).isEmpty()


def test_correction_reads_only_matching_month_partition(spark, folder):
    corrected_loads = incremental.CorrectedLoads(folder)
    readings_pdf = readings(1, [1, 2, 3], step="31D")
    corrected_loads.start_from(to_spark(spark, readings_pdf))
    matched_df = corrected_loads.table.read(
        matching=to_spark(spark, readings_pdf[["zone_id", TS]][1:2])
    )
    assert re.search(
        r"PartitionFilters: .*month_start#\d+ = 2018-02-01",
        get_physical_plan(matched_df),
    )


def test_late_reading_pushes_down_day_and_bucket_filters_and_cleans_up_scratch(
    spark, folder
):
    hourly_load = HourlyLoad(folder)
    scratch_folder = Folder(spark, f"{get_shared_folder(spark)}/loadloom")
    names_before = scratch_folder.names()
    hourly_load.apply(to_spark(spark, readings(1, [1, 2, 3], step="31D")), 0)
    with hourly_load.ledger.touched_by(to_spark(spark, readings(1, [5])), 4) as df:
        assert re.search(
            r"PushedFilters: .*EqualTo\(day,2018-01-01\), EqualTo\(series_bucket",
            get_physical_plan(df),
        )
    assert scratch_folder.names() == names_before
