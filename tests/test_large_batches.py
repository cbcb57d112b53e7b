"""A large batch moves once, to the task of its day and zone, and gives the same table as a small one."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from loadloom.operators import layout
from loadloom.sources import storage
from loadloom.sql_statements import sql_statements
from tests.builders import (
    blanked,
    write_messy_data_dir,
    readings,
    seasonal_load,
    sine_wave,
    weather,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch):
    """Check a job on late and repeated rows with a crowded day, and give the plans of its writes by table."""
    crowded = readings(2, seasonal_load(1200, noise=0.1), step="1min")
    loads = [readings(1, blanked(seasonal_load(600, noise=0.1), (90, 12))), crowded]
    whole = write_messy_data_dir(
        tmp_path / "whole",
        load_readings=loads,
        weather_readings=weather(1, sine_wave(140, 24)),
    )
    for feed in ("load_readings.parquet", "weather_readings.parquet"):
        (tmp_path / feed).mkdir()
        for half in (0, 1):
            pq.write_table(
                pq.read_table(f"{whole}/{feed}")[half::2],
                tmp_path / feed / f"{half}.parquet",
            )
    plans = defaultdict(str)
    save = DataFrameWriter.save

    def noted(self, path, *given, **named):
        plans[path.split("/")[-2]] += re.sub(r"#\d+L?", "", get_physical_plan(self._df))
        save(self, path, *given, **named)

    def run(job):
        assert_same_rows(
            job(spark, str(tmp_path)), run_sql(sql_statements()[job.__name__], whole)
        )
        return plans

    monkeypatch.setattr(layout, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(DataFrameWriter, "save", noted)
    return run


def test_only_cells_of_several_batches_are_shuffled_for_reading(
    spark, folder, monkeypatch
):
    table = folder.keyed_table("numbers", ["id"], cell=[expr("id div 10")])
    for batch, ids in enumerate([[1, 2, 11, None], [2, 21, 21, None]]):
        table.upsert(
            spark.createDataFrame([(one, batch) for one in ids], "id int, batch int")
        )
    expected = sorted([(1, 0), (11, 0), (2, 1), (21, 1), (21, 1), (None, 1)], key=str)
    assert sorted(map(tuple, table.read().collect()), key=str) == expected
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(table.read())
    monkeypatch.setattr(storage, "_MOST_BROADCAST_CELLS", 1)
    assert sorted(map(tuple, table.read().collect()), key=str) == expected
