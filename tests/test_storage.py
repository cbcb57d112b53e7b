"""Tests for table storage under reruns, batch replays and write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col
from loadloom.plans.feeds import stage_load_grid
from loadloom.plans.runs import compare_runs
from loadloom.session import wide_row_codegen
from loadloom.sources.files import Folder
from loadloom.sources.scratch import materialize, get_shared_folder, temporary_tables
from tests.builders import readings, write_data_dir


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def failing_rows(spark):
    return spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )


def test_failed_write_preserves_existing_rows(spark, folder):
    table = folder.table("numbers")
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_rows(spark))
    assert ids(table.read()) == [0, 1]


def test_batch_replay_is_idempotent_even_after_compaction(spark, folder):
    table = folder.table("numbers")
    for batch_id in (0, 1, *range(1, 8), 1, 7):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == list(range(8))
    assert len(table.locations()) == 1


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = folder.keyed_table("letters", ["id"])
    for rows in (
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (None, "f"), (3, "g"), (3, "h")],
    ):
        table.upsert(spark.createDataFrame(rows, "id int, letter string"))
    assert sorted(row.letter for row in table.read().collect()) == list("cefgh")
    for _ in range(6):
        table.upsert(spark.sql("SELECT 2 AS id, 'c' AS letter"))
    assert sorted(
        row.letter for row in folder.table("letters").read().collect()
    ) == list("cefgh")


def test_compaction_limits_directory_count_and_preserves_previous_runs(spark, folder):
    folder.keyed_table("numbers", ["id"]).upsert(
        spark.sql("SELECT 9 AS id, 0 AS batch")
    )
    [previous_run_path] = folder.table("numbers").locations()
    table = folder.keyed_table("numbers", ["id"])
    for batch_id in range(1, 74):
        table.upsert(spark.sql(f"SELECT {batch_id % 3} AS id, {batch_id} AS batch"))
    assert sorted(table.read().collect()) == [(0, 72), (1, 73), (2, 71), (9, 0)]
    assert len(folder.table("numbers").locations()) == 4
    assert (
        len(list(Path(folder.path, "numbers").glob("write=*"))) == 4 + 8 + 1
        and Path(previous_run_path).exists()
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as write_temp_table:
        [path] = write_temp_table(spark.range(3, numPartitions=1)).inputFiles()
        assert Folder(spark, path).exists()
    assert not Folder(spark, path).exists()


def test_csv_table_writes_header_and_preserves_types(spark, folder):
    df = spark.sql(
        """SELECT 1 AS n, ' a,"b"' AS name, TIMESTAMP_NTZ '2019-03-10 02:30:00' AS ts, 1d / 3 AS mae"""
    )
    table = folder.csv_table("trials")
    assert table.replace(df).collect() == df.collect()
    [csv_path] = Path(table.locations()[0]).glob("*.csv")
    assert csv_path.read_text().startswith("n,name,ts,mae\n")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_wide_row_codegen_restores_config_after_exception():
    settings = {"spark.sql.codegen.hugeMethodLimit": "12345"}
    session = SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__)
    )
    with pytest.raises(ZeroDivisionError), wide_row_codegen(session):
        raise ZeroDivisionError
    assert list(settings.values()) == ["12345"]


def test_stage_load_grid_partitions_by_month_and_is_idempotent(spark, tmp_path, folder):
    data_dir = write_data_dir(
        tmp_path, load_readings=readings(1, [1, 2], "2018-12-31 23:30", "45min")
    )
    for _ in range(2):
        stage_load_grid(spark, data_dir, folder.path)
    table_path = Path(folder.table("load_grid").locations()[0])
    assert {
        str(path.parent.relative_to(table_path))
        for path in table_path.rglob("*.parquet")
    } == {
        "year=2018/month=12",
        "year=2019/month=1",
    }
    assert folder.table("load_grid").read().count() == 4
