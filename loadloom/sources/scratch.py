"""Storage for intermediate results in the shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadloom.session import read_with_small_partitions, setting
from loadloom.sources.files import Folder
from loadloom.sources.storage import parquet_options

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may do without one; it gets a temporary folder that lasts as long as the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = Folder(
        spark, Path(tempfile.gettempdir(), f"loadloom-{uuid.uuid4().hex}").as_uri()
    )
    temp_folder.create_for_this_run()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/loadloom/{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a write-once temporary path that is deleted when the application exits."""
    parent_dir = unique_path(spark, "scratch")
    Folder(spark, parent_dir).create_for_this_run()
    return f"{parent_dir}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, this preserves column pruning, predicate pushdown and accurate size
    statistics for downstream queries.
    """
    return _store(df, scratch_path(df.sparkSession))


def materialize_with_small_partitions(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but always read back in small partitions, for narrow rows that scan tasks buffer."""
    path = scratch_path(df.sparkSession)
    schema = _store(df, path).schema
    return read_with_small_partitions(
        df.sparkSession, lambda session: session.read.schema(schema).parquet(path)
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    folder = Folder(spark, unique_path(spark, "scratch"))
    with folder.created_for_a_while():
        yield lambda df: _store(df, f"{folder.path}/{uuid.uuid4().hex}")


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Upstream shuffle files are never reused, so delete them immediately."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.options(**parquet_options(df)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage without columnar encoding overhead. Use when all columns are read."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
