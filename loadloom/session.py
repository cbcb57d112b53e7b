"""Temporary Spark configuration overrides and a session factory for local mode.

The library works with any session and restores the settings it changes. On a cluster, let
``spark-submit`` build the session and set ``spark.checkpoint.dir`` to a shared folder.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tune for batch throughput over short GC pauses, and reserve space for large amounts of generated code.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=15",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
)

# The JVM does not JIT-compile methods above this bytecode size, so skip whole-stage codegen for such stages.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_LONGEST_COMPILED_METHOD = "8000"

# A reading takes about four bytes on disk, so the default 128 MB would put 30 million rows in one task.
_SCAN_LIMIT = "spark.sql.files.maxPartitionBytes"
_SMALL_SCAN = "8m"

# Fits one tile of load and weather plus its halo (overlap rows). Larger window partitions use the spillable buffer.
_MAX_BUFFERED_TILE_ROWS = "32768"

LOCAL_SETTINGS = {
    _METHOD_LIMIT: _LONGEST_COMPILED_METHOD,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    # Files of a few megabytes still hold millions of readings, so split them across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each sort and aggregation allocates a full memory page, and the default is far larger than a local task's data.
    "spark.buffer.pageSize": "2m",
    # Most jobs start with the same stages, so caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for actions run in this context, and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def shuffles_into(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Run aggregations and joins with exactly ``tasks`` shuffle partitions; ``None`` keeps the session settings."""
    with ExitStack() as stack:
        if tasks:
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", str(tasks))
            )
            stack.enter_context(
                setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")
            )
        yield


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small scan partitions for actions whose scan tasks buffer their input to sort, aggregate or shuffle it."""
    return setting(spark, _SCAN_LIMIT, _SMALL_SCAN)


def read_with_small_partitions(
    spark: SparkSession, reader: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Apply :func:`small_scan_partitions` to a lazy DataFrame whose actions the caller runs later.

    File splits follow the settings of the session that opened the files, so ``reader`` runs in a separate session.
    """
    scan_session = spark.newSession()
    view_name = f"loadloom_{uuid.uuid4().hex}"
    settings = spark.conf.getAll | {_SCAN_LIMIT: _SMALL_SCAN}
    for name, value in settings.items() - scan_session.conf.getAll.items():
        # Application-wide settings cannot be changed at runtime and already apply to the new session.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    reader(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def wide_row_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the generated method size for actions on wide rows of about a hundred columns.

    Whole-stage codegen fuses such a stage into one method that is too large to JIT-compile, making it
    several times slower. Within this context, those stages fall back to per-operator code generation.
    """
    return setting(spark, _METHOD_LIMIT, _LONGEST_COMPILED_METHOD)


def in_memory_window_buffers(spark: SparkSession) -> AbstractContextManager[None]:
    """Buffer each tile as in-memory rows so window functions do not decode it again for every frame."""
    return setting(
        spark,
        "spark.sql.windowExec.buffer.in.memory.threshold",
        _MAX_BUFFERED_TILE_ROWS,
    )


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow tables that are co-partitioned by series to be joined on series and slot without a shuffle."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("loadloom")
    return builder.config(
        map={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()
