"""Job output tables with atomic commits, so a job can be interrupted and rerun at any point.

Each write goes to its own directory and becomes visible only once its commit marker exists::

    <table>/write=0000000003-part-1f2e.../        Parquet or CSV files, written by Spark
    <table>/_finished/0000000003-part-1f2e...     commit marker containing the schema

An interrupted write leaves the previous data readable, and a rerun never duplicates rows. Compaction is tiered:
every eight batches are merged into one write, every eight of those again, and so on. This keeps the number of
active directories low while rewriting each row only a few times. A table instance deletes compacted writes only
if it created them; all other superseded directories are left to the storage retention policy. A table supports
one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    desc,
    expr,
    lit,
    rank,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadloom.functions.numeric import quoted
from loadloom.sources.files import Folder

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Makes Spark validate each file's header against the declared schema.
    "enforceSchema": "false",
}

Verifier = Callable[[DataFrame], None]

MONTH = "month_start"
# Compression codec for tables that retain full history and keep growing.
COMPACT_CODEC = "zstd"

_WHOLE, _PART, _SINCE = "whole", "part", "since"
_COMPACTION_FAN_IN = 8
_BATCH, _CELL = "_batch", "_cell"
_MOST_BROADCAST_CELLS = 1_000_000


class _Write(NamedTuple):
    batch: int
    name: str


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return write options that disable dictionary encoding for double columns.

    Measurements rarely repeat, so dictionary encoding doubles the write time and saves little space.
    """
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }


def null_safe_anti_join(
    new_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new_df`` with no match in ``existing_df`` on ``join_keys``, treating NULLs as equal."""
    join_condition = " AND ".join(
        f"_new.{name} <=> _old.{name}" for name in map(quoted, join_keys)
    )
    return new_df.alias("_new").join(
        existing_df.alias("_old"), expr(join_condition), "left_anti"
    )


def build_pushdown_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate that restricts each column to the values it has in ``df``.

    Distinct values are collected to the driver, so use this only for dates and bucket numbers.
    """
    value_sets = df.select(
        *(collect_set(name).cast("array<string>") for name in df.columns)
    ).first()
    literals = (
        ", ".join(f"{dtype}('{value}')" for value in values)
        for (_, dtype), values in zip(df.dtypes, value_sets)
    )
    return expr(
        " AND ".join(
            f"{name} IN ({values or 'NULL'})"
            for name, values in zip(df.columns, literals)
        )
    )


class StoredTable:
    """A table that supports full overwrites and appends in numbered batches.

    With ``sort_by``, each write is rebalanced into a few files per partition and sorted by those columns.
    ``compression`` overrides the session's compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._format = file_format
        self._compression = compression
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._markers = Folder(spark, f"{path}/_finished")
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def last_batch(self) -> int:
        """Return the batch ID of the latest committed write, or -1 if there is none."""
        return max((write.batch for write in self._writes()), default=-1)

    def locations(self) -> list[str]:
        """Return the active data directories. All others under the table path are superseded or uncommitted."""
        return [self._location(write.name) for write in self._writes()]

    def read(self, part: slice = slice(None)) -> DataFrame:
        """Read the current rows, or only the ``part`` slice of :meth:`locations`, using the stored schema."""
        writes = self._writes()[part]
        if not writes:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(
            json.loads(self._markers.read_text(writes[-1].name))
        )
        return self._load([write.name for write in writes], schema)

    def replace(self, df: DataFrame, verify: Verifier | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back. Nothing is committed if ``verify`` raises."""
        return self._write(df, self.last_batch() + 1, _WHOLE, verify)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        in_place: bool = False,
    ) -> DataFrame:
        """Append rows and return them. Batch IDs must increase; replaying a committed batch is a no-op.

        ``compact_fn`` selects the rows to retain when several batches are compacted into one write.
        ``in_place`` skips the rebalance, for batches whose partitioning already produces well-sized files.
        """
        last_batch_id = self.last_batch()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= last_batch_id:
            return df
        written_df = self._write(df, batch_id, _PART, in_place=in_place)
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * _COMPACTION_FAN_IN) == 0:
            compaction_span *= _COMPACTION_FAN_IN
        if compaction_span > 1:
            self._fold(batch_id + 1 - compaction_span, compact_fn)
        return written_df

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.append(null_safe_anti_join(df, self.read(), keys) if self.exists() else df)

    def _fold(
        self, start_batch_id: int, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the writes from ``start_batch_id`` onward into a single write.

        Superseded writes are retained until the next compaction so that in-flight readers can finish.
        """
        active_writes = self._writes()
        for name in self._own_writes - {write.name for write in active_writes}:
            Folder(self.spark, f"{self._markers.path}/{name}").remove()
            Folder(self.spark, self._location(name)).remove()
            self._own_writes.remove(name)
        start_index = sum(write.batch < start_batch_id for write in active_writes)
        self._write(
            compact_fn(self.read(slice(start_index, None))),
            active_writes[-1].batch,
            f"{_SINCE}{start_batch_id}",
        )

    def _writes(self) -> list[_Write]:
        """Return the committed writes not superseded by a later overwrite or compaction."""
        writes = []
        for name in self._markers.names():
            batch_id, kind, _ = name.split("-")
            start_batch_id = int(
                {_WHOLE: "0", _PART: batch_id}.get(kind, kind.removeprefix(_SINCE))
            )
            writes = [
                *(write for write in writes if write.batch < start_batch_id),
                _Write(int(batch_id), name),
            ]
        return writes

    def _location(self, name: str) -> str:
        return f"{self.path}/write={name}"

    def _load(self, names: Sequence[str], schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .options(basePath=self.path, **self._options)
        )
        return reader.load(list(map(self._location, names))).selectExpr(
            *map(quoted, schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        kind: str,
        verify: Verifier | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        name = f"{batch_id:010d}-{kind}-{uuid.uuid4().hex}"
        options = self._options or parquet_options(df)
        if self._compression:
            options = options | {"compression": self._compression}
        if self._sort_by:
            df = df if in_place else df.hint("rebalance", *self._partition_by)
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        df.write.save(
            self._location(name),
            self._format,
            partitionBy=self._partition_by,
            **options,
        )
        written_df = self._load([name], df.schema)
        if verify:
            verify(written_df)
        self._markers.publish_text(name, df.schema.json())
        self._own_writes.add(name)
        return written_df


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    A batch writes only the rows it changes, regardless of table size, and readers resolve each key to its
    latest batch. If a batch contains several rows for a key, they jointly replace that key's earlier rows.
    With ``time``, which must be a key column, the table is partitioned by month and lookups prune partitions.
    ``cell`` is a coarser grouping key derived from ``keys``, such as series and day. When it is set, a full
    table read shuffles only the cells written by more than one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str | None = None,
        cell: Sequence[Column] = (),
    ):
        self.keys, self._cell = list(keys), list(cell)
        self._month = {MONTH: trunc(to_date(time), "month")} if time else {}
        self._changes = StoredTable(
            spark,
            path,
            list(self._month),
            sort_by=keys if time else (),
            compression=COMPACT_CODEC,
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._changes.exists()

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._changes.last_batch()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which must contain only key columns."""
        partition_filter = lit(True)
        if matching is not None and self._month:
            partition_filter = build_pushdown_filter(
                matching.withColumns(self._month).select(MONTH)
            )

        def read_changes(part: slice) -> DataFrame:
            df = self._changes.read(part).filter(partition_filter).drop(MONTH)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        # The base write usually holds most of the table. It is not shuffled as long as the deltas are small.
        base_df = read_changes(slice(1)).drop(_BATCH)
        if len(self._changes.locations()) == 1:
            return base_df
        if matching is None and self._cell:
            return self._newest_by_cell(read_changes(slice(None))).drop(_BATCH)
        delta_df = read_changes(slice(1, None))
        return null_safe_anti_join(base_df, delta_df, self.keys).unionByName(
            self._newest(delta_df).drop(_BATCH)
        )

    def versions(self, matching: DataFrame) -> DataFrame:
        """Return all stored row versions, including superseded ones, in the cells present in ``matching``.

        Hash collisions may occasionally add rows from other cells.
        """
        df = self._changes.read()
        if self._month:
            df = df.filter(
                build_pushdown_filter(matching.withColumns(self._month).select(MONTH))
            )
        affected_cells = self._with_cell(matching).select(_CELL).distinct()
        return (
            self._with_cell(df)
            .join(affected_cells, _CELL, "left_semi")
            .drop(_CELL, MONTH, _BATCH)
        )

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, in_place: bool = False
    ) -> None:
        """Insert ``df``, replacing existing rows with the same keys. Replaying a batch is a no-op."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        versioned_df = df.withColumns(
            {_BATCH: lit(batch_id).cast("long"), **self._month}
        )
        self._changes.append(versioned_df, batch_id, self._newest, in_place)

    def _with_cell(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_CELL, xxhash64(*self._cell))

    def _newest_by_cell(self, changes_df: DataFrame) -> DataFrame:
        df = self._with_cell(changes_df)
        cells = df.groupBy(_CELL).agg(
            (F.min(_BATCH) < F.max(_BATCH)).alias("rewritten")
        )
        updated_cells = cells.filter("rewritten").select(_CELL)
        if updated_cells.count() > _MOST_BROADCAST_CELLS:
            return self._newest(changes_df)
        unchanged_df, updated_df = (
            df.join(broadcast(updated_cells), _CELL, how).drop(_CELL)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.unionByName(self._newest(updated_df))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.keys).orderBy(desc(_BATCH))
        return (
            changes_df.withColumn("_age", rank().over(latest_first_window))
            .filter("_age = 1")
            .drop("_age")
        )
