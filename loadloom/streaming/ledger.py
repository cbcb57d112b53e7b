"""Append-only history of the rows received from a feed, organized by event date."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, to_date, trunc

from loadloom.columns import DAY, TS, ZONE
from loadloom.functions.clock import SLOTS_PER_DAY, timestamp_to_slot
from loadloom.functions.numeric import int_div
from loadloom.operators.layout import Transform, SeriesLayout, estimate_num_partitions
from loadloom.sources.job_folder import JobFolder
from loadloom.sources.scratch import temporary_tables
from loadloom.sources.storage import (
    COMPACT_CODEC,
    MONTH,
    StoredTable,
    build_pushdown_filter,
    null_safe_anti_join,
)

IS_NEW = "is_new"
ZONE_DAY = (*ZONE, DAY)

_BUCKET = "series_bucket"
_STRETCHES = "_stretches"
_NUM_BUCKETS = 64


def build_daily_layout(batch_df: DataFrame, ranged: bool = False) -> SeriesLayout:
    """Build a layout that partitions a large batch by day and zone in a single shuffle."""
    return SeriesLayout(
        (DAY, *ZONE),
        estimate_num_partitions(batch_df.sparkSession, batch_df.count()),
        ranged,
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, to_date(TS))


class Ledger:
    """An append-only table of time series identified by ``keys``, with a ``day`` column.

    It is partitioned by month and sorted by day and by a hash bucket of the series keys, so a scan for
    a few days of a few series can skip the remaining data.
    """

    def __init__(self, folder: JobFolder, name: str, keys: Sequence[str] = ZONE):
        self._table = StoredTable(
            folder.spark,
            f"{folder.path}/{name}",
            [MONTH],
            [DAY, _BUCKET],
            compression=COMPACT_CODEC,
        )
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether any batch has been recorded."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read all recorded rows."""
        return self._table.read().drop(MONTH, _BUCKET)

    def record(
        self, df: DataFrame, batch_id: int | None, in_place: bool = False
    ) -> DataFrame:
        """Append a batch, unless it is a replay, and return its rows."""
        return self._table.append(
            self._placed(_with_day(df)), batch_id, in_place=in_place
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and return the rows that are not already in the ledger."""
        if not self.exists():
            return df.distinct()
        return null_safe_anti_join(df.distinct(), self._near(_with_day(df)), df.columns)

    @contextmanager
    def touched_by(self, df: DataFrame, window_slots: int) -> Iterator[DataFrame]:
        """Yield the recorded rows that share a series and time window with a row of ``df``.

        Windows are ``window_slots`` slots long (an hour or a day). The affected windows are materialized for the
        duration of the context as one bitmask per series and day, so Spark has accurate size statistics and can
        filter on them without a shuffle where possible.
        """
        day_keys = [*self._keys, DAY]
        window_index = int_div(timestamp_to_slot() % SLOTS_PER_DAY, window_slots).cast(
            "int"
        )
        window_bit = call_function("shiftleft", lit(1).cast("long"), window_index)
        with temporary_tables(df.sparkSession) as write_temp:
            bitmasks_df = write_temp(
                _with_day(df)
                .groupBy(*day_keys)
                .agg(bit_or(window_bit).alias(_STRETCHES))
            )
            candidates_df = self._near(bitmasks_df)
            yield candidates_df.join(bitmasks_df, day_keys).filter(
                window_bit.bitwiseAND(col(_STRETCHES)) != 0
            ).select(candidates_df.columns)

    @contextmanager
    def revised(
        self,
        batch_df: DataFrame,
        window_slots: int,
        transform: Transform,
        layout: SeriesLayout,
    ) -> Iterator[DataFrame]:
        """Yield ``transform`` applied to the union of a batch and the recorded rows in the hours or days it affects.

        ``transform`` also receives the ``day`` and ``is_new`` columns, and must operate within the keys of ``layout``.
        """
        df = _with_day(batch_df).withColumn(IS_NEW, lit(True))
        with temporary_tables(
            batch_df.sparkSession
        ) as write_temp, ExitStack() as stack:
            if self.exists():
                existing_df = stack.enter_context(
                    self.touched_by(batch_df, window_slots)
                )
                # Materialize first, because the layout scans its input more than once.
                existing_df = write_temp(existing_df) if layout.tasks else existing_df
                df = df.unionByName(existing_df.withColumn(IS_NEW, lit(False)))
            yield layout.reduce(df, transform, write_temp)

    def _placed(self, dated_df: DataFrame) -> DataFrame:
        return dated_df.withColumns(
            {
                MONTH: trunc(DAY, "month"),
                _BUCKET: pmod(F.hash(*self._keys), lit(_NUM_BUCKETS)),
            }
        )

    def _near(self, dated_df: DataFrame) -> DataFrame:
        filter_values_df = self._placed(dated_df).select(MONTH, DAY, _BUCKET)
        return (
            self._table.read()
            .filter(build_pushdown_filter(filter_values_df))
            .drop(MONTH, _BUCKET)
        )
