"""Filters, conversions and joins on long panels."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loadloom.columns import TS
from loadloom.functions.clock import utc_literal
from loadloom.functions.numeric import all_not_null_sql, quoted, round_to
from loadloom.operators.salting import join_salted
from loadloom.sources.scratch import materialize


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    ts: str = TS,
) -> DataFrame:
    """Keep times from ``start`` to ``end``, both inclusive and both optional."""
    if start is not None:
        df = df.filter(col(ts) >= utc_literal(start))
    if end is not None:
        df = df.filter(col(ts) <= utc_literal(end))
    return df


def filter_series(
    df: DataFrame, column: str, include: Sequence | None = None, exclude: Sequence = ()
) -> DataFrame:
    """Keep rows whose ``column`` is in ``include``, if given, and not in ``exclude``. NULL is in neither."""
    if include is not None:
        df = df.filter(col(column).isin(list(include)))
    if exclude:
        df = df.filter(col(column).isNull() | ~col(column).isin(list(exclude)))
    return df


def first_known_times(
    df: DataFrame, keys: Sequence[str], value: str, ts: str = TS
) -> DataFrame:
    """``first_known_ts`` of every series, NULL if it never has a value."""
    return df.groupBy(*keys).agg(
        F.min(when(col(value).isNotNull(), col(ts))).alias("first_known_ts")
    )


def trim_to_common_start(
    df: DataFrame, keys: Sequence[str], value: str, by: Sequence[str], ts: str = TS
) -> DataFrame:
    """Within each group ``by``, drop the times before its last series begins. An empty series sets no bound."""
    starts = (
        first_known_times(df, keys, value, ts)
        .groupBy(*by)
        .agg(F.max("first_known_ts").alias("_start"))
    )
    # Written down, the starts have a known size, so the panel is not shuffled just to meet them.
    bounded = (
        df.join(materialize(starts), list(by))
        if by
        else df.withColumn("_start", starts.scalar())
    )
    return bounded.filter(col("_start").isNull() | (col(ts) >= col("_start"))).select(
        df.columns
    )


def shift_series_clock(
    df: DataFrame, column: str, offsets: Mapping[str, timedelta], ts: str = TS
) -> DataFrame:
    """Move the rows whose ``column`` is a key of ``offsets`` by that much time."""
    moved = (
        when(col(column) == key, col(ts) + lit(offset))
        for key, offset in offsets.items()
    )
    return df.withColumn(ts, coalesce(*moved, ts))


def conform_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    types: Mapping[str, str] | None = None,
    places: int | None = None,
) -> DataFrame:
    """Rename columns; then keep those of ``types``, in its order and types; then round every double."""
    df = df.withColumnsRenamed(dict(rename or {}))
    if types is not None:
        df = df.select(
            *(col(quoted(name)).cast(kind).alias(name) for name, kind in types.items())
        )
    if places is not None:
        df = df.withColumns(
            {
                name: round_to(quoted(name), places)
                for name, kind in df.dtypes
                if kind == "double"
            }
        )
    return df


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows that have a value in all of ``columns``, by default in every column.

    ``dropna`` is one predicate over all its columns, and the optimizer's work on such a predicate
    doubles with each column that is later renamed. One test per column stays linear.
    """
    return df.filter(all_not_null_sql(columns or df.columns))


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], received: str = "received_at"
) -> DataFrame:
    """One row per distinct ``columns``, with its number of ``copies`` and the time of its first delivery."""
    return df.groupBy(*columns).agg(
        count("*").alias("copies"), F.min(received).alias(f"first_{received}")
    )


def patch_column(
    df: DataFrame, patch: DataFrame, on: Sequence[str], column: str
) -> DataFrame:
    """Replace a column by that of ``patch``, which is unique by ``on``.

    A row without a match gets NULL, never its old value; ``patched`` tells the two cases apart.
    """
    replacement = patch.select(*on, column, lit(True).alias("patched"))
    return join_salted(df.drop(column), replacement, on).fillna({"patched": False})


def unmatched_timestamps(
    tables: Mapping[str, DataFrame], on: Sequence[str]
) -> DataFrame:
    """The values of ``on`` that just one of the named tables has: ``only_in`` which, and its ``row_count``."""
    names = list(tables)
    tagged = [
        table.select(*on, lit(index).alias("_table"))
        for index, table in enumerate(tables.values())
    ]
    found = (
        reduce(lambda stacked, table: stacked.union(table), tagged)
        .groupBy(*on)
        .agg(
            F.min("_table").alias("_first"),
            F.max("_table").alias("_last"),
            count("*").alias("row_count"),
        )
    )
    only_in = lit(names)[col("_first")].alias("only_in")
    return found.filter(col("_first") == col("_last")).select(*on, only_in, "row_count")
