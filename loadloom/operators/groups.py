"""Helpers for grouped-map and cogrouped UDFs, which process one bounded group of rows at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadloom.functions.numeric import quoted


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a nullable schema from the given ``columns`` of ``df`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def realias_columns(df: DataFrame) -> DataFrame:
    """Alias each column to itself to avoid ambiguous references when both sides of a cogroup share a source."""
    return df.selectExpr(*(f"{name} AS {name}" for name in map(quoted, df.columns)))


def as_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a float matrix, with NaN for NULL."""
    return np.stack([table[name].to_numpy() for name in columns], dtype=float).T


def prepend_group_key(
    key_values: Sequence[pa.Scalar],
    key_names: Sequence[str],
    columns: dict[str, Sequence],
) -> pa.Table:
    """Build a table of the group key columns, named ``key_names``, followed by ``columns``."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(value, num_rows) for name, value in zip(key_names, key_values)}
        | columns
    )


def _find_key_boundaries(keys: pa.Table) -> np.ndarray:
    """Return the row indices at which the key changes. As in Spark grouping, NULL equals NULL and NaN equals NaN."""
    key_changed = np.zeros(len(keys) - 1, bool)
    for column in keys.columns:
        codes = pc.dictionary_encode(
            column.combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        key_changed |= codes[1:] != codes[:-1]
    return np.flatnonzero(key_changed) + 1


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key from record batches that are sorted by ``keys``."""
    buffer = []
    for batch in filter(len, batches):
        previous_row = [buffer[-1][-1:]] if buffer else []
        group_starts = set(
            (
                _find_key_boundaries(
                    pa.Table.from_batches([*previous_row, batch]).select(keys)
                )
                - len(previous_row)
            ).tolist()
        )
        for start, stop in pairwise(sorted({0, *group_starts, len(batch)})):
            if start in group_starts:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.Table.from_batches(buffer)
