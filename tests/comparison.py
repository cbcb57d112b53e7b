"""Helpers for comparing Spark results with DuckDB results or expected tables, ignoring row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadloom.sources.tables import SCHEMAS

INPUT_TABLES = (*SCHEMAS, "load_wide", "weather_wide")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        # DuckDB underestimates the cardinality of unnested grids and would run their as-of joins as nested loops.
        connection.execute("SET asof_loop_join_threshold = 0")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles within a floating-point tolerance."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
