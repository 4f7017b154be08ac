"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from potsync.crosscheck import load_statement
from potsync.sources.tables import INPUT_SCHEMAS, table_location


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        location = Path(table_location(data_dir, name))
        files = location / "*.parquet" if location.is_dir() else location
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        assert pc.is_null(left).equals(
            pc.is_null(right)
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def assert_matches_sql(actual: pa.Table, query_name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the DuckDB result of the library's named SQL statement."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(
            actual, connection.sql(load_statement(query_name)).to_arrow_table()
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: object) -> set[str]:
    """Return the relative paths of the Parquet files visible to a reader of ``directory``."""
    root = Path(str(directory))
    files = (file.relative_to(root) for file in root.rglob("*.parquet"))
    return {
        str(file)
        for file in files
        if not any(part.startswith("_") for part in file.parts)
    }
