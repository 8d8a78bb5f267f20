"""Helpers for comparing job output with DuckDB reference results on the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stampbook.definitions import expand_sql
from stampbook.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the shared relations and functions in the SQL definitions."""
    return run_sql(data_dir, expand_sql(query)).to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = run_sql(data_dir, statement)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(
        [tuple(row.values()) for row in result.toArrow().to_pylist()],
        [tuple(row.values()) for row in expected.to_pylist()],
    )
    return expected.num_rows


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order. Doubles use a tolerance, as summation order can vary."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            None if isinstance(value, float) else (value,) for value in row
        ]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
