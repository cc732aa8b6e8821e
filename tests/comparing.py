"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from orderloom.sql_definitions import render_sql_definition

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a Parquet directory with DuckDB and return the schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        duckdb_types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_types
        ]
        return columns, result.fetchall()


def run_definition_as_pandas(data_dir: str, definition: str) -> pd.DataFrame:
    """Run a SQL definition and return a pandas DataFrame for further checks."""
    columns, rows = run_sql(data_dir, render_sql_definition(definition))
    return pd.DataFrame(
        map(_normalize_row, rows), columns=[name for name, _ in columns]
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), rows)


def assert_matches_definition(
    result: DataFrame, data_dir: str, definition: str
) -> None:
    """Run :func:`assert_matches_sql` against one of the library's SQL definitions."""
    assert_matches_sql(result, data_dir, render_sql_definition(definition))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicate counts, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_row(row: Sequence) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted
