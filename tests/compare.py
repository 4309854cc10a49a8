"""Helpers for collecting results and comparing them with reference SQL queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from backtrail.sources.schemas import TABLE_SCHEMAS
from backtrail.sources.store import Store

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its schema and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return dtypes, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def read_script_lines(store: Store) -> list[str]:
    """Read the lines of a store's script text, concatenating its part files in name order."""
    (script_dir,) = store.paths("script_text")
    files = sorted(Path(script_dir.removeprefix("file:")).glob("part-*"))
    return "".join(file.read_text() for file in files).splitlines()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query's, with a tolerance for doubles."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert result.dtypes == expected_dtypes
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
