"""Helpers for comparing results, as multisets of rows, against DuckDB or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_records(actual), _iter_records(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every data file under a directory, keyed by relative path."""
    files = Path(directory).rglob("part-*")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


def with_read_counter(df: DataFrame, column: str, counter: Accumulator) -> DataFrame:
    """Add a pass-through filter on ``column`` that increments ``counter`` for each row read."""

    def count_row(_):
        counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean")(column))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` plan without redirecting other threads' output."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).removeprefix("large_").split("[")[0]) for f in table.schema
    ]


def _iter_records(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, "" if v is None or isinstance(v, float) else str(v))
            for v in row
        ]
        floats = [v for v in row if isinstance(v, float)]
        return exact_key, [(math.isnan(v), 0 if math.isnan(v) else v) for v in floats]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
