"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, registering the tables it uses from ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, preserving timestamp time zones."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: Sequence) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, float | None)]
    doubles = [value for value in row if isinstance(value, float | None)]
    rounded = [(0, 0.0) if value is None else (1, round(value, 6)) for value in doubles]
    return exact, rounded


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    double_mask = [data_type == "double" for _, data_type in actual.dtypes]
    expected_rows = [
        [
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_mask, strict=True)
        ]
        for row in expected
    ]
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, sorted(expected_rows, key=_sort_key)):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {tuple(expected_row)}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    expected = run_sql(query, data_dir)
    schema = actual.limit(0).toArrow().schema
    assert [(f.name, _normalize_type(f.type)) for f in schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    tz_aligned_schema = pa.schema([field.with_nullable(True) for field in schema])
    assert_rows_equal(actual, to_tuples(expected.cast(tz_aligned_schema)))
