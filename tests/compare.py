"""Helpers for order-independent comparison of results as Python values, with timestamps normalized to naive UTC."""

import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from logweir.plans.catalog import jobs


def get_reference_queries() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one."""
    queries = {}
    for name, job in jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            queries[name] = sql
    return queries


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows(result) -> list[tuple]:
    """Return the sorted rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        values.cast(_normalize_type(values.type)).to_pylist()
        for values in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def records(df) -> list[dict]:
    """Return the sorted rows of a DataFrame as dicts keyed by column name."""
    return [dict(zip(df.columns, row)) for row in rows(df)]


def sorted_column_values(df, column_name: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in rows(df.select(column_name))]


def assert_results_equal(actual, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _row_sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys + [(True, value) for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
