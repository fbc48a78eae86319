"""Helpers for comparing results with each other and with reference SQL run in DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from tillflow.plans.registry import load_reference_sql

TABLES = (
    "topic_messages",
    "sale_events",
    "stock_events",
    "view_events",
    "product_catalog",
)


def run_sql(data_dir, statement):
    """Run a SQL statement against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, nulls first, with timestamps as naive UTC."""
    table = _to_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values)), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and allowing a small floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, query, data_dir):
    """Assert that the result's schema and rows match the query's reference SQL run on the tables in `data_dir`."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, load_reference_sql(query))
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert_same_rows(actual, expected)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _describe_schema(schema):
    def describe_type(data_type):
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
