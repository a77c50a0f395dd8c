"""Helpers for collecting DataFrames as Python values and comparing them with DuckDB results."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from minutebook.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "varchar[]": "array<string>", "integer": "int"}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with naive UTC timestamps and structs as tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    normalized_rows = map(
        _normalize_value, zip(*(column.to_pylist() for column in table.columns))
    )
    return sorted(normalized_rows, key=_null_safe_sort_key)


def _null_safe_sort_key(value):
    if isinstance(value, tuple):
        return True, tuple(map(_null_safe_sort_key, value))
    return value is not None, value


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value (a tuple for multiple columns), asserting keys are unique."""
    collected_rows = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} is not unique"
    return values_by_key


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        schema = list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
        )
        return schema, [_normalize_value(row) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows, including duplicates, match the DuckDB result.

    The result must be non-empty so that the comparison cannot pass vacuously.
    """
    expected_schema, expected_rows = run_sql(data_dir, sql)
    assert [
        (name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes
    ] == expected_schema
    assert Counter(rows(df)) == Counter(expected_rows)
    assert expected_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the final AQE plan if the query has run."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
