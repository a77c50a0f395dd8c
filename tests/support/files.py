"""Helpers for building test DataFrames and writing the library's Parquet input files."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebook.sources.schemas import TABLE_SCHEMAS


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using an input table's schema. Missing columns default to null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"unknown column in {table_name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert rows_by_table.keys() <= TABLE_SCHEMAS.keys()
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)
