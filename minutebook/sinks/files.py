"""Write arbitrary named files from Spark tasks to the same storage as the tables."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, spark_partition_id

from minutebook.folders import Folder
from minutebook.sinks.store import Store

_FILE_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "bytes": pa.int64()}
)


def save_files(df: DataFrame, store: Store, name: str, period: str) -> DataFrame:
    """Write each row's ``content`` to its relative ``file_name`` and return the file manifest.

    Consecutive rows with the same file name are concatenated. Files go to a new directory and are
    committed only once the manifest table ``name`` records their ``path`` and ``bytes`` for the
    period. A retried task writes the same files.
    """
    folder = Folder(
        store.spark, store.path(f"{name}_files/{period}-{uuid.uuid4().hex[:8]}")
    )
    output_dir = folder.path
    output_uri = folder.uri().replace("s3a://", "s3://")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = []
        for file_name, chunks in groupby(rows, itemgetter("file_name")):
            path = f"{root}/{file_name}"
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            fs.create_dir(dirname(path))
            with fs.open_output_stream(temp_path) as file:
                size = sum(file.write(chunk["content"]) for chunk in chunks)
            fs.move(temp_path, path)
            entries.append(
                dict(
                    zip(
                        _FILE_LISTING_SCHEMA.names,
                        (file_name, f"{output_dir}/{file_name}", size),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(entries, _FILE_LISTING_SCHEMA)

    contents = df.select("file_name", col("content").cast("binary"))
    manifest = contents.mapInArrow(
        write_files, "file_name string, path string, bytes long"
    )
    return store.save_period(name, manifest, period)


def build_text_parts(sorted_df: DataFrame, text_col: str, suffix: str) -> DataFrame:
    """Assign sorted text rows to part files for :func:`save_files`.

    Each partition becomes one numbered file. Concatenating them in name order gives the full text.
    """
    file_name = format_string(f"part-%05d{suffix}", spark_partition_id())
    return sorted_df.select(file_name, text_col).toDF("file_name", "content")
