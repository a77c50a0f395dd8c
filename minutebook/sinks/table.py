"""Output tables with atomic, manifest-based commits.

Spark's overwrite deletes before it writes, so a failure in between loses the table, and a table
cannot be overwritten from itself. Here each write goes to a new ``version=`` directory and is then
committed by a small manifest listing the table's directories. Directories that no manifest lists
are never read, and nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from dataclasses import replace as amended
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from minutebook.folders import Folder
from minutebook.sinks.scratch import ZSTD_OPTIONS

# Reader and writer options that let strings round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": ZSTD_OPTIONS,
    "text": {},
    "json": {"ignoreNullFields": True},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

_UNPARTITIONED = ""


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: each partition's ``folders``, and those ``written`` by this commit.

    ``other_schemas`` holds the partition schemas that differ from this commit's ``schema``, and
    ``notes`` holds the metadata committed with each partition's latest write.
    """

    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)
    other_schemas: dict[str, dict] = field(default_factory=dict)
    batch_id: int | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    def schema_of(self, partition: str) -> dict | None:
        return self.other_schemas.get(partition, self.schema)


class Table:
    """A table backed by a directory of Parquet, JSON, CSV or text files.

    ``partition_by`` names a column of short values, such as months, whose partitions can be
    overwritten individually. ``subfolders`` are additional partition columns nested under it. A
    write that repeats the latest ``batch_id`` is a no-op, so micro-batch replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        subfolders: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.file_format = file_format
        self.subfolders = tuple(subfolders)

    def exists(self) -> bool:
        return self._manifest().number > 0

    def partitions(self) -> list[str]:
        """List the committed partitions, including empty ones."""
        return sorted(self._manifest().folders)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch was the last commit. Streams never replay older batches."""
        last_id = None if batch_id is None else self._manifest().batch_id
        if last_id is not None and batch_id < last_id:
            raise ValueError(
                f"{self.folder.path} already holds batch {last_id} of another stream"
            )
        return last_id is not None and batch_id == last_id

    def live_folders(self) -> list[str]:
        """List the directories in the current snapshot. Any other version may be expired."""
        return [
            folder
            for folders in self._manifest().folders.values()
            for folder in folders
        ]

    def paths(self, partition: str) -> list[str]:
        """Return a partition's directory paths, for external readers."""
        folders = self._manifest().folders.get(partition, [])
        return [f"{self.folder.path}/{folder}" for folder in folders]

    def note(self, partition: str = _UNPARTITIONED) -> Any:
        return self._manifest().notes.get(partition)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all), merging schemas. Missing columns are null."""
        manifest = self._manifest()
        selected = list(manifest.folders if partitions is None else partitions)
        folders = [
            folder for name in selected for folder in manifest.folders.get(name, ())
        ]
        if manifest.other_schemas:
            schemas = [manifest.schema, *map(manifest.schema_of, selected)]
            columns = {}
            for column in (column for schema in schemas for column in schema["fields"]):
                columns.setdefault(column["name"], column)
            manifest = amended(
                manifest, schema={"type": "struct", "fields": [*columns.values()]}
            )
        return self._open(manifest, folders)

    def read_partition(self, partition: str) -> DataFrame:
        """Read one partition with the schema it was written with, minus the partition column."""
        manifest = self._manifest()
        snapshot = amended(manifest, schema=manifest.schema_of(partition))
        return self._open(snapshot, manifest.folders.get(partition, [])).drop(
            self.partition_by
        )

    def last_written(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        manifest = self._manifest()
        return self._open(manifest, manifest.written)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._publish(_Manifest(1, self.file_format, schema.jsonValue()))

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, self._manifest(), kept={})

    def replace_partitions(
        self,
        rows: DataFrame,
        extra_partitions: Iterable[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows``, plus ``extra_partitions`` even if left empty."""
        current = self._manifest()
        self._write(
            rows, current, current.folders | {p: [] for p in extra_partitions}, batch_id
        )

    def replace_partition(
        self, rows: DataFrame, partition: str, note: Any = None, extend: bool = False
    ) -> None:
        """Overwrite one partition with ``rows`` (even if empty), or append if ``extend`` is set."""
        current = self._manifest()
        kept = current.folders | {
            partition: current.folders.get(partition, []) if extend else []
        }
        partition_df = rows.withColumn(self.partition_by, lit(partition))
        self._write(partition_df, current, kept, extend=extend, notes={partition: note})

    def withdraw_partition(self, partition: str) -> None:
        """Soft-delete a partition: remove it from the manifest but keep its files."""
        current = self._manifest()
        if partition in current.folders:
            kept = {
                name: folders
                for name, folders in current.folders.items()
                if name != partition
            }
            self._publish(
                amended(current, number=current.number + 1, folders=kept, written=[])
            )

    def append(
        self, rows: DataFrame, batch_id: int | None = None, note: Any = None
    ) -> None:
        """Append rows in the table's column order, without rewriting existing files."""
        current = self._manifest()
        if current.schema is not None:
            rows = rows.select(StructType.fromJson(current.schema).names)
        self._write(
            rows,
            current,
            current.folders,
            batch_id,
            extend=True,
            notes={_UNPARTITIONED: note},
        )

    def _write(
        self,
        rows: DataFrame,
        current: _Manifest,
        kept: dict[str, list[str]],
        batch_id: int | None = None,
        extend: bool = False,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Commit a new version whose directories replace or ``extend`` those in ``kept``."""
        if self.has_batch(batch_id):
            return
        version = f"version={current.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        partition_cols = [self.partition_by] if self.partition_by else []
        rows.write.save(
            f"{self.folder.path}/{version}",
            self.file_format,
            partitionBy=[*partition_cols, *self.subfolders],
            **FORMAT_OPTIONS[self.file_format],
        )
        new_folders = self._partition_folders(version)
        folders = dict(kept)
        for partition, folder in new_folders.items():
            folders[partition] = (
                [*kept.get(partition, ()), folder] if extend else [folder]
            )
        schema = rows.schema.jsonValue()
        unchanged = [
            name for name in folders if folders[name] == current.folders.get(name)
        ]
        notes = {name: current.notes.get(name) for name in unchanged} | (notes or {})
        other_schemas = {
            name: old
            for name in unchanged
            if (old := current.schema_of(name)) != schema
        }
        self._publish(
            _Manifest(
                current.number + 1,
                self.file_format,
                schema,
                folders,
                written=list(new_folders.values()),
                other_schemas=other_schemas,
                batch_id=batch_id,
                notes={name: note for name, note in notes.items() if note is not None},
            )
        )

    def _partition_folders(self, version: str) -> dict[str, str]:
        if not self.partition_by:
            return {_UNPARTITIONED: version}
        prefix = f"{self.partition_by}="
        names = (name for name in self.folder.names(version) if name.startswith(prefix))
        return {
            unquote(name.removeprefix(prefix)): f"{version}/{name}" for name in names
        }

    def _open(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        options = {"basePath": self.folder.path, **FORMAT_OPTIONS[manifest.file_format]}
        df = self.spark.read.load(paths, manifest.file_format, schema, **options)
        return df.select(schema.names)

    def _manifest(self) -> _Manifest:
        """Load the latest manifest by exponential search, which relies on gapless numbering."""
        number, stride = 0, 1
        while stride:
            if self.folder.has(_manifest_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number == 0:
            return _Manifest()
        return _Manifest(**json.loads(self.folder.read_text(_manifest_path(number))))

    def _publish(self, manifest: _Manifest) -> None:
        self.folder.publish_text(
            _manifest_path(manifest.number), json.dumps(asdict(manifest))
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_row_df = spark.range(1).select(
        lit(None).cast(schema.toNullable()).alias("row")
    )
    return null_row_df.select("row.*").limit(0)


def _manifest_path(number: int) -> str:
    return f"_manifests/{number:08d}.json"
