"""Table store that keeps the jobs' tables under one root directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from minutebook.session import get_shuffle_partitions
from minutebook.sinks.scratch import new_scratch_path
from minutebook.sinks.table import Table


class ClientTable(Table):
    """A table partitioned by period and clustered by client, for efficient single-client reads.

    By default rows are sorted by client across files, so readers can skip other clients using
    min/max statistics and the file count scales with data size rather than the number of clients.
    With ``client_folders`` each client gets its own directory, for delivery. Either way a large
    client is spread over several tasks and files.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, client_folders: bool
    ):
        subfolders = ["client_number"] if client_folders else []
        super().__init__(spark, path, "period", file_format, subfolders)

    def write(
        self,
        rows: DataFrame,
        period: str,
        order: Sequence[str],
        hide: Sequence[str] = (),
    ) -> None:
        """Overwrite a period, sorting by client and ``order``, then dropping ``hide`` columns."""
        self.replace_partition(self.laid_out(rows, order).drop(*hide), period)

    def laid_out(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Range-partition and sort the rows for writing, by client and then by ``order``."""
        order = ["client_number", *order]
        if not self.subfolders:
            return rows.orderBy(*order)
        # Opening files dominates the cost, so keep Spark from coalescing the small partitions.
        repartitioned_df = rows.repartitionByRange(
            get_shuffle_partitions(self.spark), *order
        )
        return repartitioned_df.sortWithinPartitions(*order)

    def read_client(self, client_number: str, period: str) -> DataFrame:
        """Read one client's rows for a period. The schema is preserved even if there are none."""
        period_df = self.read_partition(period)
        return period_df.where(col("client_number") == client_number).drop(
            "client_number"
        )


class Store:
    """Opens tables by name under a root directory, which defaults to a new scratch directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, client_folders: bool = False
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.client_folders = client_folders

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, self.path(name), partition_by, file_format)

    def client_table(self, name: str, file_format: str = "parquet") -> ClientTable:
        """Open a client table. Text formats lack min/max stats, so always use client folders."""
        use_client_folders = self.client_folders or file_format != "parquet"
        return ClientTable(self.spark, self.path(name), file_format, use_client_folders)

    def read(self, name: str) -> DataFrame:
        """Read a full table, including all periods if it is partitioned."""
        return self.table(name).read()

    def save(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a full table and read it back."""
        self.table(name, partition_by).replace(rows)
        return self.read(name)

    def save_with_rejects(
        self, name: str, rows: DataFrame, is_rejected: Column | str
    ) -> DataFrame:
        """Like :meth:`save`, but also copy rows matching ``is_rejected`` to ``<name>_rejects``."""
        saved_df = self.save(name, rows)
        self.table(f"{name}_rejects").replace(saved_df.where(is_rejected))
        return saved_df

    def has_period(self, name: str, period: str) -> bool:
        return period in self.table(name).partitions()

    def read_period(self, name: str, period: str) -> DataFrame:
        return self.table(name, "period").read_partition(period)

    def save_period(self, name: str, rows: DataFrame, period: str) -> DataFrame:
        """Overwrite one period partition (a month or a day) and read it back."""
        self.table(name, "period").replace_partition(rows, period)
        return self.read_period(name, period)
