"""Readers for the input tables, each a ``<name>.parquet`` file or directory under one root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from minutebook.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


class Tables:
    """Exposes each input table as an attribute, such as ``tables.step_runs``.

    Tables are loaded lazily with their declared schemas. Pass a DataFrame under a table's name to
    override that table.
    """

    client_orgs: DataFrame
    process_runs: DataFrame
    step_runs: DataFrame
    assistant_runs: DataFrame
    usage_exports: DataFrame
    crm_accounts: DataFrame
    accounting_customers: DataFrame
    invoices: DataFrame
    dim_processes: DataFrame
    pull_requests: DataFrame
    drive_items: DataFrame
    api_responses: DataFrame
    run_responses: DataFrame

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        if unknown := overrides.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"not input tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        vars(self).update(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"{name} is not an input table")
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))
        setattr(self, name, df)
        return df

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        loaded = {name: df for name, df in vars(self).items() if name in TABLE_SCHEMAS}
        return Tables(self.spark, self.data_dir, **(loaded | overrides))

    def check_schema(self, name: str) -> None:
        """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type.

        Reading with an explicit schema would silently fill a missing column with nulls.
        """
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(TABLE_SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"


def read_table_stream(
    spark: SparkSession, name: str, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files in a landing directory."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
