"""Queries on the process dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from minutebook.jobs import sync
from minutebook.operators import catalogue
from minutebook.plans.example import SYNCED_AT
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables


def process_dimension_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    synced_at: datetime = SYNCED_AT,
) -> DataFrame:
    """Run the sync job and return the full dimension table."""
    return sync.sync_processes(
        Tables(spark, data_dir), Store(spark, out_dir), synced_at
    )


def sync_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record and return each client's sync outcome with its process and assistant counts."""
    tables = Tables(spark, data_dir)
    latest_scans = catalogue.get_latest_scans(tables.api_responses)
    return sync.record_outcomes(tables.client_orgs, latest_scans, Store(spark, out_dir))


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes a sync would make to the dimension, without applying them."""
    tables = Tables(spark, data_dir)
    source = catalogue.build_dimension_rows(
        tables.client_orgs, sync.parse_latest_scans(tables), SYNCED_AT
    )
    return catalogue.diff_dimension(tables.dim_processes, source)


def process_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each process's name history, which the dimension does not retain."""
    return catalogue.build_name_history(Tables(spark, data_dir).api_responses)
