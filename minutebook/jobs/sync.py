"""Sync the process dimension with the workspace catalogues."""

from datetime import datetime

from pyspark.sql import DataFrame

from minutebook.operators import catalogue
from minutebook.operators.keyed import upsert
from minutebook.session import run_concurrently
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables

DIMENSION = "dim_processes"
OUTCOMES = "sync_outcomes"
COUNTS = "sync_counts"


def parse_latest_scans(tables: Tables) -> DataFrame:
    """Parse and materialize the latest scans so that multiple query plans can reuse them."""
    return materialize(catalogue.get_latest_scans(tables.api_responses))


def record_outcomes(
    client_orgs: DataFrame, scans: DataFrame, store: Store
) -> DataFrame:
    """Save each client's sync outcome and the success and error counts; return the outcomes."""
    outcomes = store.save(OUTCOMES, catalogue.sync_outcomes(client_orgs, scans))
    store.save(COUNTS, catalogue.count_outcomes(outcomes))
    return outcomes


def sync_processes(tables: Tables, store: Store, synced_at: datetime) -> DataFrame:
    """Upsert all clients' processes and assistants, and return the stored dimension.

    The first sync into a store starts from the input table, later ones from the stored dimension.
    The existing dimension stays readable until its replacement is fully written.
    """
    dimension = store.table(DIMENSION)
    target = dimension.read() if dimension.exists() else tables.dim_processes
    scans = parse_latest_scans(tables)
    source = catalogue.build_dimension_rows(tables.client_orgs, scans, synced_at)
    run_concurrently(
        store.spark,
        lambda: dimension.replace(upsert(target, source, "process_id")),
        lambda: record_outcomes(tables.client_orgs, scans, store),
    )
    return dimension.read()
