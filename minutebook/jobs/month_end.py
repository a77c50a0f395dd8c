"""The month-end job: load landed data, then run billing on the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from minutebook.jobs import billing, loading
from minutebook.operators.keyed import union_by_name
from minutebook.periods import USAGE_PREFIX
from minutebook.session import run_concurrently
from minutebook.settings import BillingSettings, WriteFlags
from minutebook.sinks.store import Store
from minutebook.sources import pages
from minutebook.sources.tables import Tables


def load_landed(
    tables: Tables,
    store: Store,
    usage_folder: str | None,
    usage_prefix: str = USAGE_PREFIX,
) -> Tables:
    """Load the usage files and latest polls into the store, and return the billing input tables.

    Invalid responses are quarantined, and incomplete listings are recorded for refetching.
    """
    responses = union_by_name(
        pages.filter_by_endpoint(tables.api_responses, "process-runs"),
        tables.run_responses,
    )
    load_tasks: list[Callable[[], object]] = [
        lambda: loading.merge_polls(tables, store),
        lambda: loading.check_listings(responses, store),
    ]
    if usage_folder:
        load_tasks.append(
            lambda: loading.load_usage_files(usage_folder, store, prefix=usage_prefix)
        )
    run_concurrently(store.spark, *load_tasks)
    return loading.with_stored_tables(tables, store)


def load_and_bill(
    tables: Tables,
    store: Store,
    settings: BillingSettings,
    usage_folder: str,
    usage_prefix: str = USAGE_PREFIX,
) -> DataFrame:
    """Load data, run billing with all writes enabled, and return client bills with report sizes."""
    loaded_tables = load_landed(tables, store, usage_folder, usage_prefix)
    write_flags = WriteFlags(invoices=True, files=True, crm=True)
    bills = billing.run_billing(loaded_tables, store, settings, write_flags)
    return billing.with_report_size(bills, store, settings.period.key)
