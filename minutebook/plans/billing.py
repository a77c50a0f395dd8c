"""Monthly billing queries: client selection, billed minutes and invoicing."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from minutebook.functions.dates import utc_date
from minutebook.jobs import billing
from minutebook.jobs.client_files import ClientFiles
from minutebook.operators import clients, invoicing, metering, reports, runs
from minutebook.plans.example import (
    ALL_WRITES,
    BATCHES,
    BILLING,
    CORRECTION,
    NUMBER_RANGE,
)
from minutebook.settings import BillingSettings, ClientRange, WriteFlags
from minutebook.sinks.store import Store
from minutebook.sources import usage_files
from minutebook.sources.tables import Tables


def client_screening(
    spark: SparkSession, data_dir: str, client_range: ClientRange = NUMBER_RANGE
) -> DataFrame:
    """Return each client's billing eligibility for ``client_range``, with any exclusion reason."""
    return clients.screen_clients(Tables(spark, data_dir).client_orgs, client_range)


def billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing calendar for every date on which an unattended run started."""
    started_runs = runs.filter_started(Tables(spark, data_dir).process_runs)
    run_dates = started_runs.select(
        utc_date("started_at").alias("reference_date")
    ).distinct()
    return metering.build_billing_calendar(run_dates)


def billed_minutes(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Return the billed minutes for each client."""
    return billing.billed_minutes(Tables(spark, data_dir), settings)


def client_overage(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Compute each client's overage charge for usage above its included minutes."""
    tables = Tables(spark, data_dir)
    overage = invoicing.with_overage(
        billing.billed_minutes(tables, settings), tables.crm_accounts
    )
    return overage.select(
        "client_number",
        "organization_name",
        "total_minutes",
        "included_minutes",
        "consumption_rate",
        "overage_minutes",
        "overage_amount",
        overage["overage_amount"].isNull().alias(invoicing.AMOUNT_TOO_LARGE),
    )


def monthly_invoice_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
    write_flags: WriteFlags = ALL_WRITES,
) -> DataFrame:
    """Run the billing job and return each client's outcome, dates and total."""
    bills = billing.run_billing(
        Tables(spark, data_dir), Store(spark, out_dir), settings, write_flags
    )
    return bills.select(
        "client_number",
        "outcome",
        "customer_id",
        "total_minutes",
        "overage_minutes",
        "txn_date",
        "due_date",
        "total_amount",
        "has_report",
    )


def invoice_run_restart(
    spark: SparkSession,
    data_dir: str,
    settings: BillingSettings = BILLING,
    stop_after: int = 8,
) -> DataFrame:
    """Simulate recovery by stopping billing after ``stop_after`` writes and rerunning it twice.

    Writes to a temporary directory and returns the final stored invoices and lifetime counters.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark)
    write_count = count()
    with suppress(billing.StopRequestedError):
        billing.run_billing(
            tables,
            store,
            settings,
            ALL_WRITES,
            should_stop=lambda: next(write_count) >= stop_after,
        )
    for _ in range(2):
        billing.run_billing(tables, store, settings, ALL_WRITES)
    return billing.read_totals(store, settings.period.key)


def invoice_run_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
    batches: Sequence[ClientRange] = BATCHES,
    correction: tuple[ClientRange, tuple[str, ...]] = CORRECTION,
) -> DataFrame:
    """Bill a month in batches of clients, then reprocess one range with corrected net terms.

    Reprocessing first updates only the CRM; a final run writes the remaining outputs. Returns the
    final stored state for each client.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    for batch in batches:
        billing.run_billing(tables, store, settings.for_batch(batch), ALL_WRITES)
    rerun_range, net_terms_clients = correction
    rerun_settings = replace(
        settings.for_batch(rerun_range), net_terms_clients=net_terms_clients
    )
    billing.run_billing(tables, store, rerun_settings, WriteFlags(crm=True), redo=True)
    billing.run_billing(tables, store, rerun_settings, ALL_WRITES)
    overview = billing.read_overview(store, settings.period.key)
    return billing.with_report_size(overview, store, settings.period.key).drop(
        "report_minutes"
    )


def invoice_lines(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Return the line items of the new invoices: the monthly fee and any overage."""
    bills = billing.bills(Tables(spark, data_dir), settings)
    return invoicing.explode_document_lines(
        invoicing.documents(bills, settings.invoice_month)
    )


def invoice_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Write the new invoices as JSON documents, then read them back and summarize them."""
    store = Store(spark, out_dir)
    billing.write_documents(
        billing.bills(Tables(spark, data_dir), settings), store, settings
    )
    return invoicing.summarize_documents(
        billing.read_documents(store, settings.period.key)
    )


def invoice_attachments(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Link each new invoice to its report, for clients that have both."""
    tables = Tables(spark, data_dir)
    bills = billing.with_report_flag(
        billing.bills(tables, settings), ClientFiles(tables, settings)
    )
    return invoicing.build_attachment_links(bills, settings.period)


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Reconcile computed bills against the invoices booked in the accounting system."""
    tables = Tables(spark, data_dir)
    return invoicing.reconcile_invoices(
        billing.bills(tables, settings), tables.invoices
    )


def report_invoice_gap(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Compare the overage on each invoice with the overage in its attached report."""
    tables = Tables(spark, data_dir)
    files = ClientFiles(tables, settings)
    totals = reports.get_latest_month_totals(files.reported(), files.clients)
    return invoicing.compare_report_overage(billing.bills(tables, settings), totals)


def usage_write_back(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
    update: bool = True,
) -> DataFrame:
    """Write the billed minutes to the CRM counters and return their old and new values."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    return billing.write_back_usage(tables, store, settings, update).drop("list_order")


def billing_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each client's minutes and overage for every month that has a usage file."""
    return billing.backfill(Tables(spark, data_dir), Store(spark, out_dir))


def period_alignment_gap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Compute how each bill would change if unattended and assistant minutes used the same month.

    Clients whose charge overflows the decimal type are also written to ``alignment_gaps_rejects``.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    usage_files.require_period(tables.usage_exports, settings.period)
    gaps = invoicing.compare_aligned_overage(
        clients.billable(tables.client_orgs, settings.clients),
        tables.usage_exports,
        tables.assistant_runs,
        tables.crm_accounts,
        settings.period,
    )
    saved_gaps = store.save("alignment_gaps", gaps)
    store.save(
        "alignment_gaps_rejects",
        invoicing.find_amount_overflows(saved_gaps, "difference"),
    )
    return saved_gaps
