"""Post a period's invoices and reports to the accounting system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from minutebook.jobs import billing
from minutebook.jobs.client_files import build_workbooks
from minutebook.services import accounting
from minutebook.services.http import RETRYABLE_STATUSES, Service
from minutebook.settings import BillingSettings, WriteFlags
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables

OUTCOMES = ("posted", "try_again", "refused")


def post_period(
    tables: Tables, store: Store, settings: BillingSettings, service: Service
) -> DataFrame:
    """Post the period's stored invoices and attach their reports, running billing first if needed.

    Returns one row per invoice. ``outcome`` is ``posted`` once the invoice and all its stored report
    files are uploaded, ``refused`` if the service rejected any of them, and ``try_again`` otherwise.
    A rerun resumes the remaining work.
    """
    period = settings.period.key
    bills = billing.run_billing(
        tables, store, settings, WriteFlags(invoices=True, files=True)
    )
    documents = billing.read_documents(store, period).join(
        bills, "client_number", "left_semi"
    )
    invoice_receipts = accounting.post_invoices(documents, service, store, period)

    reports = build_workbooks(store, settings.period)
    links = store.read_period(billing.ATTACHMENTS, period)
    attachment_stats = (
        accounting.attach_files(
            reports, links, invoice_receipts, service, store, period
        )
        .groupBy("client_number")
        .agg(
            count("*").alias("report_files"),
            count("attachment_id").alias("attached_files"),
            F.max(_outcome_severity("attachment_id")).alias("trouble"),
        )
    )
    outcome = lit(list(OUTCOMES))[greatest(_outcome_severity("invoice_id"), "trouble")]
    joined = invoice_receipts.join(attachment_stats, "client_number", "left").fillna(0)
    return joined.withColumn("outcome", outcome).drop("trouble")


def _outcome_severity(id_column: str) -> Column:
    """Return a receipt's severity as an index into ``OUTCOMES``."""
    is_retryable = col("status").isin(200, *RETRYABLE_STATUSES)
    return when(col(id_column).isNotNull(), 0).when(is_retryable, 1).otherwise(2)
