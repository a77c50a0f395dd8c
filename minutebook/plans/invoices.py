"""Queries on booked invoices and recurring templates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from minutebook.jobs.sending import send_invoices
from minutebook.operators import books, recurring, sending
from minutebook.periods import add_months
from minutebook.plans.example import NEXT_MONTH, SENDING
from minutebook.settings import SendSettings
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables
from minutebook.sources.template_files import read_template


def daily_invoice_send(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SendSettings = SENDING,
) -> DataFrame:
    """Run the invoice sending job and return the status of each invoice for the run date."""
    return send_invoices(Tables(spark, data_dir), Store(spark, out_dir), settings)


def daily_invoice_summary(
    spark: SparkSession, data_dir: str, template_path: str | None = None
) -> DataFrame:
    """Build the bookkeeper's summary for each day that has invoices."""
    template = read_template(spark, "daily_summary.html", template_path)
    return sending.build_daily_summaries(Tables(spark, data_dir).invoices, template)


def unsent_invoices(
    spark: SparkSession,
    data_dir: str,
    excluded_customers: Sequence[str] = SENDING.excluded_customers,
) -> DataFrame:
    """Return invoices that the daily job missed or failed to send, across all dates."""
    tables = Tables(spark, data_dir)
    return sending.find_unsent_invoices(
        tables.invoices,
        sending.get_latest_send_responses(tables.api_responses),
        excluded_customers,
    )


def invoice_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each invoice's total and line item amounts for consistency."""
    return books.audit_line_items(Tables(spark, data_dir).invoices)


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate invoices, each with the ID of its original."""
    return books.find_duplicate_invoices(Tables(spark, data_dir).invoices)


def revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked revenue by month and item, with subtotals and a grand total."""
    return books.revenue_by_item(Tables(spark, data_dir).invoices)


def customer_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up booked revenue to each root customer, including all its sub-customers."""
    tables = Tables(spark, data_dir)
    return books.customer_tree_revenue(tables.accounting_customers, tables.invoices)


def recurring_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode recurring templates into one row per line item."""
    return recurring.explode_template_lines(Tables(spark, data_dir).invoices)


def recurring_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = NEXT_MONTH,
    months: int = 12,
) -> DataFrame:
    """Project future invoices from active templates and save invalid schedules as rejects."""
    invoices = Tables(spark, data_dir).invoices
    Store(spark, out_dir).save(
        "recurring_rejects", recurring.find_invalid_schedules(invoices)
    )
    end_date = add_months(start_date, months) - timedelta(days=1)
    return recurring.project_invoices(invoices, start_date, end_date)
