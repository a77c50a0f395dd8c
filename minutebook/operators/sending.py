"""Select booked invoices to send, track their send status and build the bookkeeper's summary."""

import html
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from minutebook.functions import templates
from minutebook.functions.dates import utc_date
from minutebook.functions.numbers import MONEY_SUM, format_money, sum_or_zero
from minutebook.functions.text import coalesce_text
from minutebook.operators.books import filter_dated_invoices
from minutebook.operators.keyed import union_by_name
from minutebook.settings import SendSettings
from minutebook.sources.pages import filter_by_endpoint

# Invoice statuses, email subject and list headers, in the wording the bookkeeper expects.
ZERO_AMOUNT = "Zero Amount"
EXCLUDED = "Excluded - Do Not Send"
NOT_SENT = "Not Sent"
SENT = "Sent"
ERROR = "Error: "
MAIL_SUBJECT = "Invoices Sent Today"
MAIL_HEADERS = {
    "id": "Id",
    "invoice_num": "Invoice Num",
    "name": "Name",
    "invoice_date": "Invoice Date",
    "invoice_due": "Invoice Due",
    "amount": "Amount",
    "status": "Status",
}


def _with_hold_reason(invoices: DataFrame, excluded_names: Sequence[str]) -> DataFrame:
    """Add ``name``, ``amount`` and a ``held`` reason for invoices that must not be sent."""
    name = coalesce_text("customer_ref.name", "Unknown")
    amount = zeroifnull("total_amt")
    hold_reason = when(amount == 0, ZERO_AMOUNT).when(
        name.isin(*excluded_names), EXCLUDED
    )
    return invoices.withColumns({"name": name, "amount": amount, "held": hold_reason})


def get_latest_send_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP status (``answer``) of the latest send response for each invoice ``id``."""
    return (
        filter_by_endpoint(responses, "invoice-send")
        .groupBy(col("scope").alias("id"))
        .agg(max_by("status", "response_id").alias("answer"))
    )


def merge_receipts(send_responses: DataFrame, receipts: DataFrame) -> DataFrame:
    """Merge ingested responses with the job's receipts. A success in either takes precedence."""
    combined = union_by_name(
        send_responses, receipts.select("invoice_id", "status").toDF("id", "receipt")
    )
    response_status = F.max("answer")
    receipt_status = F.max("receipt")
    http_status = when(response_status == 200, response_status).otherwise(
        coalesce(receipt_status, response_status)
    )
    return combined.groupBy("id").agg(http_status.alias("answer"))


def _with_status(
    invoices: DataFrame, send_responses: DataFrame, excluded_names: Sequence[str]
) -> DataFrame:
    """Add ``status``: the hold reason if there is one, otherwise the send request's outcome."""
    http_status = col("answer")
    outcome = when(http_status == 200, SENT).otherwise(
        concat(lit(ERROR), http_status.cast("string"))
    )
    joined = _with_hold_reason(invoices, excluded_names).join(
        send_responses, "id", "left"
    )
    return joined.withColumn("status", coalesce("held", outcome, lit(NOT_SENT)))


def _is_backdated() -> Column:
    """Check whether an invoice was booked after its date, when that day's job had already run."""
    return utc_date("created_at") > col("txn_date")


def get_daily_statuses(
    invoices: DataFrame,
    send_responses: DataFrame,
    day: date,
    excluded_names: Sequence[str],
) -> DataFrame:
    """Return the invoices dated ``day`` with their statuses, formatted for the bookkeeper."""
    return _with_status(
        invoices.where(col("txn_date") == day), send_responses, excluded_names
    ).select(
        "id",
        coalesce_text("doc_number", "N/A").alias("invoice_num"),
        "name",
        col("txn_date").cast("string").alias("invoice_date"),
        coalesce_text(col("due_date").cast("string")).alias("invoice_due"),
        "amount",
        "status",
    )


def find_unsent_invoices(
    invoices: DataFrame, send_responses: DataFrame, excluded_names: Sequence[str]
) -> DataFrame:
    """Find sendable but unsent invoices of any date. The daily job never revisits earlier dates."""
    is_pending = col("held").isNull() & (col("status") != SENT)
    return (
        _with_status(filter_dated_invoices(invoices), send_responses, excluded_names)
        .where(is_pending)
        .select(
            "id",
            "name",
            "txn_date",
            "amount",
            "status",
            _is_backdated().alias("backdated"),
        )
    )


def send_requests(statuses: DataFrame) -> DataFrame:
    """Return the invoices to send. ``already_sent`` prevents duplicate sends on a rerun."""
    return statuses.where(~col("status").isin(ZERO_AMOUNT, EXCLUDED)).select(
        col("id").alias("invoice_id"),
        "name",
        "amount",
        (col("status") == SENT).alias("already_sent"),
    )


def _daily_total_aggregates(amount_column: str) -> list[Column]:
    total = sum_or_zero(amount_column).cast(MONEY_SUM)
    return [
        count("*").alias("invoice_count"),
        total.alias("total_amount"),
        format_money(total).alias("total_text"),
    ]


def _render_mail_text(template: str, **extra_context: Column) -> Column:
    context = templates.entries(
        invoice_count=col("invoice_count"),
        total_all_invoices=col("total_text"),
        **extra_context,
    )
    return templates.render_template(lit(template), context)


def build_daily_summaries(invoices: DataFrame, template: str) -> DataFrame:
    """Build the count, total and email text for each invoice date, including invoices on hold."""
    daily_totals = (
        filter_dated_invoices(invoices)
        .groupBy("txn_date")
        .agg(*_daily_total_aggregates("total_amt"))
    )
    return daily_totals.withColumn("mail_text", _render_mail_text(template))


def build_summary_mail(
    statuses: DataFrame, template: str, settings: SendSettings, statuses_path: str
) -> DataFrame:
    """Build one email record from a day's stored statuses, or no record if the input is empty.

    The email gives the invoice count, the total and the location of the full list.
    """
    location_html = lit(
        f"<p>Each invoice is listed with its status at {html.escape(statuses_path)}</p>"
    )
    daily_totals = statuses.groupBy("invoice_date").agg(
        *_daily_total_aggregates("amount")
    )
    return daily_totals.select(
        lit(settings.sender).alias("sender"),
        lit([settings.bookkeeper]).alias("recipients"),
        lit(MAIL_SUBJECT).alias("subject"),
        _render_mail_text(template, invoices_table=location_html).alias("body"),
        "invoice_count",
        "total_amount",
    )


def build_outbox_entries(
    invoices: DataFrame, excluded_names: Sequence[str]
) -> DataFrame:
    """Return each booked invoice with its earliest send date and its ``held`` reason, if any."""
    return _with_hold_reason(filter_dated_invoices(invoices), excluded_names).select(
        "id",
        "name",
        "amount",
        greatest("txn_date", utc_date("created_at")).alias("send_on"),
        _is_backdated().alias("backdated"),
        "held",
    )
