"""Build invoice lines and documents from billed minutes and contract terms."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    concat,
    count,
    date_sub,
    format_string,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from minutebook.functions.dates import day_in_month, format_long_date, month_label
from minutebook.functions.numbers import (
    MONEY,
    MONEY_SUM,
    RATE,
    money_total,
    overage_minutes,
    round_to_cents,
)
from minutebook.functions.paths import export_name
from minutebook.functions.text import coalesce_text
from minutebook.operators import crm, metering
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.periods import BillingPeriod, DateRange, previous_month
from minutebook.settings import BillingSettings

INVOICED = "invoiced"
AMOUNT_TOO_LARGE = "amount_too_large"
SALES_LINE = "SalesItemLineDetail"

# Accounting system items (id, name), payment terms and report attachment metadata.
FEE_ITEM = ("11", "Managed Automation Services")
OVERAGE_ITEM = ("1010000001", "Runtime Overage Minutes")
SALES_TERM = "1"
ATTACHMENT_NAME = "Runtime Detail.xlsx"
ATTACHMENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

# Fee line descriptions for managed services, keyed by CRM client type.
MANAGED_SERVICE = "Managed Service"
SERVICE_DESCRIPTIONS = {
    "Client": "Managed Automation Services",
    "Client (Maintenance)": "Managed Automation Maintenance",
}

DOCUMENT_SCHEMA = f"""struct<
    AllowIPNPayment: boolean, AllowOnlineCreditCardPayment: boolean, AllowOnlineACHPayment: boolean,
    TxnDate: string, DueDate: string,
    Line: array<struct<
        DetailType: string, Amount: {MONEY}, Description: string,
        SalesItemLineDetail: struct<
            ItemRef: struct<value: string, name: string>, UnitPrice: {RATE}, Qty: bigint
        >
    >>,
    CustomerRef: struct<value: string>, BillEmail: struct<Address: string>,
    SalesTermRef: struct<value: string>, BillEmailCc: struct<Address: string>
>"""


def overage_charge(total_minutes: Column) -> Column:
    """Return the charge for minutes over the allowance. Requires the contract term columns."""
    return round_to_cents(
        overage_minutes(total_minutes, col("included_minutes"))
        * col("consumption_rate")
    )


def with_overage(minutes: DataFrame, crm_accounts: DataFrame) -> DataFrame:
    """Add contract terms, ``overage_minutes`` and ``overage_amount`` based on ``total_minutes``."""
    total_minutes = col("total_minutes")
    return crm.with_contract_terms(minutes, crm_accounts).withColumns(
        {
            "overage_minutes": overage_minutes(total_minutes, col("included_minutes")),
            "overage_amount": overage_charge(total_minutes),
        }
    )


def find_amount_overflows(rows: DataFrame, amount_col: str) -> DataFrame:
    """Return rows where ``amount_col`` is null from decimal overflow, tagged with a ``reason``."""
    return rows.where(col(amount_col).isNull()).withColumn(
        "reason", lit(AMOUNT_TOO_LARGE)
    )


def bills(
    billed_minutes: DataFrame,
    crm_accounts: DataFrame,
    matches: DataFrame,
    settings: BillingSettings,
) -> DataFrame:
    """Return one row per billed client with its contract terms, customer and ``outcome``.

    Dates and the total are set only for invoiced clients. A data error in a client's records is
    reported as its outcome and does not affect other clients.
    """
    total_amount = round_to_cents(col("monthly_rate") + col("overage_amount"))
    outcome = (
        when(col("account_id").isNull(), "no_contract")
        .when(col("day_to_bill") == 0, "bad_bill_day")
        .when(col("customer_id").isNull(), "no_customer")
        .when(col("email").isNull(), "no_email")
        .when(total_amount.isNull(), AMOUNT_TOO_LARGE)
        .otherwise(INVOICED)
    )
    txn_date = day_in_month(lit(settings.invoice_month), col("day_to_bill"))
    on_net_terms = col("client_number").isin(*settings.net_terms_clients)
    invoice_cols = {
        "txn_date": txn_date,
        "due_date": when(on_net_terms, add_months(txn_date, 1)).otherwise(txn_date),
        "total_amount": total_amount,
    }
    return (
        with_overage(billed_minutes, crm_accounts)
        .join(
            matches.select("client_number", "customer_id", "email"),
            "client_number",
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_invoiced(), value) for name, value in invoice_cols.items()}
        )
    )


def is_invoiced() -> Column:
    return col("outcome") == INVOICED


def documents(bills: DataFrame, invoice_month: date) -> DataFrame:
    """Return ``client_number`` and the nested ``invoice`` payload for the accounting system."""
    cc_email = struct(col("billing_cc").alias("Address"))
    invoice = struct(
        lit(True).alias("AllowIPNPayment"),
        lit(False).alias("AllowOnlineCreditCardPayment"),
        lit(True).alias("AllowOnlineACHPayment"),
        col("txn_date").cast("string").alias("TxnDate"),
        col("due_date").cast("string").alias("DueDate"),
        array_compact(
            array(_build_fee_line(), _build_overage_line(invoice_month))
        ).alias("Line"),
        struct(col("customer_id").alias("value")).alias("CustomerRef"),
        struct(col("email").alias("Address")).alias("BillEmail"),
        struct(lit(SALES_TERM).alias("value")).alias("SalesTermRef"),
        when(col("billing_cc") != "", cc_email).alias("BillEmailCc"),
    )
    invoiced = bills.where(is_invoiced())
    return invoiced.select(
        "client_number", invoice.cast(DOCUMENT_SCHEMA).alias("invoice")
    )


def _build_fee_line() -> Column:
    service = lit(None)
    for client_type, label in SERVICE_DESCRIPTIONS.items():
        service = when(col("client_type") == client_type, label).otherwise(service)
    start = col("txn_date")
    end = date_sub(add_months("txn_date", 1), 1)
    period = format_string(
        " for the period from %s to %s.", format_long_date(start), format_long_date(end)
    )
    description = when(col("service_type") == MANAGED_SERVICE, concat(service, period))
    return _build_sales_line(
        FEE_ITEM, col("monthly_rate"), coalesce_text(description), lit(None), lit(None)
    )


def _build_overage_line(invoice_month: date) -> Column:
    usage_month = month_label(lit(previous_month(invoice_month)))
    line = _build_sales_line(
        OVERAGE_ITEM,
        col("overage_amount"),
        concat(lit("Runtime Overage for "), usage_month),
        col("consumption_rate"),
        col("overage_minutes"),
    )
    return when(col("overage_minutes") > 0, line)


def _build_sales_line(
    item: tuple[str, str],
    amount: Column,
    description: Column,
    unit_price: Column,
    qty: Column,
) -> Column:
    item_id, item_name = item
    detail = struct(
        struct(lit(item_id).alias("value"), lit(item_name).alias("name")).alias(
            "ItemRef"
        ),
        unit_price.cast(RATE).alias("UnitPrice"),
        qty.cast("bigint").alias("Qty"),
    )
    return struct(
        lit(SALES_LINE).alias("DetailType"),
        amount.alias("Amount"),
        description.alias("Description"),
        detail.alias("SalesItemLineDetail"),
    )


def explode_document_lines(documents: DataFrame) -> DataFrame:
    """Return one row per invoice line, numbered from 1 within each document."""
    detail = col("line.SalesItemLineDetail")
    lines = documents.select("*", posexplode("invoice.Line").alias("position", "line"))
    return lines.select(
        "client_number",
        (col("position") + 1).alias("line_no"),
        detail["ItemRef"]["value"].alias("item_id"),
        detail["ItemRef"]["name"].alias("item_name"),
        col("line.Description").alias("description"),
        detail["Qty"].alias("qty"),
        detail["UnitPrice"].alias("unit_price"),
        col("line.Amount").alias("amount"),
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's summary fields and its serialized JSON."""
    return documents.select(
        "client_number",
        col("invoice.TxnDate").alias("txn_date"),
        col("invoice.DueDate").alias("due_date"),
        col("invoice.CustomerRef.value").alias("customer_id"),
        col("invoice.BillEmail.Address").alias("bill_email"),
        col("invoice.BillEmailCc.Address").alias("bill_email_cc"),
        size("invoice.Line").alias("line_count"),
        money_total(col("invoice.Line.Amount")).cast(MONEY).alias("total_amount"),
        to_json("invoice", {"ignoreNullFields": "true"}).alias("document"),
    )


def build_attachment_links(bills: DataFrame, period: BillingPeriod) -> DataFrame:
    """Link the stored report to the invoice for each client that has both."""
    return bills.where(is_invoiced() & col("has_report")).select(
        "client_number",
        lit("Invoice").alias("entity_type"),
        "customer_id",
        "txn_date",
        export_name("client_number", lit("runtime_report"), lit(period.key)).alias(
            "report"
        ),
        lit(ATTACHMENT_NAME).alias("file_name"),
        lit(ATTACHMENT_TYPE).alias("content_type"),
        lit(True).alias("include_on_send"),
    )


def reconcile_invoices(bills: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile computed invoices against booked invoices by customer and transaction date."""
    join_keys = ["customer_id", "txn_date"]
    booked = invoices.groupBy(
        col("customer_ref.value").alias("customer_id"), "txn_date"
    ).agg(count("*").alias("count"), F.sum("total_amt").alias("amount"))
    booked_count = zeroifnull("count")
    booked_amount = zeroifnull("amount").cast(MONEY_SUM)
    difference = (booked_amount - col("total_amount")).cast(MONEY_SUM)
    verdict = (
        when(booked_count == 0, "not_booked")
        .when(booked_count > 1, "several")
        .when(difference == 0, "equal")
        .when(difference < 0, "underbilled")
        .otherwise("overbilled")
    )
    return join_skewed_to_aggregate(
        bills.where(is_invoiced()), booked, join_keys, "left"
    ).select(
        "client_number",
        *join_keys,
        col("total_amount").alias("expected_amount"),
        booked_count.alias("booked_count"),
        booked_amount.alias("booked_amount"),
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def compare_report_overage(bills: DataFrame, report_totals: DataFrame) -> DataFrame:
    """Compare each invoice's overage with the client's report, since the client may check both.

    ``report_totals`` holds each client's latest report ``month`` and its ``total``.
    """
    reported_charge = overage_charge(col("total"))
    joined = bills.where(is_invoiced()).join(report_totals, "client_number")
    return joined.select(
        "client_number",
        col("month").alias("report_month"),
        col("total_minutes").alias("billed_total"),
        col("total").alias("reported_total"),
        col("overage_amount").alias("billed_charge"),
        reported_charge.alias("reported_charge"),
        (reported_charge - col("overage_amount")).cast(MONEY).alias("difference"),
    )


def compare_aligned_overage(
    clients: DataFrame,
    usage_exports: DataFrame,
    assistant_runs: DataFrame,
    crm_accounts: DataFrame,
    period: BillingPeriod,
) -> DataFrame:
    """Compute the change in overage charges from aligning assistant runs to the usage file month."""
    metered = metering.with_assistant_minutes(
        metering.with_file_usage(clients, usage_exports, period),
        assistant_runs,
        billed=period.billed_assistants,
        aligned=DateRange(period.current.first, period.current.until),
    )
    billed, aligned = (
        col("unattended_minutes") + col(name) for name in ("billed", "aligned")
    )
    return crm.with_contract_terms(metered, crm_accounts).select(
        "client_number",
        billed.alias("billed_total"),
        aligned.alias("aligned_total"),
        overage_charge(billed).alias("billed_charge"),
        overage_charge(aligned).alias("aligned_charge"),
        (overage_charge(aligned) - overage_charge(billed))
        .cast(MONEY)
        .alias("difference"),
    )
