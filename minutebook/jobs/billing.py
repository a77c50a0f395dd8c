"""Monthly billing job: meter client usage, apply contract terms and write the outputs."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from minutebook.functions.numbers import MONEY
from minutebook.jobs import counters
from minutebook.jobs.client_files import ALL_TABLES, REPORT_TABLES, ClientFiles
from minutebook.operators import (
    clients,
    crm,
    invoicing,
    master_data,
    metering,
    reports,
    runs,
)
from minutebook.session import run_concurrently
from minutebook.settings import BillingSettings, ClientRange, WriteFlags
from minutebook.sinks.ranges import ClientRangeOutput
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sources import usage_files
from minutebook.sources.tables import Tables

BILLS = "bills"
REJECTS = "billing_rejects"
INVOICES = "invoice_documents"
ATTACHMENTS = "invoice_attachments"
BACKFILL = "billing_backfill"

# Above this fraction of clients, prefiltering runs to the client range costs more than it saves.
_MAX_PREFILTER_FRACTION = 1 / 3


class StopRequestedError(RuntimeError):
    """Raised when a run stops between writes on request. Rerun the job to resume."""


class SettingsMismatchError(ValueError):
    """Raised when a run cannot resume because some clients were billed with different settings."""


def billed_minutes(tables: Tables, settings: BillingSettings) -> DataFrame:
    """Compute billed minutes per billable client. Fail if the period has no usage file."""
    usage_files.require_period(tables.usage_exports, settings.period)
    billable_clients = clients.billable(tables.client_orgs, settings.clients)
    return metering.billed_minutes(
        billable_clients, tables.usage_exports, tables.assistant_runs, settings.period
    )


def bills(tables: Tables, settings: BillingSettings) -> DataFrame:
    """Compute each client's bill, or the reason the client cannot be billed."""
    matches = master_data.customer_match(
        tables.client_orgs, tables.accounting_customers
    )
    return invoicing.bills(
        billed_minutes(tables, settings), tables.crm_accounts, matches, settings
    )


def with_report_flag(bills: DataFrame, files: ClientFiles) -> DataFrame:
    reported = reports.get_reported_clients(files.reported(), files.clients)
    flagged = bills.join(
        reported.withColumn("has_report", lit(True)), "client_number", "left"
    )
    return flagged.fillna({"has_report": False})


def run_billing(
    tables: Tables,
    store: Store,
    settings: BillingSettings,
    flags: WriteFlags = WriteFlags(),
    redo: bool = False,
    should_stop: Callable[[], bool] = lambda: False,
) -> DataFrame:
    """Bill a client range for one period and return one row per billable client.

    Bills are persisted first, and invoices and counters are derived from the persisted bills. Each
    write is atomic and idempotent, adding only clients missing from the target table. A month can
    therefore be billed in possibly overlapping batches, and an interrupted run can resume even if
    the inputs have changed, without invoicing or counting a client twice. ``redo`` first rolls back
    all stored outputs for the range, regardless of ``flags``, and then bills it again.
    """
    if not flags.any:
        return with_report_flag(bills(tables, settings), ClientFiles(tables, settings))

    usage_files.require_period(tables.usage_exports, settings.period)
    run = _BillingRun(tables, store, settings)
    if redo:
        run.withdraw()
    run.check_settings()
    pending = [name for name in _get_output_tables(flags) if run.output(name).missing()]
    run.prepare(pending)

    def write_unless_stopped(name: str) -> None:
        if should_stop():
            raise StopRequestedError(
                f"billing for {settings.period.key} is not complete"
            )
        run.write(name)

    def write_pending(names: Iterable[str]) -> None:
        run_concurrently(
            store.spark,
            *(partial(write_unless_stopped, name) for name in names if name in pending),
        )

    def write_billing_outputs() -> None:
        write_pending([BILLS])
        write_pending(
            name for name in pending if name != BILLS and name not in ALL_TABLES
        )

    run_concurrently(
        store.spark, write_billing_outputs, lambda: write_pending(ALL_TABLES)
    )
    return run.output(BILLS).read()


def _get_output_tables(flags: WriteFlags) -> list[str]:
    return [
        *([INVOICES, ATTACHMENTS] if flags.invoices else []),
        *(ALL_TABLES if flags.files else []),
        *([counters.TOTALS, counters.ACCOUNTS] if flags.crm else []),
        REJECTS,
        BILLS,
    ]


def _prefilter_runs(
    tables: Tables, settings: BillingSettings, with_steps: bool
) -> Tables:
    """Filter the run tables to the client range if it covers only a small fraction of clients."""
    orgs, period = tables.client_orgs, settings.period
    n_billable, n_total = orgs.agg(
        count_if(clients.is_billable(settings.clients)), count("*")
    ).first()
    if n_billable > n_total * _MAX_PREFILTER_FRACTION:
        return tables
    workspaces = materialize(
        clients.billable(orgs, settings.clients).select("workspace_id")
    )
    assistant_spans = period.billed_assistants, period.reported_assistants
    process_runs, assistant_runs = run_concurrently(
        tables.spark,
        lambda: runs.extract_runs(tables.process_runs, workspaces, period.reported),
        lambda: runs.extract_runs(tables.assistant_runs, workspaces, *assistant_spans),
    )
    steps = (
        runs.extract_steps(process_runs, tables.step_runs)
        if with_steps
        else tables.step_runs
    )
    return tables.replacing(
        process_runs=process_runs, assistant_runs=assistant_runs, step_runs=steps
    )


class _BillingRun:
    """Manages the outputs of one billing run for its client range."""

    def __init__(self, tables: Tables, store: Store, settings: BillingSettings):
        self._tables = tables
        self._store = store
        self._settings = settings
        self._files = ClientFiles(tables, settings)
        self._period = settings.period.key
        config = asdict(settings) | {"invoice_month": f"{settings.invoice_month:%Y-%m}"}
        del config["clients"]["lower"], config["clients"]["upper"]
        self._stamp = json.dumps(config, default=str)

    def output(self, name: str) -> ClientRangeOutput:
        if name in ALL_TABLES:
            table = self._store.client_table(name)
        else:
            table = self._store.table(
                name, "period", "json" if name == INVOICES else "parquet"
            )
        return ClientRangeOutput(
            table, self._period, self._settings.clients, self._stamp
        )

    def check_settings(self) -> None:
        """Raise if existing outputs were written with different settings.

        Client files are checked too: they are written concurrently with the bills, so they may be
        the only output of an interrupted run.
        """
        for name in (BILLS, *ALL_TABLES):
            if conflicts := self.output(name).other_stamps():
                raise SettingsMismatchError(
                    f"{name} of {self._period} was stored with {conflicts[0]}"
                )

    def withdraw(self) -> None:
        """Roll back the range's outputs, bills last so an interruption leaves no orphaned rows."""
        updates = self.output(counters.UPDATES)
        accounts = self.output(counters.ACCOUNTS)
        counters.withdraw(self._tables.crm_accounts, self._store, updates, accounts)
        derived = (INVOICES, ATTACHMENTS, *ALL_TABLES, counters.TOTALS, REJECTS)
        run_concurrently(
            self._store.spark, *(self.output(name).withdraw for name in derived)
        )
        self.output(BILLS).withdraw()

    def prepare(self, names: Sequence[str]) -> None:
        """Prefilter runs to the client range and meter them once for all the named outputs."""
        if {BILLS, *ALL_TABLES}.intersection(names):
            with_steps = bool(REPORT_TABLES.keys() & names)
            self._tables = _prefilter_runs(self._tables, self._settings, with_steps)
            self._files = ClientFiles(self._tables, self._settings)
            self._files.prepare(names)

    def write(self, name: str) -> None:
        output = self.output(name)
        tables = self._tables
        settings = self._settings
        if name == BILLS:
            output.add(with_report_flag(bills(tables, settings), self._files))
        elif name in ALL_TABLES:
            output.add(output.table.laid_out(self._files.rows(name), ALL_TABLES[name]))
        else:
            self._write_from_bills(name, output, self.output(BILLS).read())

    def _write_from_bills(
        self, name: str, output: ClientRangeOutput, bills_df: DataFrame
    ) -> None:
        tables = self._tables
        store = self._store
        settings = self._settings
        if name == INVOICES:
            output.add(invoicing.documents(bills_df, settings.invoice_month))
        elif name == ATTACHMENTS:
            output.add(invoicing.build_attachment_links(bills_df, settings.period))
        elif name == REJECTS:
            output.overlay(_rejects(tables, bills_df, settings))
        elif name == counters.TOTALS:
            counters.report_gaps(
                store.read_period(BILLS, self._period), store, settings.period
            )
            output.add(counters.totals(bills_df, store, self._period))
        else:
            updates = self.output(counters.UPDATES)
            counters.add(bills_df, tables.crm_accounts, store, updates, output)


def _rejects(tables: Tables, bills: DataFrame, settings: BillingSettings) -> DataFrame:
    """Return clients without an invoice: ``skipped`` before metering or ``rejected`` after it."""
    skipped = (
        clients.screen_clients(tables.client_orgs, settings.clients)
        .where(col("verdict") != clients.SELECTED)
        .select(
            "client_number",
            lit("skipped").alias("stage"),
            col("verdict").alias("reason"),
        )
    )
    rejected = bills.where(~invoicing.is_invoiced())
    return skipped.union(rejected.select("client_number", lit("rejected"), "outcome"))


def write_documents(bills: DataFrame, store: Store, settings: BillingSettings) -> None:
    """Write the period's invoices as JSON Lines, each with its client number."""
    documents = invoicing.documents(bills, settings.invoice_month)
    store.table(INVOICES, "period", "json").replace_partition(
        documents, settings.period.key
    )


def read_documents(store: Store, period: str) -> DataFrame:
    """Read a period's JSON invoices using ``invoicing.DOCUMENT_SCHEMA``, stored with the table."""
    return store.read_period(INVOICES, period)


def read_totals(store: Store, period: str) -> DataFrame:
    """Return invoice totals and lifetime minutes for each client with a stored invoice."""
    invoiced = read_overview(store, period).where(col("invoice_count") > 0)
    return invoiced.select(
        "client_number", "invoice_count", "total_amount", "lifetime_minutes"
    )


def read_overview(store: Store, period: str) -> DataFrame:
    """Summarize a period's stored invoices and usage counters per billed client."""
    invoices = invoicing.summarize_documents(read_documents(store, period)).groupBy(
        "client_number"
    )
    invoices = invoices.agg(
        count("*").alias("invoice_count"),
        F.max("due_date").cast("date").alias("due_date"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
    )
    totals = store.read_period(counters.TOTALS, period).select(
        "client_number", "lifetime_minutes"
    )
    return (
        store.read_period(BILLS, period)
        .select("client_number", "outcome")
        .join(invoices, "client_number", "left")
        .join(totals, "client_number", "left")
        .fillna(0, "invoice_count")
    )


def with_report_size(df: DataFrame, store: Store, period: str) -> DataFrame:
    """Add ``report_rows`` and ``report_minutes`` from each client's stored run data."""
    sizes = (
        store.read_period("run_data", period)
        .groupBy("client_number")
        .agg(count("*").alias("report_rows"), F.sum("runtime").alias("report_minutes"))
    )
    return df.join(sizes, "client_number", "left").fillna(0, sizes.columns[1:])


def write_back_usage(
    tables: Tables, store: Store, settings: BillingSettings, update: bool = False
) -> DataFrame:
    """Run only the usage counter step of billing. This is a dry run unless ``update`` is set."""
    period = settings.period.key
    accounts = tables.crm_accounts
    minutes = billed_minutes(tables, settings)
    if not update:
        return counters.plan_updates(minutes, accounts, store, period)
    unmatched_clients = (
        clients.billable(tables.client_orgs, settings.clients)
        .join(crm.get_first_account_per_client(accounts), "client_number", "left_anti")
        .select("client_number")
    )
    updates, _ = run_concurrently(
        store.spark,
        lambda: counters.update(minutes, accounts, store, period),
        lambda: store.save_period("clients_without_account", unmatched_clients, period),
    )
    return updates


def backfill(
    tables: Tables,
    store: Store,
    client_range: ClientRange = ClientRange(),
    periods: Sequence[str] = (),
) -> DataFrame:
    """Backfill minutes and overage for all or selected periods using current contract terms.

    Charges that overflow ``MONEY`` are set to null, and their rows are listed in a rejects table.
    """
    minutes = metering.billed_minutes_by_period(
        clients.billable(tables.client_orgs, client_range),
        tables.usage_exports,
        tables.assistant_runs,
    )
    if periods:
        minutes = minutes.where(col("period").isin(*periods))
    charges = invoicing.with_overage(minutes, tables.crm_accounts).select(
        *minutes.columns, "overage_minutes", "overage_amount"
    )
    store.table(BACKFILL, "period").replace_partitions(charges, periods)
    stored_df = store.read(BACKFILL)
    store.save(
        f"{BACKFILL}_rejects",
        invoicing.find_amount_overflows(stored_df, "overage_amount"),
    )
    return stored_df
