"""Write each client's monthly report tables and exports."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from minutebook.functions.paths import export_name
from minutebook.operators import reports
from minutebook.operators.clients import billable, join_to_clients
from minutebook.operators.invoicing import ATTACHMENT_NAME
from minutebook.operators.keyed import with_row_number, union_by_name, sum_by_key
from minutebook.periods import BillingPeriod
from minutebook.session import run_concurrently
from minutebook.settings import BillingSettings
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sinks.workbooks import Sheet, workbooks
from minutebook.sources.tables import Tables
from minutebook.sources.usage_files import HEADERS

# Output tables mapped to the columns that sort each client's rows.
REPORT_TABLES = {
    "usage_pivot": ["row_no"],
    "daily_compare": ["day_of_month"],
    "run_data": ["run_date", "kind", "run_id"],
    "overage_sheet": ["line_no"],
}
EXPORT_TABLES = {
    "assistant_processes": ["started_at", "run_id"],
    "unattended_processes": ["row_id"],
}
ALL_TABLES = REPORT_TABLES | EXPORT_TABLES
TABLE_OF_EXPORT = {kind: kind for kind in EXPORT_TABLES} | {
    "runtime_report": "run_data"
}
RUN_FILE = "Run Data %d.xlsx"
FURTHER_SUMMARY_FILE = "Runtime Detail %d.xlsx"


class ClientFiles:
    """Builds a period's report and exports. Each output table has a method of the same name."""

    def __init__(self, tables: Tables, settings: BillingSettings):
        self.tables = tables
        self.period = settings.period
        self.clients = billable(tables.client_orgs, settings.clients)
        self._name_assistants = settings.name_assistants
        self._metered: DataFrame | None = None

    def reported(self) -> DataFrame:
        """Return the runs included in the report, by workspace."""
        if self._metered is not None:
            return self._metered
        return reports.report_runs(
            self.tables.process_runs,
            self.tables.step_runs,
            self.tables.assistant_runs,
            self.period,
            self._name_assistants,
        )

    def prepare(self, names: Iterable[str]) -> None:
        """Materialize metered runs if multiple tables need them, to avoid rescanning all steps."""
        if self._metered is None and len(REPORT_TABLES.keys() & names) > 1:
            self._metered = materialize(self.reported())

    def usage_pivot(self) -> DataFrame:
        return reports.usage_pivot(self.reported(), self.clients, self.period)

    def daily_compare(self) -> DataFrame:
        return reports.daily_compare(self.reported(), self.clients, self.period)

    def run_data(self) -> DataFrame:
        return join_to_clients(self.reported(), self.clients)

    def overage_sheet(self) -> DataFrame:
        return reports.overage_sheet(
            self.reported(), self.clients, self.tables.crm_accounts
        )

    def assistant_processes(self) -> DataFrame:
        return reports.assistant_export(
            self.clients,
            self.tables.usage_exports,
            self.tables.assistant_runs,
            self.period,
        )

    def unattended_processes(self) -> DataFrame:
        return reports.build_unattended_export(
            self.clients, self.tables.usage_exports, self.period
        )

    def rows(self, name: str) -> DataFrame:
        return getattr(self, name)()

    def write(self, store: Store, names: Collection[str]) -> None:
        self.prepare(names)
        run_concurrently(
            store.spark, *(partial(self._write, store, name) for name in names)
        )

    def _write(self, store: Store, name: str) -> None:
        store.client_table(name).write(
            self.rows(name), self.period.key, ALL_TABLES[name]
        )


def build_workbooks(store: Store, period: BillingPeriod) -> DataFrame:
    """Render a period's stored reports as workbooks: ``client_number``, ``file_name``, ``content``.

    Every client gets the same layout: one file with the three summary sheets, plus run data split
    into files numbered from 1 because of the worksheet row limit. A usage pivot that exceeds the
    limit continues in files numbered from 2.
    """
    dfs = {name: store.read_period(name, period.key) for name in REPORT_TABLES}
    months = {
        reports.month_column(month): f"{month:%Y-%m}"
        for month in period.reported.months
    }
    pivot_headers = {"process": "Process", **months}
    daily_headers = {"day_of_month": "Day", **months}
    overage_headers = {"label": "Item", "value": "Value"}
    run_data = with_row_number(
        dfs["run_data"], ["client_number"], REPORT_TABLES["run_data"], "row_no"
    )
    # Use the sheet titles that clients are already familiar with.
    summary_sheets = [
        Sheet("Usage Pivot", dfs["usage_pivot"], pivot_headers, line="row_no"),
        Sheet(
            "Two Month Run Compare",
            dfs["daily_compare"],
            daily_headers,
            line="day_of_month",
        ),
        Sheet(
            "Overage Calculation", dfs["overage_sheet"], overage_headers, line="line_no"
        ),
    ]
    run_sheets = [Sheet("Run Data", run_data, reports.RUN_DATA_HEADERS, line="row_no")]
    overflow_name = format_string(FURTHER_SUMMARY_FILE, "part")
    summary_name = when(col("part") == 1, ATTACHMENT_NAME).otherwise(overflow_name)
    return union_by_name(
        workbooks(summary_sheets, "client_number").withColumn(
            "file_name", summary_name
        ),
        workbooks(run_sheets, "client_number").withColumn(
            "file_name", format_string(RUN_FILE, "part")
        ),
    ).select("client_number", "file_name", "content")


def write_exports(files: ClientFiles, store: Store) -> DataFrame:
    """Write the three monthly exports and return a manifest of row counts read back from storage.

    Every client gets both process exports, even if empty; only clients with runs get a report.
    """
    period = files.period.key
    files.write(store, TABLE_OF_EXPORT.values())

    def build_counts(df: DataFrame, kind: str, weight: int) -> DataFrame:
        return df.select(
            "client_number", lit(kind).alias("kind"), lit(weight).alias("rows")
        )

    zero_counts = [
        build_counts(files.clients, kind, weight=0) for kind in EXPORT_TABLES
    ]
    row_counts = [
        build_counts(store.read_period(name, period), kind, weight=1)
        for kind, name in TABLE_OF_EXPORT.items()
    ]
    return sum_by_key(
        union_by_name(*zero_counts, *row_counts), ["client_number", "kind"]
    ).select(
        "client_number",
        "kind",
        lit(period).alias("period"),
        export_name("client_number", "kind", lit(period)).alias("export_name"),
        col("rows").alias("row_count"),
    )


def write_usage_csv(usage_df: DataFrame, store: Store, period: str) -> None:
    """Write usage rows as CSV partitioned by client, using the provider's column headers."""
    table = store.client_table("unattended_csv", "csv")
    table.write(
        usage_df.withColumnsRenamed(HEADERS), period, order=["row_id"], hide=["row_id"]
    )
