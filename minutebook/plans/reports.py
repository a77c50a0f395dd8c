"""Queries for the usage report and the exports that accompany each client's invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from minutebook.jobs import client_files
from minutebook.jobs.client_files import REPORT_TABLES, ClientFiles
from minutebook.operators import reports
from minutebook.plans.example import BILLING
from minutebook.settings import BillingSettings
from minutebook.sinks.files import save_files
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables


def report_run_data(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Return the process, date and minutes of each client's unattended and assistant runs."""
    return ClientFiles(Tables(spark, data_dir), settings).run_data()


def daily_compare(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Compare each client's usage across the two report months by day of month."""
    return ClientFiles(Tables(spark, data_dir), settings).daily_compare()


def overage_sheet(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Calculate the overage for each client's latest report month."""
    return ClientFiles(Tables(spark, data_dir), settings).overage_sheet()


def report_column_widths(
    spark: SparkSession, data_dir: str, settings: BillingSettings = BILLING
) -> DataFrame:
    """Compute column display widths for each client's run data."""
    files = ClientFiles(Tables(spark, data_dir), settings)
    return reports.compute_column_widths(files.reported(), files.clients)


def runtime_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Save the four report tables and return the pivot of minutes by process and month."""
    files = ClientFiles(Tables(spark, data_dir), settings)
    store = Store(spark, out_dir)
    files.write(store, REPORT_TABLES)
    return store.read_period("usage_pivot", settings.period.key)


def report_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Write report workbooks to one directory per client and return the file listing."""
    store = Store(spark, out_dir)
    ClientFiles(Tables(spark, data_dir), settings).write(store, REPORT_TABLES)
    workbooks = client_files.build_workbooks(store, settings.period)
    workbooks_with_paths = workbooks.withColumn(
        "file_name", concat_ws("/", "client_number", "file_name")
    )
    return save_files(
        workbooks_with_paths, store, "report_workbooks", settings.period.key
    ).drop("path")


def assistant_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Save and return each client's billed assistant runs."""
    files = ClientFiles(Tables(spark, data_dir), settings)
    store = Store(spark, out_dir)
    files.write(store, ["assistant_processes"])
    return store.read_period("assistant_processes", settings.period.key)


def unattended_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Split the usage file into one CSV per client and return all exported rows."""
    usage_lines = ClientFiles(Tables(spark, data_dir), settings).unattended_processes()
    client_files.write_usage_csv(
        usage_lines, Store(spark, out_dir), settings.period.key
    )
    return usage_lines


def client_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BillingSettings = BILLING,
) -> DataFrame:
    """Save each client's three monthly exports and return their manifest."""
    files = ClientFiles(Tables(spark, data_dir), settings)
    return client_files.write_exports(files, Store(spark, out_dir))
