"""The two-month usage report and the monthly exports for each client.

Report tables are aggregated per workspace from :func:`report_runs` and joined to the workspace's
clients as the last step.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    grouping,
    lit,
    max_by,
    posexplode,
    row_number,
    trunc,
    when,
)

from minutebook.functions.dates import month_key, utc_date, to_timestamp_ntz
from minutebook.functions.numbers import overage_minutes, sum_or_zero
from minutebook.functions.text import display_width, coalesce_text
from minutebook.operators import crm, metering, runs
from minutebook.operators.clients import join_to_clients, join_totals_to_clients
from minutebook.periods import BillingPeriod
from minutebook.sources import usage_files

TOTAL_LABEL = "Total"
RUN_DATA_HEADERS = {"process": "Process", "run_date": "Date", "runtime": "Runtime"}


def report_runs(
    process_runs: DataFrame,
    step_runs: DataFrame,
    assistant_runs: DataFrame,
    period: BillingPeriod,
    name_assistants: bool = True,
) -> DataFrame:
    """Return the report's unattended and assistant runs with workspace, process, date and minutes.

    If ``name_assistants`` is false, assistant runs have a null process, which excludes them from
    the pivot and the overage calculation but not from the daily comparison.
    """

    def select_report_columns(
        metered: DataFrame, kind: str, process: Column
    ) -> DataFrame:
        return metered.select(
            "workspace_id",
            lit(kind).alias("kind"),
            "run_id",
            process.alias("process"),
            utc_date("started_at").alias("run_date"),
            col("minutes").alias("runtime"),
        )

    unattended = runs.meter_process_runs(process_runs, step_runs, period.reported)
    assistant = runs.meter_assistant_runs(assistant_runs, period.reported_assistants)
    process = when(col("has_process"), coalesce_text("process_name"))
    assistant_name = when(lit(name_assistants), col("process_name"))
    return select_report_columns(unattended, runs.UNATTENDED, process).union(
        select_report_columns(assistant, runs.ASSISTANT, assistant_name)
    )


def get_reported_clients(reported_runs: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the ``client_number`` of each client that has a run to report."""
    return join_totals_to_clients(
        reported_runs.select("workspace_id").distinct(), clients
    )


def month_column(month: date) -> str:
    return f"minutes_{month:%Y_%m}"


def _minutes_per_month(period: BillingPeriod) -> list[Column]:
    """Build one sum per report month. The columns depend on the period, never on the data."""
    run_month = trunc("run_date", "month")
    return [
        sum_or_zero(when(run_month == month, col("runtime"))).alias(month_column(month))
        for month in period.reported.months
    ]


def usage_pivot(
    reported_runs: DataFrame, clients: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Pivot minutes by process and month, numbering rows by name with each client's total last."""
    totals = (
        reported_runs.where(col("process").isNotNull())
        .groupingSets(
            [["workspace_id", "process"], ["workspace_id"]], "workspace_id", "process"
        )
        .agg((grouping("process") == 1).alias("is_total"), *_minutes_per_month(period))
    )
    month_columns = [name for name in totals.columns if name.startswith("minutes_")]
    row_window = Window.partitionBy("workspace_id").orderBy("is_total", "process")
    pivot_rows = totals.withColumn("row_no", row_number().over(row_window)).select(
        "workspace_id",
        "is_total",
        coalesce_text("process", TOTAL_LABEL).alias("process"),
        "row_no",
        *month_columns,
    )
    return join_totals_to_clients(pivot_rows, clients)


def daily_compare(
    reported_runs: DataFrame, clients: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Sum minutes by day of month, with one column per month. Days without runs are omitted."""
    grouped_by_day = reported_runs.groupBy(
        "workspace_id", dayofmonth("run_date").alias("day_of_month")
    )
    return join_to_clients(grouped_by_day.agg(*_minutes_per_month(period)), clients)


def get_latest_month_totals(reported_runs: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the latest ``month`` in each client's pivot and its ``total``, if positive."""
    totals = (
        reported_runs.where(col("process").isNotNull())
        .groupBy("workspace_id", trunc("run_date", "month").alias("first_day"))
        .agg(F.sum("runtime").alias("total"))
        .groupBy("workspace_id")
        .agg(
            month_key(F.max("first_day")).alias("month"),
            max_by("total", "first_day").alias("total"),
        )
    )
    return join_totals_to_clients(totals.where(col("total") > 0), clients)


def overage_sheet(
    reported_runs: DataFrame, clients: DataFrame, crm_accounts: DataFrame
) -> DataFrame:
    """Build the five-line overage calculation for each client whose latest month has minutes.

    It is based on the minutes metered from runs, so it can differ from the invoice.
    """
    totals = get_latest_month_totals(reported_runs, clients)
    total = col("total")
    included = col("included_minutes")
    rate = col("consumption_rate")
    lines = {
        "Prior Month Total Runtime": total,
        "Included Minutes": included,
        "Overage Minutes": overage_minutes(total, included),
        "Consumption Rate": rate,
        "Total Overage Cost": overage_minutes(total, included) * rate,
    }
    values = array(*(value.cast("decimal(28,4)") for value in lines.values()))
    return (
        crm.with_contract_terms(totals, crm_accounts)
        .select("client_number", "month", posexplode(values).alias("position", "value"))
        .select(
            "client_number",
            (col("position") + 1).alias("line_no"),
            "month",
            lit(list(lines))[col("position")].alias("label"),
            "value",
        )
    )


def compute_column_widths(reported_runs: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the display width of each column of a client's run data, including its header."""
    widths = reported_runs.groupBy("workspace_id").agg(
        *(
            display_width(name, header).alias(header)
            for name, header in RUN_DATA_HEADERS.items()
        )
    )
    return join_totals_to_clients(widths, clients).unpivot(
        "client_number", list(RUN_DATA_HEADERS.values()), "column_name", "width"
    )


def assistant_export(
    clients: DataFrame,
    usage_exports: DataFrame,
    assistant_runs: DataFrame,
    period: BillingPeriod,
) -> DataFrame:
    """Return billed assistant runs per client. Consumers expect the workspace in ``organization_id``."""
    clients_with_usage = metering.with_file_usage(clients, usage_exports, period)
    billed_runs = runs.meter_assistant_runs(assistant_runs, period.billed_assistants)
    return to_timestamp_ntz(
        billed_runs.join(clients_with_usage, "workspace_id").select(
            "client_number",
            "run_id",
            col("workspace_id").alias("organization_id"),
            "organization_name",
            "process_id",
            "process_name",
            "state",
            "started_at",
            "duration",
            "minutes",
        )
    )


def build_unattended_export(
    clients: DataFrame, usage_exports: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Split the usage file by client, so each gets only its own organization's lines."""
    lines = usage_files.get_period_lines(usage_exports, period).join(
        clients, "organization_id"
    )
    return lines.select("client_number", "row_id", *usage_files.HEADERS)
