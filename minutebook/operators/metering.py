"""Compute billable minutes per client from the provider's usage file and assistant runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    concat_ws,
    explode,
    min_by,
    month,
    trunc,
    year,
    zeroifnull,
)

from minutebook.functions import dates
from minutebook.functions.text import coalesce_text
from minutebook.operators import runs
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.periods import BillingPeriod, DateRange
from minutebook.sources import usage_files


def with_file_usage(
    clients: DataFrame, usage_exports: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Add each client's ``unattended_minutes`` and the organization name on its first usage row."""
    usage = (
        usage_files.get_period_lines(usage_exports, period)
        .groupBy("organization_id")
        .agg(
            min_by("organization_name", "row_id").alias("organization_name"),
            F.sum("total_minutes").alias("unattended_minutes"),
        )
    )
    return join_skewed_to_aggregate(
        clients, usage, "organization_id", "left"
    ).withColumns(
        {
            "organization_name": coalesce_text("organization_name"),
            "unattended_minutes": zeroifnull("unattended_minutes"),
        }
    )


def with_assistant_minutes(
    clients: DataFrame, assistant_runs: DataFrame, **date_ranges: DateRange
) -> DataFrame:
    """Add a column per named date range, summing the minutes of assistant runs started in it."""
    full_range = DateRange(
        min(r.first for r in date_ranges.values()),
        max(r.until for r in date_ranges.values()),
    )
    sums = (
        runs.sum_minutes_where(date_range.holds(col("started_at"))).alias(name)
        for name, date_range in date_ranges.items()
    )
    usage = (
        runs.meter_assistant_runs(assistant_runs, full_range)
        .groupBy("workspace_id")
        .agg(*sums)
    )
    return join_skewed_to_aggregate(clients, usage, "workspace_id", "left").fillna(
        0, list(date_ranges)
    )


def billed_minutes(
    clients: DataFrame,
    usage_exports: DataFrame,
    assistant_runs: DataFrame,
    period: BillingPeriod,
) -> DataFrame:
    """Return the period's billed minutes, one row per client.

    Clients that share an organization or workspace are each billed for its full usage.
    """
    metered = with_assistant_minutes(
        with_file_usage(clients, usage_exports, period),
        assistant_runs,
        assistant_minutes=period.billed_assistants,
    )
    return metered.select(
        "client_number",
        "organization_name",
        "unattended_minutes",
        "assistant_minutes",
        (col("unattended_minutes") + col("assistant_minutes")).alias("total_minutes"),
    )


def billed_minutes_by_period(
    clients: DataFrame, usage_exports: DataFrame, assistant_runs: DataFrame
) -> DataFrame:
    """Compute ``total_minutes`` per client for every calendar month with a usage file, in one pass.

    Each assistant run is labelled with its billing period, the month after it started, so the
    history is read once regardless of the number of periods.
    """
    files = usage_exports.select("file_name").distinct()
    periods = files.select(
        collect_set(usage_files.parse_file_period("file_name"))
    ).scalar()
    client_periods = clients.withColumn("periods", periods).withColumn(
        "period", explode("periods")
    )

    next_month = add_months(trunc(dates.utc_date("started_at"), "month"), 1)
    assistant_usage = (
        runs.meter_assistant_runs(assistant_runs)
        .where(col("started_at") <= dates.utc_midnight(next_month, plus_seconds=-1))
        .groupBy("workspace_id", dates.month_key(next_month).alias("period"))
        .agg(F.sum("minutes").alias("assistant_minutes"))
    )
    file_usage = usage_files.aggregate_monthly_minutes(usage_exports, "organization_id")
    metered = client_periods.join(file_usage, ["organization_id", "period"], "left")
    return join_skewed_to_aggregate(
        metered, assistant_usage, ["workspace_id", "period"], "left"
    ).select(
        "client_number",
        "period",
        (zeroifnull("minutes") + zeroifnull("assistant_minutes")).alias(
            "total_minutes"
        ),
    )


def build_billing_calendar(reference_dates: DataFrame) -> DataFrame:
    """Return the :class:`BillingPeriod` boundaries and file labels for each ``reference_date``."""
    day = col("reference_date")
    return reference_dates.select(
        day,
        dates.utc_midnight(day).alias("current_start"),
        dates.utc_midnight(add_months(day, 1), plus_seconds=-1).alias("current_end"),
        dates.utc_midnight(add_months(day, -1)).alias("prior_start"),
        dates.utc_midnight(day, plus_seconds=-1).alias("prior_end"),
        trunc(add_months(day, -1), "month").alias("default_reference"),
        concat_ws("-", year(day), month(day) - 1).alias("file_date"),
        concat_ws("-", year(day), month(day)).alias("report_date"),
        dates.month_key(day).alias("minutes_date"),
        dates.month_label(day).alias("month_label"),
    )
