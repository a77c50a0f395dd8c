"""Analytics on the metered run history: totals, top processes, spikes and unbilled usage.

``metered`` is the result of :func:`minutebook.operators.runs.meter_all_runs`. Windows run only over
daily or monthly aggregates, so the number of days or months bounds a workspace's partition size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from minutebook.functions.dates import utc_date
from minutebook.functions.numbers import whole_minutes
from minutebook.operators import runs
from minutebook.operators.clients import (
    join_to_clients,
    is_billable,
    join_totals_to_clients,
)
from minutebook.periods import start_of_day_utc
from minutebook.settings import ClientRange
from minutebook.sources import usage_files


def lifetime_usage(metered: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute monthly minutes by kind and a running total. Unlike a counter, it cannot double-count."""
    monthly = (
        runs.with_month(metered)
        .groupBy("workspace_id", "month")
        .agg(
            runs.sum_minutes_where(col("kind") == runs.UNATTENDED).alias(
                "unattended_minutes"
            ),
            runs.sum_minutes_where(col("kind") == runs.ASSISTANT).alias(
                "assistant_minutes"
            ),
        )
    )
    cumulative_window = Window.partitionBy("workspace_id").orderBy("month")
    running_total = F.sum(col("unattended_minutes") + col("assistant_minutes")).over(
        cumulative_window
    )
    return join_totals_to_clients(
        monthly.withColumn("lifetime_minutes", running_total), clients
    )


def rank_top_processes(
    metered: DataFrame, clients: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top processes by minutes per client and month, with their share of that month."""
    group_keys = ["workspace_id", "month"]
    process_totals = (
        runs.with_month(metered)
        .where(col("process_id").isNotNull())
        .groupBy(*group_keys, "process_id")
        .agg(F.sum("minutes").alias("minutes"))
        .where(col("minutes") > 0)
    )
    # Join the totals afterwards: filtering directly on the rank lets each task keep only its local
    # top N rows before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("minutes"), "process_id")
    ranked = process_totals.withColumn("usage_rank", row_number().over(rank_window))
    monthly_totals = process_totals.groupBy(*group_keys).agg(
        F.sum("minutes").alias("total")
    )
    top_processes = (
        ranked.where(col("usage_rank") <= top_n)
        .join(monthly_totals, group_keys)
        .withColumn("share", col("minutes") / col("total"))
        .select(*group_keys, "usage_rank", "process_id", "minutes", "share")
    )
    return join_to_clients(top_processes, clients)


def detect_usage_spikes(
    metered: DataFrame, lookback_days: int = 28, factor: int = 5, min_minutes: int = 60
) -> DataFrame:
    """Find days when a workspace used over ``factor`` times its mean of the prior ``lookback_days``."""
    daily = (
        runs.filter_started(metered)
        .groupBy("workspace_id", utc_date("started_at").alias("day"))
        .agg(F.sum("minutes").alias("minutes"))
    )
    day_window = Window.partitionBy("workspace_id").orderBy(unix_date("day"))
    with_baseline = daily.withColumns(
        {
            "prior_minutes": zeroifnull(
                F.sum("minutes").over(day_window.rangeBetween(-lookback_days, -1))
            ),
            "age": date_diff("day", F.min("day").over(day_window)),
        }
    )
    return with_baseline.where(
        (col("age") >= lookback_days)
        & (col("minutes") >= min_minutes)
        & (col("minutes") * lookback_days > col("prior_minutes") * factor)
    ).drop("age")


def unbilled_usage(
    metered: DataFrame,
    client_orgs: DataFrame,
    client_range: ClientRange = ClientRange(),
) -> DataFrame:
    """Return the monthly usage of workspaces that have no billable client, or more than one."""
    billable_counts = client_orgs.groupBy("workspace_id").agg(
        count_if(is_billable(client_range)).alias("billable")
    )
    monthly = (
        runs.with_month(metered)
        .groupBy("workspace_id", "month")
        .agg(count("*").alias("runs"), F.sum("minutes").alias("minutes"))
    )
    billable = col("billable")
    reason = (
        when(billable.isNull(), "no_client")
        .when(billable == 0, "not_billable")
        .otherwise("shared")
    )
    return (
        monthly.join(billable_counts, "workspace_id", "left")
        .where(~billable.eqNullSafe(1))
        .select(
            "workspace_id",
            "month",
            reason.alias("reason"),
            zeroifnull(billable).alias("billable_clients"),
            "runs",
            "minutes",
        )
    )


def usage_reconciliation(unattended: DataFrame, usage_exports: DataFrame) -> DataFrame:
    """Reconcile the provider's minutes with those metered from steps, per process and month."""
    exported = usage_files.aggregate_monthly_minutes(usage_exports, "process_id").toDF(
        "month", "process_id", "exported_minutes"
    )
    metered = (
        runs.with_month(unattended)
        .groupBy("process_id", "month")
        .agg(F.sum("minutes").alias("metered_minutes"))
    )
    has_process_id = col("process_id").isNotNull()
    exported_minutes = col("exported_minutes")
    metered_minutes = col("metered_minutes")
    match_status = (
        when(metered_minutes.isNull(), "export_only")
        .when(exported_minutes.isNull(), "runs_only")
        .when(exported_minutes == metered_minutes, "equal")
        .otherwise("differs")
    )
    return (
        exported.where(has_process_id)
        .join(metered.where(has_process_id), ["process_id", "month"], "full")
        .withColumns(
            {
                "difference": zeroifnull(exported_minutes)
                - zeroifnull(metered_minutes),
                "verdict": match_status,
            }
        )
    )


def rounding_uplift(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Compute the minutes gained by rounding each step instead of each run, per workspace and month.

    Durations are cast to decimal first, so the sums are exact regardless of row order.
    """
    seconds = col("duration").cast("decimal(28,3)")
    run_totals = (
        runs.get_latest_records(step_runs)
        .where(col("duration") > 0)
        .groupBy(col("process_run_id").alias("id"))
        .agg(
            F.sum(seconds).alias("seconds"),
            F.sum(whole_minutes(seconds)).alias("step_minutes"),
        )
    )
    return (
        runs.with_month(runs.get_latest_records(process_runs))
        .join(run_totals, "id")
        .groupBy("workspace_id", "month")
        .agg(
            count("*").alias("runs"),
            F.sum("seconds").cast("decimal(28,3)").alias("seconds"),
            F.sum("step_minutes").alias("step_minutes"),
            F.sum(whole_minutes(col("seconds"))).alias("run_minutes"),
        )
        .withColumn("uplift_minutes", col("step_minutes") - col("run_minutes"))
    )


def process_activity(
    metered: DataFrame, dim_processes: DataFrame, active_since: date
) -> DataFrame:
    """Summarize failures and activity status for every process in the dimension or the runs."""
    is_failed = col("state") == "failed"
    run_stats = (
        metered.where(col("process_id").isNotNull())
        .groupBy("process_id")
        .agg(
            count("*").alias("runs"),
            F.sum("minutes").alias("minutes"),
            count_if(is_failed).alias("failed_runs"),
            runs.sum_minutes_where(is_failed).alias("failed_minutes"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    listed_processes = dim_processes.select(
        "process_id", "client_number", lit(True).alias("listed")
    )
    activity = (
        when(col("listed").isNull(), "unlisted")
        .when(col("runs").isNull(), "never_run")
        .when(col("last_started_at") >= start_of_day_utc(active_since), "active")
        .otherwise("idle")
    )
    metric_columns = ("runs", "minutes", "failed_runs", "failed_minutes")
    return listed_processes.join(run_stats, "process_id", "full").select(
        "process_id",
        "client_number",
        activity.alias("activity"),
        *(zeroifnull(name).alias(name) for name in metric_columns),
        "last_started_at",
    )
