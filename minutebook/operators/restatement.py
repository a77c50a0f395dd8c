"""Changes to a month's minutes from records that arrived or were corrected after billing close."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from minutebook.functions.dates import month_index, utc_date, utc_month
from minutebook.functions.numbers import sum_or_zero
from minutebook.operators import runs
from minutebook.operators.keyed import last_per_key, union_by_name, sum_by_key

# A month closes at 10:00 UTC on the 4th of the following month.
CLOSING_DELAY = timedelta(days=3, hours=10)
# Sentinel month index later than any real date, so its snapshot is the current state.
_CURRENT_SNAPSHOT = 1 << 30


def compute_restatement(
    process_runs: DataFrame,
    step_runs: DataFrame,
    assistant_runs: DataFrame,
    delay: timedelta = CLOSING_DELAY,
) -> DataFrame:
    """Compare minutes and runs at billing close with their current values, per workspace and month.

    A month closes ``delay`` after it ends. All snapshots are computed in one pass over each table.
    """
    minutes = runs.record_minutes().alias("minutes")
    run_columns = ["id", "fetched_at", "workspace_id", "started_at"]
    step_versions = _build_version_ranges(
        step_runs.select("id", "fetched_at", "process_run_id", minutes), delay
    )
    step_totals = sum_by_key(
        step_versions.drop("id"), ["process_run_id", "since", "until"]
    )
    in_snapshot = (col("since") <= col("view")) & (col("view") < col("until"))
    unattended = _explode_snapshots(process_runs.select(run_columns), delay).join(
        step_totals, (col("id") == col("process_run_id")) & in_snapshot, "left"
    )
    assistant = _explode_snapshots(assistant_runs.select(*run_columns, minutes), delay)

    is_current = col("view") == _CURRENT_SNAPSHOT
    row_minutes = zeroifnull("minutes")
    closed = col("closed")
    current = col("current")
    return (
        union_by_name(unattended.withColumn("kind", lit(runs.UNATTENDED)), assistant)
        .groupBy("workspace_id", "month", "kind", "id")
        .agg(
            F.sum(when(~is_current, row_minutes)).alias("closed"),
            F.sum(when(is_current, row_minutes)).alias("current"),
        )
        .groupBy("workspace_id", "month")
        .agg(
            sum_or_zero(closed).alias("closed_minutes"),
            sum_or_zero(current).alias("current_minutes"),
            (sum_or_zero(current) - sum_or_zero(closed)).alias("difference"),
            count_if(closed.isNull()).alias("added_runs"),
            count_if(current.isNull()).alias("removed_runs"),
            count_if(closed != current).alias("changed_runs"),
        )
    )


def _build_version_ranges(versions: DataFrame, delay: timedelta) -> DataFrame:
    """Return the versions visible at any billing close, valid for months ``[since, until)``.

    Versions are first deduplicated by id and close, so each id's window has at most one row per month.
    """
    shifted_fetch_micros = (
        unix_micros("fetched_at") - delay // timedelta(microseconds=1) - 1
    )
    with_since = versions.withColumn(
        "since", month_index(utc_date(timestamp_micros(shifted_fetch_micros)))
    )
    next_since = lead("since", default=_CURRENT_SNAPSHOT + 1).over(
        Window.partitionBy("id").orderBy("since")
    )
    deduplicated = last_per_key(with_since, ["id", "since"], ["fetched_at"])
    return deduplicated.withColumn("until", next_since).drop("fetched_at")


def _explode_snapshots(versions: DataFrame, delay: timedelta) -> DataFrame:
    """Emit each started run once per snapshot (``view``) containing it: month close and current."""
    snapshots = array(month_index(utc_date("started_at")), lit(_CURRENT_SNAPSHOT))
    return (
        runs.filter_started(_build_version_ranges(versions, delay))
        .withColumns({"month": utc_month("started_at"), "view": explode(snapshots)})
        .where((col("since") <= col("view")) & (col("view") < col("until")))
        .drop("since", "until", "started_at")
    )
