"""Deduplicate runs and steps to their latest versions and meter run minutes.

An unattended run's minutes are the sum of its steps, each rounded up. An assistant run is rounded
up as a whole. Neither is the provider's own count, which comes from the usage files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when, zeroifnull

from minutebook.functions.dates import utc_month
from minutebook.functions.numbers import sum_or_zero, whole_minutes
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.periods import DateRange
from minutebook.sinks.scratch import materialize

UNATTENDED = "unattended"
ASSISTANT = "assistant"
METERED_STEP_COLUMNS = ["id", "fetched_at", "process_run_id", "duration"]


def get_latest_records(
    versions: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the latest fetched version of each ``id``, optionally only if it starts in a range.

    Rows with the same id and fetch time are identical, so each column can be aggregated
    independently, which lets Spark prune unused columns.
    """
    if date_range:
        return filter_started(
            get_latest_records(_prune_to_date_range(date_range, versions))
        )
    latest_values = (
        max_by(name, "fetched_at").alias(name)
        for name in versions.columns
        if name != "id"
    )
    return versions.groupBy("id").agg(*latest_values)


def _prune_to_date_range(date_range: DateRange, versions: DataFrame) -> DataFrame:
    """Keep versions starting in the range, and only id and fetch time of any that may supersede them.

    Versions fetched before the first in-range version cannot supersede one, so the scan skips the
    older history.
    """
    in_range = date_range.holds(col("started_at"))
    min_fetched_at = versions.where(in_range).agg(F.min("fetched_at")).scalar()
    payload_columns = [
        name for name in versions.columns if name not in ("id", "fetched_at")
    ]
    masked_columns = {name: when(in_range, col(name)) for name in payload_columns}
    return versions.where(col("fetched_at") >= min_fetched_at).withColumns(
        masked_columns
    )


def filter_started(runs: DataFrame) -> DataFrame:
    return runs.where(col("started_at").isNotNull())


def flatten_process(runs: DataFrame, struct_name: str = "process") -> DataFrame:
    """Flatten the ``process`` or ``assistant`` struct into ``process_id`` and ``process_name``."""
    flat_columns = {
        "process_id": col(f"{struct_name}.id"),
        "process_name": col(f"{struct_name}.name"),
    }
    return runs.withColumns(flat_columns).drop(struct_name)


def record_minutes() -> Column:
    """Return the rounded-up minutes of a step or assistant run, or 0 if its duration is null."""
    return zeroifnull(whole_minutes(col("duration")))


def aggregate_steps(step_runs: DataFrame) -> DataFrame:
    """Count all steps and steps with a duration, and sum their minutes, per ``run_id``."""
    return (
        get_latest_records(step_runs.select(METERED_STEP_COLUMNS))
        .groupBy(col("process_run_id").alias("run_id"))
        .agg(
            count("*").alias("step_count"),
            count("duration").alias("timed_steps"),
            F.sum(record_minutes()).alias("minutes"),
        )
    )


def get_steps_for_runs(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Return all versions of each step that references one of the given runs in any version.

    A newer version may move a step to another run, and a step counts regardless of its start time,
    so steps are selected by id, never by date. The selection reads only key columns.
    """
    return join_skewed_to_aggregate(
        step_runs, _get_step_ids(process_runs, step_runs), "id", "left_semi"
    )


def _get_step_ids(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    run_ids = process_runs.select(col("id").alias("process_run_id"))
    return (
        step_runs.join(run_ids, "process_run_id", "left_semi").select("id").distinct()
    )


def extract_runs(
    versions: DataFrame, workspaces: DataFrame, *date_ranges: DateRange
) -> DataFrame:
    """Materialize the versions needed to resolve the given workspaces' runs in the date ranges.

    A newer version may change a run's workspace or date, so versions are selected by id. The ids
    are materialized first so Spark knows their size and can avoid a shuffle when they are few.
    """
    in_range_versions = versions.where(
        reduce(or_, (date_range.holds(col("started_at")) for date_range in date_ranges))
    )
    run_keys = materialize(
        in_range_versions.join(workspaces, "workspace_id", "left_semi")[
            "id", "fetched_at"
        ]
    )
    recent_versions = versions.where(
        col("fetched_at") >= run_keys.agg(F.min("fetched_at")).scalar()
    )
    return materialize(recent_versions.join(run_keys, "id", "left_semi"))


def extract_steps(process_runs: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Materialize the metering columns of the extracted runs' steps; see :func:`get_steps_for_runs`."""
    step_ids = materialize(_get_step_ids(process_runs, step_runs))
    return materialize(
        step_runs.select(METERED_STEP_COLUMNS).join(step_ids, "id", "left_semi")
    )


def meter_process_runs(
    process_runs: DataFrame, step_runs: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Join unattended runs to their step totals. Steps are pre-aggregated, so the join is one-to-one."""
    flattened = flatten_process(
        process_runs.withColumn("has_process", col("process").isNotNull())
    )
    runs = get_latest_records(flattened, date_range).withColumnRenamed("id", "run_id")
    if date_range:
        step_runs = get_steps_for_runs(
            process_runs.where(date_range.holds(col("started_at"))), step_runs
        )
    joined = runs.join(aggregate_steps(step_runs), "run_id", "left")
    return joined.fillna(0, ["step_count", "timed_steps", "minutes"])


def meter_assistant_runs(
    assistant_runs: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return assistant runs with their minutes, regardless of state."""
    runs = get_latest_records(flatten_process(assistant_runs, "assistant"), date_range)
    return runs.withColumnRenamed("id", "run_id").withColumn(
        "minutes", record_minutes()
    )


def meter_all_runs(
    process_runs: DataFrame, step_runs: DataFrame, assistant_runs: DataFrame
) -> DataFrame:
    """Return all unattended and assistant runs, one row per run, with ``kind`` and ``minutes``."""
    common_columns = [
        "run_id",
        "workspace_id",
        "process_id",
        "state",
        "started_at",
        "minutes",
    ]
    unattended = meter_process_runs(process_runs, step_runs)
    assistant = meter_assistant_runs(assistant_runs)
    return unattended.select(lit(UNATTENDED).alias("kind"), *common_columns).union(
        assistant.select(lit(ASSISTANT).alias("kind"), *common_columns)
    )


def with_month(runs: DataFrame) -> DataFrame:
    """Filter to started runs and add the UTC ``month`` of their start time."""
    return filter_started(runs).withColumn("month", utc_month("started_at"))


def sum_minutes_where(condition: Column) -> Column:
    """Sum the minutes of rows matching ``condition``, or return 0 if none match."""
    return sum_or_zero(when(condition, col("minutes")))
