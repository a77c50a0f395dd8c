"""Run history maintenance: upserting polled records, validating rows and numbering the run log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
)

from minutebook.functions.dates import utc_date
from minutebook.operators import runs
from minutebook.operators.keyed import (
    last_per_key,
    with_row_number,
    split_duplicate_candidates,
    union_by_name,
    sum_by_key,
)
from minutebook.sinks.scratch import materialize

VALID = "ok"
DONE = "done"
FINISHED_STATES = ("completed", "failed")
RUN_COLUMNS = [
    "id",
    "workspace_id",
    "process_id",
    "process_name",
    "state",
    "started_at",
]
RUN_LOG_SCHEMA = """
    id string, date_created string, organization_id string, client_number string,
    client_name string, workspace_uuid string, workspace_name string, process_uuid string,
    process_name string, run_number bigint, run_uuid string, minutes bigint"""


def upsert_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert polled rows into the history, returning the latest row per id and its ``origin``.

    Updates replace whole rows. Origins from an earlier upsert are preserved, so it is idempotent.
    Deduplication and the merge share one shuffle, which rows with a unique id skip.
    """
    if "origin" not in history.columns:
        history = history.withColumn("origin", lit("kept"))
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        history, "id", updates
    )
    versions = union_by_name(
        duplicate_candidates.withColumn("polled", lit(False)),
        updates.withColumns({"polled": lit(True), "origin": lit("inserted")}),
    )
    is_new = bool_and(col("origin") == "inserted")
    merged = last_per_key(versions, ["id"], ["polled", "fetched_at"], is_new=is_new)
    origin = when(col("polled") & ~col("is_new"), "replaced").otherwise(col("origin"))
    upserted = merged.withColumn("origin", origin)
    return union_by_name(unique_rows, upserted).select(*updates.columns, "origin")


def step_fetch_plan(
    process_runs: DataFrame, steps: DataFrame, listings: DataFrame
) -> DataFrame:
    """Label each run with ``done`` or the first reason the next poll must fetch its steps.

    Runs and steps must be unique by id. ``listings`` has a ``complete`` flag per ``scope``.
    """
    is_open = ~coalesce(col("state").isin(*FINISHED_STATES), lit(False))
    step_counts = steps.groupBy(col("process_run_id").alias("id")).agg(
        count("*").alias("step_count"), count_if(is_open).alias("open_steps")
    )
    status = (
        when(is_open, "run_open")
        .when(~col("complete"), "listing_incomplete")
        .when(col("open_steps") > 0, "steps_open")
        .when(col("complete").isNull() & (col("step_count") == 0), "never_fetched")
        .otherwise(DONE)
    )
    return (
        process_runs.join(step_counts, "id", "left")
        .join(listings.withColumnRenamed("scope", "id"), "id", "left")
        .fillna(0, ["step_count", "open_steps"])
        .withColumn("verdict", status)
        .select(
            col("id").alias("run_id"),
            "workspace_id",
            "step_count",
            "open_steps",
            "verdict",
        )
    )


def find_orphan_keys(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct ``foreign_keys`` missing from ``parent_keys`` (both single-column).

    The result is usually small. Materializing it gives Spark its size, so rows with orphan keys
    can be flagged with a broadcast join. If it is large, Spark falls back to a shuffle join.
    """
    (key,) = foreign_keys.columns
    return materialize(
        foreign_keys.distinct().join(parent_keys.toDF(key).distinct(), key, "left_anti")
    )


def with_validation_status(
    raw_records: DataFrame, unknown_workspaces: DataFrame, unknown_runs: DataFrame
) -> DataFrame:
    """Return the latest run or step records, with ``ok`` or the first failed check as ``verdict``.

    ``unknown_workspaces`` and ``unknown_runs`` come from :func:`find_orphan_keys`. Parent runs and
    durations are validated only if the table has those columns.
    """
    latest = runs.get_latest_records(raw_records).join(
        unknown_workspaces.withColumn("no_client", lit(True)), "workspace_id", "left"
    )
    status = when(col("no_client"), "unknown_workspace")
    if "process_run_id" in raw_records.columns:
        latest = latest.join(
            unknown_runs.withColumn("no_run", lit(True)), "process_run_id", "left"
        )
        status = status.when(col("no_run"), "orphan_step")
    status = status.when(col("started_at").isNull(), "no_start")
    if "duration" in raw_records.columns:
        status = status.when(col("duration").isNull(), "no_duration")
        status = status.when(col("duration") < 0, "negative_duration")
    return latest.select(*raw_records.columns, status.otherwise(VALID).alias("verdict"))


def count_by_validation_status(
    raw_records: DataFrame, validated: DataFrame
) -> DataFrame:
    """Count rows per workspace and ``verdict``. Older record versions count as ``superseded``."""
    superseded = lit("superseded").alias("verdict")
    count_deltas = union_by_name(
        validated.select("workspace_id", "verdict", lit(1).alias("row_count")),
        raw_records.select("workspace_id", superseded, lit(1).alias("row_count")),
        validated.select("workspace_id", superseded, lit(-1).alias("row_count")),
    )
    return sum_by_key(count_deltas, ["workspace_id", "verdict"]).where(
        col("row_count") > 0
    )


def select_loggable_runs(unattended_runs: DataFrame) -> DataFrame:
    """Select the metered runs that have a start time, using the run log's column names."""
    return runs.filter_started(unattended_runs).select(
        col("run_id").alias("run_uuid"),
        col("workspace_id").alias("workspace_uuid"),
        col("process_id").alias("process_uuid"),
        "process_name",
        "started_at",
        "minutes",
    )


def build_new_log_rows(
    loggable_runs: DataFrame,
    run_log: DataFrame,
    dim_processes: DataFrame,
    client_orgs: DataFrame,
) -> DataFrame:
    """Build rows for runs not yet in the log, continuing each process's ``run_number`` sequence."""
    process_owners = dim_processes.select(
        col("process_id").alias("process_uuid"),
        "client_number",
        "client_name",
        "workspace_name",
    ).join(
        client_orgs.select("client_number", "organization_id"), "client_number", "left"
    )
    new_runs = with_row_number(
        loggable_runs.join(run_log, "run_uuid", "left_anti"),
        group=["workspace_uuid", "process_uuid"],
        order=["started_at", "run_uuid"],
        name="run_number",
        after=run_log,
        per_group=lambda processes: processes.join(
            process_owners, "process_uuid", "left"
        ),
    )
    return (
        new_runs.withColumn("id", concat(lit("run-"), "run_uuid"))
        .withColumn("date_created", utc_date("started_at").cast("string"))
        .select(run_log.columns)
    )
