"""Queries that load raw API pages and rows into clean tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from minutebook.jobs import loading
from minutebook.operators import history, runs
from minutebook.operators.keyed import union_by_name
from minutebook.periods import start_of_day_utc
from minutebook.plans.example import BILLED_MONTH, RUN_DATE
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sources import listings
from minutebook.sources.tables import Tables


def scan_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether all pages of each paginated listing were ingested."""
    return loading.check_listings(
        Tables(spark, data_dir).api_responses, Store(spark, out_dir)
    )


def workspace_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name, tenant slug and organization of each workspace."""
    return listings.workspaces(Tables(spark, data_dir).api_responses)


def task_pages_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_closed: bool = True,
) -> DataFrame:
    """Return the current CRM tasks."""
    responses = Tables(spark, data_dir).api_responses
    loading.quarantine(responses, "tasks", Store(spark, out_dir))
    return listings.tasks(responses, include_closed)


def task_lookup(
    spark: SparkSession, data_dir: str, cutoff: date = RUN_DATE
) -> DataFrame:
    """Look up the latest state of each CRM task that was open at ``cutoff``, across all lists."""
    responses = Tables(spark, data_dir).api_responses
    is_before_cutoff = col("fetched_at") < start_of_day_utc(cutoff)
    open_at_cutoff = listings.get_latest_tasks(responses.where(is_before_cutoff)).where(
        "not is_closed"
    )
    requested_tasks = open_at_cutoff.select(
        "task_id", col("status").alias("earlier_status")
    )
    return listings.look_up_tasks(requested_tasks, responses.where(~is_before_cutoff))


def crm_folder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM folders and task lists, with counts of open and closed tasks."""
    return listings.get_folder_lists(Tables(spark, data_dir).api_responses)


def list_item_pages_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_fields: bool = True,
) -> DataFrame:
    """Return current list items as one row per field, or only IDs if ``with_fields`` is false."""
    responses = Tables(spark, data_dir).api_responses
    loading.quarantine(responses, "list-items", Store(spark, out_dir))
    items = listings.list_items(responses, with_fields)
    return listings.explode_item_fields(items) if with_fields else items


def pull_pages_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the pull requests parsed from the raw API pages."""
    responses = Tables(spark, data_dir).api_responses
    store = Store(spark, out_dir)
    loading.quarantine(responses, "pulls", store)
    return store.save("pulls", listings.pulls(responses))


def model_reply_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each raw LLM response and strip its code fence."""
    return listings.extract_model_replies(Tables(spark, data_dir).api_responses)


def run_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest poll into the run history, then save and return the result."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    (merged_runs,) = loading.merge_polls(tables, store, ["process_runs"])
    return runs.flatten_process(merged_runs).select(*history.RUN_COLUMNS, "origin")


def step_pages_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest poll into step and assistant runs, save both and return their union."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    steps, assistant_runs = loading.merge_polls(
        tables, store, ["step_runs", "assistant_runs"]
    )
    step_columns = {
        "kind": lit("step"),
        "id": col("id").cast("string"),
        "name": col("step_name"),
    }
    assistant_columns = {"kind": lit("assistant"), "name": col("assistant.name")}
    return union_by_name(
        steps.withColumns(step_columns), assistant_runs.withColumns(assistant_columns)
    ).select(
        "kind",
        "id",
        "workspace_id",
        "process_run_id",
        col("assistant.id").alias("assistant_id"),
        "name",
        "state",
        "started_at",
        "duration",
        "error",
        "origin",
    )


def step_fetch_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine whether the next poll must fetch each run's steps, and why."""
    return loading.plan_step_fetch(Tables(spark, data_dir), Store(spark, out_dir))


def run_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all run and step rows, quarantine invalid ones and return the row counts."""
    return loading.validate_runs(Tables(spark, data_dir), Store(spark, out_dir))


def run_log_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: date = BILLED_MONTH,
) -> DataFrame:
    """Append to the run log in two batches, before and on or after ``cutover``, and return it.

    The second append is repeated to simulate a scheduler retry. It is idempotent, so the retry
    adds no rows.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    metered_runs = runs.meter_process_runs(tables.process_runs, tables.step_runs)
    loggable_runs = materialize(history.select_loggable_runs(metered_runs))
    is_recent = col("started_at") >= start_of_day_utc(cutover)
    loading.append_run_log(loggable_runs.where(~is_recent), tables, store)
    loading.append_run_log(loggable_runs.where(is_recent), tables, store)
    return loading.append_run_log(loggable_runs.where(is_recent), tables, store)
