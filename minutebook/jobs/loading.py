"""Jobs that load landed data into clean tables and quarantine invalid records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from minutebook.operators import history
from minutebook.operators.keyed import union_by_name
from minutebook.periods import USAGE_PREFIX, BillingPeriod
from minutebook.session import run_concurrently
from minutebook.sinks.months import MonthPartitionedTable, start_month
from minutebook.sinks.store import Store
from minutebook.sources import listings, pages, usage_files
from minutebook.sources.schemas import TABLE_SCHEMAS
from minutebook.sources.tables import Tables

RUN_TABLES = ("process_runs", "step_runs", "assistant_runs")
USAGE_LINES = "usage_lines"
FETCH_REQUESTS = "step_fetch_requests"
TO_REFETCH = "listings_to_refetch"


class IncompleteListingsError(RuntimeError):
    """Raised when a fetch is missing pages, so loading it would undercount minutes."""


def quarantine(responses: DataFrame, endpoint: str, store: Store) -> None:
    """Save an endpoint's invalid responses, with the reason, to ``quarantined_responses``."""
    invalid = pages.get_invalid_responses(pages.filter_by_endpoint(responses, endpoint))
    store.table("quarantined_responses", "endpoint").replace_partition(
        invalid, endpoint
    )


def check_listings(responses: DataFrame, store: Store) -> DataFrame:
    """Save and return each listing's completeness, and record incomplete ones for refetching."""
    completeness = store.save(
        "listing_checks", pages.get_listing_completeness(responses)
    )
    store.save(TO_REFETCH, completeness.where("not complete"))
    return completeness


def load_drive_items(responses: DataFrame, store: Store) -> DataFrame:
    """Return drive folders and files; quarantine invalid pages and record incomplete listings."""
    run_concurrently(
        store.spark,
        lambda: quarantine(responses, "drive-items", store),
        lambda: check_listings(
            pages.filter_by_endpoint(responses, "drive-items"), store
        ),
    )
    return listings.drive_items(responses)


def load_usage_files(
    folder: str,
    store: Store,
    period: BillingPeriod | None = None,
    prefix: str = USAGE_PREFIX,
) -> DataFrame:
    """Load a download folder, or one period of it, into ``usage_lines`` and return the full table.

    Lines with unparseable numbers and skipped files are recorded in separate tables.
    """
    spark = store.spark
    parsed = usage_files.parse_usage_lines(
        usage_files.read_folder(spark, folder, period, prefix)
    )
    store.table(USAGE_LINES, "period").replace_partitions(
        parsed, [period.key] if period else []
    )
    lines = store.read(USAGE_LINES).drop("row_id", "file_name")
    ignored_files = lit(
        usage_files.list_unrecognized_files(spark, folder, prefix)
    ).cast("array<string>")
    run_concurrently(
        spark,
        lambda: store.save("usage_bad_numbers", lines.where("has_bad_number")),
        lambda: store.save(
            "usage_ignored_files", spark.tvf.explode(ignored_files).toDF("file_name")
        ),
    )
    return lines


def merge_poll(
    table_name: str, snapshots: DataFrame, responses: DataFrame, store: Store
) -> DataFrame:
    """Upsert landed pages into the stored history of a run or step table, and return that history.

    The first merge bootstraps the history from ``snapshots``, partitioned by start month. Later
    merges rewrite only the polled rows' old and new partitions, and read only ids from the others.
    """
    endpoint = table_name.replace("_", "-")
    target = MonthPartitionedTable(store, table_name)
    null_id_entries = pages.explode_page_entries(responses, endpoint).where(
        col("entry.id").isNull()
    )

    def merge() -> None:
        updates = listings.polled(responses, table_name)
        existing = snapshots
        months = []
        if target.table.exists():
            months = target.months_touched_by(updates.select("id", start_month()))
            existing = target.table.read(months).drop("month")
        merged = history.upsert_history(existing, updates).select("*", start_month())
        # Write without repartitioning: balancing file sizes would shuffle the whole history.
        target.table.replace_partitions(merged, months)

    run_concurrently(
        store.spark,
        merge,
        lambda: store.save(f"quarantined_{table_name}_entries", null_id_entries),
    )
    return target.read()


def merge_polls(
    tables: Tables, store: Store, table_names: Sequence[str] = RUN_TABLES
) -> list[DataFrame]:
    """Run :func:`merge_poll` for each table and quarantine its invalid responses."""
    responses_by_table = {
        name: tables.api_responses if name == "process_runs" else tables.run_responses
        for name in table_names
    }

    def quarantine_invalid() -> None:
        for name, responses in responses_by_table.items():
            quarantine(responses, name.replace("_", "-"), store)

    def merge(name: str) -> DataFrame:
        return merge_poll(name, getattr(tables, name), responses_by_table[name], store)

    return run_concurrently(
        store.spark, quarantine_invalid, *(partial(merge, name) for name in table_names)
    )[1:]


def load_fetched_runs(
    responses: DataFrame, tables: Tables, store: Store, allow_incomplete: bool = False
) -> list[DataFrame]:
    """Merge a live fetch into the stored histories. By default, raise if pages are missing.

    Incomplete listings are always recorded for refetching.
    """
    incomplete_count = check_listings(responses, store).where("not complete").count()
    if incomplete_count and not allow_incomplete:
        raise IncompleteListingsError(
            f"{incomplete_count} listings; see {store.path(TO_REFETCH)}"
        )
    return merge_polls(
        tables.replacing(api_responses=responses, run_responses=responses), store
    )


def plan_step_fetch(tables: Tables, store: Store) -> DataFrame:
    """Save a fetch request for each run with incomplete step data, and return the fetch plan."""
    process_runs, steps = merge_polls(tables, store, ["process_runs", "step_runs"])
    step_listings = pages.get_latest_listings(tables.run_responses, "step-runs")
    plan = store.save(
        "step_fetch_plan", history.step_fetch_plan(process_runs, steps, step_listings)
    )
    pending = plan.where(col("verdict") != history.DONE)
    store.save(FETCH_REQUESTS, pending.select("workspace_id", "run_id", "verdict"))
    return plan


def with_stored_tables(tables: Tables, store: Store) -> Tables:
    """Return ``tables`` with usage, runs and steps replaced by their stored versions, if any."""
    stored_names = {"usage_exports": USAGE_LINES} | {name: name for name in RUN_TABLES}
    overrides = {
        name: store.read(stored_name).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        for name, stored_name in stored_names.items()
        if store.table(stored_name).exists()
    }
    return tables.replacing(**overrides)


def validate_runs(tables: Tables, store: Store) -> DataFrame:
    """Validate and save the current run and step rows; count all rows by workspace and status.

    Each ``checked_<table>`` is written in one pass, partitioned by ``verdict``: the ``ok`` partition
    holds the valid rows, and the others hold the quarantined rows.
    """
    spark = store.spark
    schema_checks = (
        partial(tables.check_schema, name) for name in ("client_orgs", *RUN_TABLES)
    )
    run_concurrently(spark, *schema_checks)

    workspace_ids = union_by_name(
        *(getattr(tables, name).select("workspace_id") for name in RUN_TABLES)
    )
    parent_run_ids = tables.step_runs.select("process_run_id")
    unknown_workspaces, unknown_runs = run_concurrently(
        spark,
        lambda: history.find_orphan_keys(
            workspace_ids, tables.client_orgs.select("workspace_id")
        ),
        lambda: history.find_orphan_keys(
            parent_run_ids, tables.process_runs.select("id")
        ),
    )

    def validate(source: str) -> DataFrame:
        snapshots = getattr(tables, source)
        validated = history.with_validation_status(
            snapshots, unknown_workspaces, unknown_runs
        )
        stored = store.save(f"checked_{source}", validated, "verdict")
        return history.count_by_validation_status(snapshots, stored).select(
            lit(source).alias("source"), "*"
        )

    return union_by_name(
        *run_concurrently(spark, *(partial(validate, name) for name in RUN_TABLES))
    )


def append_run_log(runs: DataFrame, tables: Tables, store: Store) -> DataFrame:
    """Append runs not yet in the run log, creating it if needed, and return the full log."""
    run_log = store.table("run_log")
    run_log.create_if_absent(StructType.fromDDL(history.RUN_LOG_SCHEMA))
    run_log.append(
        history.build_new_log_rows(
            runs, run_log.read(), tables.dim_processes, tables.client_orgs
        )
    )
    return run_log.read()
