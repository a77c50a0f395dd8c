"""Maintain the process dimension from workspace catalogues."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from minutebook.functions.text import coalesce_text
from minutebook.operators.keyed import join_skewed_to_aggregate, last_per_key
from minutebook.sources import listings, pages
from minutebook.sources.pages import INGESTION_ORDER

SYNCED = "synced"
LISTS = ("processes", "assistants")
ENDPOINTS = ("workspace", *LISTS)
ATTRIBUTES = [
    "process_name",
    "workspace_id",
    "workspace_text_id",
    "workspace_name",
    "client_number",
    "client_name",
]
DIMENSION_COLUMNS = ["process_id", *ATTRIBUTES, "last_synced_at"]

_SCANS_PER_SLICE = 4_096


def get_latest_scans(responses: DataFrame) -> DataFrame:
    """Return one parsed row per page of each workspace's latest scan, never using older scans.

    The shuffle retains only the latest response per page, and only those bodies are parsed.
    """
    scans = pages.filter_by_endpoint(responses, *ENDPOINTS)
    latest_ids = scans.groupBy("scope").agg(F.max("scan_id").alias("scan_id"))
    latest_pages = last_per_key(
        scans, ["scope", "endpoint", "page_no"], ["scan_id", "response_id"]
    )
    current = join_skewed_to_aggregate(
        latest_pages, latest_ids, ["scope", "scan_id"], "left_semi"
    )
    is_workspace = col("endpoint") == "workspace"
    raw_entries = pages.parse_body("processes")["data"]
    entries = F.filter(raw_entries, lambda entry: entry["id"].isNotNull())
    return pages.with_page_flags(current).select(
        col("scope").alias("workspace_id"),
        "endpoint",
        "page_no",
        "good",
        "final",
        when(is_workspace, pages.parse_body("workspace")).alias("workspace"),
        when(~is_workspace, entries).alias("entries"),
    )


def summarize_scans(scans: DataFrame) -> DataFrame:
    """Return each workspace's entry counts, attributes and ``whole`` (all listings complete)."""
    by_listing = scans.groupBy("workspace_id", "endpoint").agg(
        pages.is_complete_listing().alias("whole"),
        F.sum(array_size("entries")).alias("entries"),
        any_value("workspace", True).alias("workspace"),
    )
    summaries = by_listing.groupBy("workspace_id").agg(
        (count_if("whole") == len(ENDPOINTS)).alias("whole"),
        *(
            F.sum(when(col("endpoint") == name, col("entries"))).alias(name)
            for name in LISTS
        ),
        any_value("workspace", True).alias("workspace"),
    )
    return summaries.select(
        "*", *listings.extract_workspace_attributes("workspace")
    ).drop("workspace")


def sync_outcomes(client_orgs: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the sync outcome and synced entry counts for every client."""
    outcome = (
        when(~col("has_api_key"), "no_api_key")
        .when(col("whole").isNull(), "no_scan")
        .when(~col("whole"), "failed")
        .otherwise(SYNCED)
    )
    return join_skewed_to_aggregate(
        client_orgs, summarize_scans(scans), "workspace_id", "left"
    ).select(
        "client_number",
        outcome.alias("outcome"),
        *(zeroifnull(when(outcome == SYNCED, col(name))).alias(name) for name in LISTS),
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row counting synced and unsynced clients. Success requires all to be synced."""
    error_count = count_if(col("outcome") != SYNCED)
    return outcomes.agg(
        count_if(col("outcome") == SYNCED).alias("success_count"),
        error_count.alias("error_count"),
        (error_count == 0).alias("succeeded"),
    )


def get_workspace_owners(client_orgs: DataFrame) -> DataFrame:
    """Return each workspace's last writer: the greatest client number that has an API key."""
    eligible = client_orgs.where(col("has_api_key") & col("workspace_id").isNotNull())
    return eligible.groupBy("workspace_id").agg(
        F.max("client_number").alias("client_number")
    )


def build_dimension_rows(
    client_orgs: DataFrame, scans: DataFrame, synced_at: datetime
) -> DataFrame:
    """Build the dimension rows for a sync. Workspaces with incomplete scans are skipped entirely.

    Rows are deduplicated by ``process_id``, keeping the last when ordered by client, then endpoint
    (processes before assistants), then position in the listing.
    """
    workspaces = (
        summarize_scans(scans)
        .where("whole")
        .join(get_workspace_owners(client_orgs), "workspace_id")
        .withColumnRenamed("organization_name", "client_name")
    )
    order_columns = ["is_assistant", "page_no", "position"]
    candidates = (
        join_skewed_to_aggregate(scans, workspaces, "workspace_id")
        .select("*", posexplode("entries").alias("position", "entry"))
        .withColumns(
            {
                "process_id": col("entry.id"),
                "process_name": col("entry.name"),
                "is_assistant": col("endpoint") == "assistants",
            }
        )
        .select("process_id", *ATTRIBUTES, *order_columns)
    )
    deduplicated = last_per_key(
        candidates, ["process_id"], ["client_number", *order_columns]
    )
    return deduplicated.withColumn("last_synced_at", lit(synced_at)).select(
        DIMENSION_COLUMNS
    )


def diff_dimension(dim_processes: DataFrame, source: DataFrame) -> DataFrame:
    """Preview an upsert of ``source``, returning each row's change type and changed columns."""
    old = dim_processes.select("process_id", struct(*ATTRIBUTES).alias("old"))
    new = source.select("process_id", struct(*ATTRIBUTES).alias("new"))
    in_old = col("old").isNotNull()
    in_new = col("new").isNotNull()
    changed_columns = concat_ws(
        ",",
        *(
            when(
                in_old & in_new & ~col(f"old.{name}").eqNullSafe(col(f"new.{name}")),
                name,
            )
            for name in ATTRIBUTES
        ),
    )
    change_type = (
        when(~in_old, "insert")
        .when(~in_new, "stale")
        .when(changed_columns == "", "same")
        .otherwise("update")
    )
    return old.join(new, "process_id", "full").select(
        "process_id",
        coalesce("new", "old")["client_number"].alias("client_number"),
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
    )


def get_owned_workspaces(client_orgs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return workspace and client dimension columns for workspaces whose client has an API key."""
    owners = get_workspace_owners(client_orgs).join(directory, "workspace_id", "left")
    return owners.select(
        "workspace_id",
        coalesce_text("workspace_text_id").alias("workspace_text_id"),
        coalesce_text("workspace_name").alias("workspace_name"),
        "client_number",
        coalesce_text("organization_name").alias("client_name"),
    )


def _extract_process_entries(responses: DataFrame) -> DataFrame:
    return listings.get_entries_with_id(responses, *LISTS).withColumns(
        {"process_id": col("entry.id"), "process_name": col("entry.name")}
    )


def build_page_upserts(responses: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Build a dimension row for each entry of each valid page, with its ingestion order columns."""
    entries = _extract_process_entries(responses).withColumnsRenamed(
        {"scope": "workspace_id", "fetched_at": "last_synced_at"}
    )
    return entries.join(workspaces, "workspace_id").select(
        *DIMENSION_COLUMNS, *INGESTION_ORDER
    )


def build_name_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of process names, merging consecutive scans with the same name.

    Observations are pre-aggregated within fixed-size slices of scans, so a process present in every
    scan contributes only one row per slice and name change to the final window.
    """
    observations = last_per_key(
        _extract_process_entries(responses).select(
            "process_id", "scan_id", "process_name", "fetched_at", *INGESTION_ORDER
        ),
        ["process_id", "scan_id"],
        INGESTION_ORDER,
    ).withColumns(
        {"sightings": lit(1), "slice": floor(col("scan_id") / _SCANS_PER_SLICE)}
    )
    versions = _merge_consecutive_names(
        _merge_consecutive_names(observations, ["process_id", "slice"]), ["process_id"]
    )
    window = Window.partitionBy("process_id").orderBy("stretch")
    return versions.select(
        "process_id",
        row_number().over(window).alias("version_no"),
        "process_name",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        "sightings",
    )


def _merge_consecutive_names(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Merge consecutive rows with the same name, keeping the first scan id and timestamp."""
    window = Window.partitionBy(*partition_columns).orderBy("scan_id")
    name_changed = ~col("process_name").eqNullSafe(lag("process_name").over(window))
    return (
        df.withColumn("stretch", count_if(name_changed).over(window))
        .groupBy(*partition_columns, "stretch", "process_name")
        .agg(
            F.min("scan_id").alias("scan_id"),
            min_by("fetched_at", "scan_id").alias("fetched_at"),
            F.sum("sightings").alias("sightings"),
        )
    )
