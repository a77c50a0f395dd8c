"""Parse raw API pages into typed tables, deduplicated to the most recently ingested record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from minutebook.functions.dates import iso_instant
from minutebook.functions.paths import tenant_slug
from minutebook.functions.text import has_code_fence, coalesce_text, without_fence
from minutebook.operators.drive import FOUND, resolve_unique_match
from minutebook.operators.keyed import (
    join_skewed_to_aggregate,
    last_per_key,
    split_duplicate_candidates,
    union_by_name,
)
from minutebook.sinks.scratch import ZSTD_OPTIONS, materialize
from minutebook.sources import pages
from minutebook.sources.pages import INGESTION_ORDER
from minutebook.sources.schemas import TABLE_SCHEMAS


def get_entries_with_id(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the entries with a non-null id from valid pages."""
    return pages.explode_page_entries(responses, *endpoints).where(
        col("entry.id").isNotNull()
    )


def _extract_tasks(responses: DataFrame) -> DataFrame:
    return get_entries_with_id(responses, "tasks").select(
        col("scope").alias("list_id"),
        col("entry.id").alias("task_id"),
        "entry.name",
        "entry.status",
        col("entry.status").eqNullSafe("closed").alias("is_closed"),
        *INGESTION_ORDER,
    )


def tasks(responses: DataFrame, include_closed: bool = True) -> DataFrame:
    """Return the latest record per CRM list and task, with its occurrence count."""
    tasks_df = _extract_tasks(responses)
    latest_df = last_per_key(
        tasks_df, ["list_id", "task_id"], INGESTION_ORDER, times_seen=count("*")
    )
    return (latest_df if include_closed else latest_df.where("not is_closed")).drop(
        *INGESTION_ORDER
    )


def get_latest_tasks(responses: DataFrame) -> DataFrame:
    """Return the latest record for each ``task_id`` across all lists."""
    return last_per_key(_extract_tasks(responses), ["task_id"], INGESTION_ORDER).drop(
        *INGESTION_ORDER
    )


def look_up_tasks(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``found``, ``list_id``, ``name`` and ``status`` to ``df``, joining on ``task_id``."""
    lookup_df = get_latest_tasks(responses).select(
        "task_id", lit(True).alias("found"), "list_id", "name", "status"
    )
    return join_skewed_to_aggregate(df, lookup_df, "task_id", "left").fillna(
        {"found": False}
    )


def get_folder_lists(responses: DataFrame) -> DataFrame:
    """Return each CRM folder's task lists, with open and closed task counts."""
    lists_df = pages.get_latest_records(responses, "folder").select(
        col("scope").alias("folder_id"),
        col("record.name").alias("folder_name"),
        posexplode("record.lists").alias("list_position", "list"),
    )
    counts_df = (
        tasks(responses)
        .groupBy("list_id")
        .agg(
            count_if(~col("is_closed")).alias("open"),
            count_if("is_closed").alias("closed"),
        )
    )
    return join_skewed_to_aggregate(
        lists_df, counts_df, col("list.id") == col("list_id"), "left"
    ).select(
        "folder_id",
        "list_position",
        "folder_name",
        col("list.id").alias("list_id"),
        col("list.name").alias("list_name"),
        zeroifnull("open").alias("open_tasks"),
        zeroifnull("closed").alias("closed_tasks"),
    )


def site_lists(responses: DataFrame) -> DataFrame:
    """Return each site's lists from its latest scan only, so deleted lists are excluded."""
    scans_by_site = pages.filter_by_endpoint(responses, "site-lists").groupBy("scope")
    latest_scans_df = scans_by_site.agg(F.max("scan_id").alias("scan_id"))
    entries_df = get_entries_with_id(responses, "site-lists")
    lists_df = join_skewed_to_aggregate(
        entries_df, latest_scans_df, ["scope", "scan_id"], "left_semi"
    ).select(
        col("scope").alias("site_id"),
        col("entry.id").alias("list_id"),
        col("entry.name").alias("list_name"),
        *INGESTION_ORDER,
    )
    return last_per_key(lists_df, ["site_id", "list_id"], INGESTION_ORDER).drop(
        *INGESTION_ORDER
    )


def look_up_lists(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``list_id`` to ``df``, joining on ``site_id`` and ``list_name``.

    The outcome is ``found`` if the site has exactly one list with that exact name, otherwise
    ``missing`` or ``ambiguous``. It is ``unknown`` unless the site's latest listing is complete,
    since a missing page could contain the list or another with the same name.
    """
    lists_df = site_lists(responses).toDF("site_id", "id", "name")
    matches_df = resolve_unique_match(
        lists_df, struct("site_id", "name").alias("key"), "_match"
    ).select("key.site_id", col("key.name").alias("list_name"), "_match")
    completeness_df = pages.get_latest_listings(responses, "site-lists").toDF(
        "site_id", "_whole"
    )
    joined_df = join_skewed_to_aggregate(
        df, matches_df, ["site_id", "list_name"], "left"
    )
    outcome = (
        when(~col("_whole").eqNullSafe(True), "unknown")
        .when(col("_match").isNull(), "missing")
        .when(col("_match.count") > 1, "ambiguous")
        .otherwise(FOUND)
    )
    return (
        join_skewed_to_aggregate(joined_df, completeness_df, "site_id", "left")
        .withColumns(
            {"outcome": outcome, "list_id": when(outcome == FOUND, col("_match.id"))}
        )
        .drop("_match", "_whole")
    )


def list_items(responses: DataFrame, with_fields: bool = True) -> DataFrame:
    """Return the latest record per request list item. ``fields`` preserves the JSON key order."""
    keys = ["list_id", "item_id"]
    items_df = get_entries_with_id(responses, "list-items").select(
        col("scope").alias("list_id"),
        col("entry.id").alias("item_id"),
        "entry.fields",
        *INGESTION_ORDER,
    )
    if not with_fields:
        return items_df.select(*keys).distinct()
    return last_per_key(items_df, keys, INGESTION_ORDER).drop(*INGESTION_ORDER)


def explode_item_fields(items: DataFrame) -> DataFrame:
    """Explode items into one row per field. An item with none gets one row with field name ''."""
    fields = explode_outer("fields").alias("field_name", "field_value")
    return items.select("list_id", "item_id", fields).fillna({"field_name": ""})


def drive_items(responses: DataFrame) -> DataFrame:
    """Return the latest record per document store folder or file, shaped like the input table."""
    parent = col("entry.parentReference")
    items_df = get_entries_with_id(responses, "drive-items").select(
        "entry.id",
        coalesce_text("entry.name").alias("name"),
        when(col("entry.folder").isNull(), "file").otherwise("folder").alias("kind"),
        parent.cast("struct<drive_id: string, id: string>").alias("parent_reference"),
        "entry.size",
        *INGESTION_ORDER,
    )
    return last_per_key(items_df, ["id"], INGESTION_ORDER).drop(*INGESTION_ORDER)


def pulls(responses: DataFrame) -> DataFrame:
    """Return the latest record per repository and pull request, merged or not."""
    pulls_df = pages.explode_page_entries(responses, "pulls").select(
        col("scope").alias("repository"),
        "entry.number",
        "entry.title",
        col("entry.user.login").alias("author_login"),
        iso_instant(col("entry.merged_at")).alias("merged_at"),
        *INGESTION_ORDER,
    )
    valid_df = pulls_df.where(col("number").isNotNull())
    return last_per_key(valid_df, ["repository", "number"], INGESTION_ORDER).drop(
        *INGESTION_ORDER
    )


def polled(responses: DataFrame, table: str, *cols: str) -> DataFrame:
    """Return the latest record per run or step, with the schema of the input table ``table``.

    Pages are parsed once and materialized to scratch storage. If ``cols`` is given, only ``id``
    and those columns are returned.
    """
    entries_df = get_entries_with_id(responses, table.replace("_", "-")).select(
        "entry.*",
        col("scope" if table == "process_runs" else "workspace_id").alias(
            "workspace_id"
        ),
        col("scope").alias("process_run_id"),
        "fetched_at",
        *INGESTION_ORDER,
    )
    output_cols = (
        ["id", *cols] if cols else StructType.fromDDL(TABLE_SCHEMAS[table]).names
    )
    typed_df = entries_df.withColumn("started_at", iso_instant(col("started_at")))
    unique_df, candidates_df = split_duplicate_candidates(
        materialize(typed_df.select(*output_cols, *INGESTION_ORDER), **ZSTD_OPTIONS),
        "id",
    )
    return union_by_name(
        unique_df, last_per_key(candidates_df, ["id"], INGESTION_ORDER)
    )[output_cols]


def extract_workspace_attributes(record_col: str) -> list[Column]:
    """Extract a workspace record's name, tenant slug and organization, defaulting to ''."""
    return [
        coalesce_text(f"{record_col}.name").alias("workspace_name"),
        tenant_slug(f"{record_col}.url").alias("workspace_text_id"),
        coalesce_text(f"{record_col}.organization.name").alias("organization_name"),
    ]


def workspaces(responses: DataFrame) -> DataFrame:
    """Return the latest attributes of each workspace."""
    return pages.get_latest_records(responses, "workspace").select(
        col("scope").alias("workspace_id"),
        *extract_workspace_attributes("record"),
        "fetched_at",
    )


def get_user_names(responses: DataFrame) -> DataFrame:
    """Return ``login`` and ``full_name`` for users whose latest profile has a name."""
    users_df = pages.get_latest_records(responses, "user")
    names_df = users_df.select(
        col("scope").alias("login"), col("record.name").alias("full_name")
    )
    return names_df.where(col("full_name") != "")


def extract_model_replies(responses: DataFrame) -> DataFrame:
    """Extract the text of each valid LLM response, stripping any surrounding code fence."""
    reply = get(pages.parse_body("completion")["choices"], 0)["message"]["content"]
    valid_df = pages.filter_by_endpoint(responses, "completion").where(
        pages.is_valid_response()
    )
    return valid_df.withColumn("reply", reply).select(
        "response_id",
        without_fence(col("reply")).alias("content"),
        has_code_fence(col("reply")).alias("was_fenced"),
    )
