"""Document store lookups. Names that match more than one item are left unresolved."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from minutebook.functions import paths
from minutebook.operators.graphs import find_roots
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.operators.prefixes import with_prefixes
from minutebook.sinks.scratch import materialize

FOUND = "found"
LIBRARY = "Documents"
EXPORT_FOLDER = "Minutes"
EXPORT_KINDS = ("assistant_processes", "unattended_processes", "runtime_report")


def _nodes(drive_items: DataFrame, kind: str | None = None) -> DataFrame:
    parent = col("parent_reference.id").alias("parent")
    nodes = drive_items.select("id", "name", "kind", "size", parent)
    return nodes.where(col("kind") == kind) if kind else nodes


def _get_children(
    drive_items: DataFrame, kind: str, parent_kind: str, parent_name: str
) -> DataFrame:
    parents = _nodes(drive_items, parent_kind).where(col("name") == parent_name)
    parent_ids = parents.select(col("id").alias("parent"))
    return _nodes(drive_items, kind).join(parent_ids, "parent", "left_semi")


def resolve_unique_match(
    candidates: DataFrame, key: Column | str, output_column: str
) -> DataFrame:
    """Return a struct per key with the match ``count``, plus ``id`` and ``name`` if unique."""
    count = F.count("*")
    match_fields = (
        when(count == 1, F.min(column)).alias(column) for column in ("id", "name")
    )
    return candidates.groupBy(key).agg(
        struct(count.alias("count"), *match_fields).alias(output_column)
    )


def site_libraries(drive_items: DataFrame, library: str = LIBRARY) -> DataFrame:
    """Resolve each site's drive named exactly ``library``, or report it as missing or ambiguous."""
    drives = _nodes(drive_items, "drive").where(col("name") == library)
    matches = resolve_unique_match(drives, col("parent").alias("id"), "drive")
    count = zeroifnull("drive.count")
    outcome = when(count == 0, "missing").when(count == 1, FOUND).otherwise("ambiguous")
    sites = _nodes(drive_items, "site").join(matches, "id", "left")
    return sites.select(
        col("id").alias("site_id"),
        col("name").alias("site_name"),
        count.alias("match_count"),
        outcome.alias("outcome"),
        col("drive.id").alias("drive_id"),
    )


def client_folders(client_orgs: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Resolve each client's folder by client number prefix, along with its export subfolder."""
    top_folders = _get_children(drive_items, "folder", "drive", LIBRARY)
    prefix_matches = with_prefixes(top_folders, "name", client_orgs, "client_number")
    export_folders = _nodes(drive_items, "folder").where(
        col("name").startswith(EXPORT_FOLDER)
    )
    outcome = (
        when(col("folder").isNull(), "no_folder")
        .when(col("folder.count") > 1, "ambiguous_folder")
        .when(col("minutes").isNull(), "no_minutes")
        .when(col("minutes.count") > 1, "ambiguous_minutes")
        .otherwise(FOUND)
    )
    return join_skewed_to_aggregate(
        client_orgs.join(
            resolve_unique_match(prefix_matches, "client_number", "folder"),
            "client_number",
            "left",
        ),
        resolve_unique_match(export_folders, "parent", "minutes"),
        col("folder.id") == col("parent"),
        "left",
    ).select(
        "client_number",
        outcome.alias("outcome"),
        col("folder.id").alias("folder_id"),
        col("folder.name").alias("folder_name"),
        col("minutes.id").alias("minutes_folder_id"),
    )


def resolve_paths(
    requests: DataFrame, drive_items: DataFrame, last_kind: str = "file"
) -> DataFrame:
    """Add ``outcome`` and ``found_id`` to rows with a ``path`` like ``site/drive/folders/file``.

    All path prefixes are looked up in a single join instead of traversing each path level by
    level. The first prefix that does not match exactly one item determines the outcome.
    ``last_kind`` is the kind of the final segment, either ``file`` or ``folder``.
    """
    requests = materialize(requests)
    prefixes = _explode_path_prefixes(requests.select("path").distinct(), last_kind)
    path_index = _build_typed_path_index(
        drive_items, prefixes.select("step").distinct()
    )

    count = col("count")
    position = col("position")
    error = when(count.isNull(), concat(lit("no_"), "kind")).when(
        count > 1, "ambiguous"
    )
    first_error = min_by(error, when(error.isNotNull(), position))
    outcomes = (
        join_skewed_to_aggregate(prefixes, path_index, "route", "left")
        .groupBy("path")
        .agg(
            coalesce(first_error, lit(FOUND)).alias("outcome"),
            when(first_error.isNull(), max_by("id", position)).alias("found_id"),
        )
    )
    return join_skewed_to_aggregate(requests, outcomes, "path", "left").fillna(
        {"outcome": "bad_path"}
    )


def _typed_segment(kind: Column, name: Column) -> Column:
    """Build one ``/kind:name`` segment of a typed path like ``/site:Clients/drive:Documents``."""
    return concat(lit("/"), kind, lit(":"), name)


def _explode_path_prefixes(distinct_paths: DataFrame, last_kind: str) -> DataFrame:
    """Return ``kind``, typed segment (``step``) and prefix (``route``) per path and position."""
    parts = col("parts")
    position = col("position")

    def get_kind(index: Column) -> Column:
        item_kind = when(index == size(parts) - 1, last_kind).otherwise("folder")
        return when(index == 0, "site").when(index == 1, "drive").otherwise(item_kind)

    return (
        distinct_paths.withColumn("parts", paths.split_path("path"))
        .where(size(parts) >= 3)
        .withColumn(
            "steps",
            transform(parts, lambda name, index: _typed_segment(get_kind(index), name)),
        )
        .select("*", posexplode("steps").alias("position", "step"))
        .withColumn("kind", get_kind(position))
        .withColumn("route", array_join(F.slice("steps", 1, position + 1), ""))
    )


def _build_typed_path_index(drive_items: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the item ``count`` and an ``id`` for each ``route`` made up only of ``segments``."""
    nodes = _nodes(drive_items).select(
        "id",
        when(col("kind") != "site", col("parent")).alias("parent"),
        _typed_segment(col("kind"), col("name")).alias("step"),
    )
    matched_nodes = materialize(
        join_skewed_to_aggregate(nodes, segments, "step", "left_semi")
    )
    return (
        find_roots(matched_nodes, trails=["step"])
        .groupBy(col("step").alias("route"))
        .agg(F.count("*").alias("count"), F.min("id").alias("id"))
    )


def find_missing_exports(
    clients: DataFrame, drive_items: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return the expected exports for ``periods`` with no exact name match in any export folder."""
    existing_files = _get_children(drive_items, "file", "folder", EXPORT_FOLDER)
    file_name = concat(
        paths.export_name("client_number", "kind", "period"), lit(".xlsx")
    )
    expected = (
        clients.select("client_number", explode(lit(list(periods))).alias("period"))
        .withColumn("kind", explode(lit(list(EXPORT_KINDS))))
        .withColumn("file_name", file_name)
    )
    existing_names = existing_files.select("name").distinct()
    return expected.join(existing_names, col("file_name") == col("name"), "left_anti")


def build_upload_names(drive_items: DataFrame, timestamp: datetime) -> DataFrame:
    """Build the dated, timestamped and URL-encoded archive names for each file."""
    dated_name = paths.dated_name(col("name"), timestamp)
    return _nodes(drive_items, "file").select(
        "id",
        dated_name.alias("dated_name"),
        paths.dated_name(col("name"), timestamp, with_time=True).alias("timed_name"),
        paths.percent_encoded(dated_name).alias("encoded_name"),
    )


def build_full_paths(drive_items: DataFrame) -> DataFrame:
    """Compute each item's depth and path, and the file count and total size of its subtree.

    Files are pre-aggregated by parent, so the traversal covers only non-leaf nodes and a folder
    holding most of the files contributes a single row.
    """
    is_file = col("kind") == "file"
    nodes = _nodes(drive_items).withColumns(
        {
            "files": is_file.cast("bigint"),
            "bytes": zeroifnull(when(is_file, col("size"))),
        }
    )
    sums = [F.sum("files").alias("files"), F.sum("bytes").alias("bytes")]
    child_totals = nodes.groupBy(col("parent").alias("id")).agg(*sums)
    internal_nodes = materialize(
        nodes.select("id", "parent", "name").join(child_totals, "id")
    )
    initial_paths = internal_nodes.withColumns(
        {"names": array("name"), "ids": array("id")}
    )
    rooted_paths = find_roots(initial_paths, ["names", "ids"]).where(
        col("beyond").isNull()
    )
    subtree_totals = (
        rooted_paths.join(internal_nodes, "id")
        .select(explode("ids").alias("id"), "files", "bytes")
        .groupBy("id")
        .agg(struct(*sums).alias("below"))
    )
    parents = rooted_paths.select(
        col("id").alias("parent"),
        (col("depth") + 1).alias("depth"),
        array_join("names", "/").alias("parent_path"),
    )
    reachable = col("parent").isNull() | col("depth").isNotNull()
    output_columns = {
        "depth": zeroifnull("depth"),
        "path": concat_ws("/", "parent_path", "name"),
        "file_count": col("files") + zeroifnull("below.files"),
        "total_size": col("bytes") + zeroifnull("below.bytes"),
    }
    return (
        nodes.join(subtree_totals, "id", "left")
        .join(parents, "parent", "left")
        .select(
            "id",
            reachable.alias("reachable"),
            *(
                when(reachable, expr).alias(name)
                for name, expr in output_columns.items()
            ),
        )
    )
