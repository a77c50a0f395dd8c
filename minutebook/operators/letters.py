"""Process letter requests: list items that specify a template to resolve, copy and render.

``items`` is the result of :func:`minutebook.sources.listings.list_items`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    map_entries,
    nullif,
    size,
    substring_index,
    when,
)

from minutebook.functions import paths, templates
from minutebook.operators import drive

KEY_COLUMNS = ["list_id", "item_id"]


def _field(name: str) -> Column:
    return col("fields")[name]


def template_files(items: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Return each template path's components and its file ID, or the level where lookup failed."""
    requests = items.select(*KEY_COLUMNS, _field("TemplatePath").alias("path")).dropna(
        subset="path"
    )
    return (
        drive.resolve_paths(requests, drive_items)
        .withColumn("parts", paths.path_parts("path"))
        .select(*KEY_COLUMNS, "parts.*", "outcome", col("found_id").alias("file_id"))
    )


def resolve_target_folders(items: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Resolve each target folder to its ID, or report the path level that needs to be created."""
    requests = items.select(*KEY_COLUMNS, _field("TargetFolder").alias("path")).dropna(
        subset="path"
    )
    resolved = drive.resolve_paths(requests, drive_items, last_kind="folder")
    return resolved.select(
        *KEY_COLUMNS, "path", "outcome", col("found_id").alias("folder_id")
    )


def build_copy_plan(items: DataFrame) -> DataFrame:
    """Derive the destination and file name of each requested copy, without any drive lookups."""
    template_path = _field("TemplatePath")
    target_folder = _field("TargetFolder")
    same_drive = paths.on_same_drive(target_folder, template_path)
    template_name = substring_index(template_path, "/", -1)
    new_name = coalesce(nullif(_field("NewName"), lit("")), template_name)
    return items.where(template_path.isNotNull() & target_folder.isNotNull()).select(
        *KEY_COLUMNS,
        same_drive.alias("same_drive"),
        when(same_drive, paths.drive_relative_path(target_folder))
        .otherwise(target_folder)
        .alias("target_folder"),
        new_name.alias("new_name"),
        concat_ws("/", target_folder, new_name).alias("final_path"),
    )


def mail_merge(items: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Return each request's ``data``, plus ``template`` and ``filled_text`` if it has a template."""
    contents = drive_items.select("id", "content").toDF("template_id", "template")
    requests = items.select(
        *KEY_COLUMNS,
        _field("TemplateId").alias("template_id"),
        map_entries("fields").alias("data"),
    )
    joined = requests.join(
        contents.where(col("template").isNotNull()), "template_id", "left"
    )
    return joined.withColumn(
        "filled_text", templates.render_template(col("template"), col("data"))
    )


def audit_mail_merge(letters: DataFrame) -> DataFrame:
    """Report the unfilled tokens and unused data fields for each rendered letter."""
    unfilled = templates.unfilled_tokens("filled_text")
    return letters.where(col("template").isNotNull()).select(
        *KEY_COLUMNS,
        (size(unfilled) > 0).alias("has_unfilled"),
        unfilled.alias("unfilled"),
        templates.unused_keys(col("template"), col("data")).alias("unused"),
    )
