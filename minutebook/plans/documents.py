"""Queries on the document store and the mail merge requests that use its templates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutebook.operators import clients, drive, letters
from minutebook.plans.example import EXPORTED_PERIODS, UPLOADED_AT
from minutebook.sinks.store import Store
from minutebook.sources.listings import list_items
from minutebook.sources.tables import Tables


def drive_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    library: str = drive.LIBRARY,
) -> DataFrame:
    """Look up each site's document library, also saving missing or ambiguous matches as rejects."""
    sites = drive.site_libraries(Tables(spark, data_dir).drive_items, library)
    is_unresolved = col("outcome") != drive.FOUND
    return Store(spark, out_dir).save_with_rejects(
        "site_libraries", sites, is_unresolved
    )


def client_folder_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each client's folder and export folder, also saving ambiguous matches as rejects."""
    tables = Tables(spark, data_dir)
    folders = drive.client_folders(tables.client_orgs, tables.drive_items)
    is_ambiguous = col("outcome").startswith("ambiguous")
    return Store(spark, out_dir).save_with_rejects(
        "client_folders", folders, is_ambiguous
    )


def drive_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full path, with the file count and total size of its subtree."""
    return drive.build_full_paths(Tables(spark, data_dir).drive_items)


def upload_file_names(
    spark: SparkSession, data_dir: str, uploaded_at: datetime = UPLOADED_AT
) -> DataFrame:
    """Build the timestamped and percent-encoded archive names for each file."""
    return drive.build_upload_names(Tables(spark, data_dir).drive_items, uploaded_at)


def missing_export_files(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = EXPORTED_PERIODS
) -> DataFrame:
    """Find the monthly exports that are missing from the document store."""
    tables = Tables(spark, data_dir)
    return drive.find_missing_exports(
        clients.billable(tables.client_orgs), tables.drive_items, periods
    )


def file_path_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_exist: bool = False,
) -> DataFrame:
    """Resolve each requested template path to a file.

    Unresolved paths are also saved as rejects; ``no_file`` is rejected only with ``must_exist``.
    """
    tables = Tables(spark, data_dir)
    files = letters.template_files(list_items(tables.api_responses), tables.drive_items)
    valid_outcomes = [drive.FOUND] if must_exist else [drive.FOUND, "no_file"]
    is_unresolved = ~col("outcome").isin(valid_outcomes)
    return Store(spark, out_dir).save_with_rejects(
        "template_files", files, is_unresolved
    )


def target_folder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the target folder of each letter request exists."""
    tables = Tables(spark, data_dir)
    return letters.resolve_target_folders(
        list_items(tables.api_responses), tables.drive_items
    )


def template_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target folder and new file name for each template copy request."""
    return letters.build_copy_plan(list_items(Tables(spark, data_dir).api_responses))


def template_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the rendered letters, also saving requests without a template as rejects."""
    tables = Tables(spark, data_dir)
    merge_results = letters.mail_merge(
        list_items(tables.api_responses), tables.drive_items
    )
    letters_df = merge_results.select(
        *letters.KEY_COLUMNS, "template_id", "filled_text"
    )
    return Store(spark, out_dir).save_with_rejects(
        "letters", letters_df, "filled_text is null"
    )


def template_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfilled placeholders and unused fields for each letter."""
    tables = Tables(spark, data_dir)
    merge_results = letters.mail_merge(
        list_items(tables.api_responses), tables.drive_items
    )
    return letters.audit_mail_merge(merge_results)
