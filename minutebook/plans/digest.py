"""Queries on pull requests in the company's code library."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutebook.jobs.digest import (
    archive_app_tables,
    archive_months,
    publish_app_page,
    publish_page,
    write_digest,
)
from minutebook.models.app_classifier import classify_pull_requests
from minutebook.operators import digest
from minutebook.plans.example import BILLED_MONTH, DIGEST
from minutebook.settings import DigestSettings
from minutebook.sinks.store import Store
from minutebook.sources import listings
from minutebook.sources.tables import Tables


def monthly_change_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DigestSettings = DIGEST,
) -> DataFrame:
    """Run the digest job and return one line per pull request merged last month."""
    return write_digest(Tables(spark, data_dir), Store(spark, out_dir), settings)


def app_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull request authors and approvers for each app and month."""
    tables = Tables(spark, data_dir)
    user_names = listings.get_user_names(tables.api_responses)
    return digest.get_app_contributors(digest.merged(tables.pull_requests), user_names)


def review_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests authored, approved and merged without approval, per user and month."""
    return digest.compute_review_workload(
        digest.merged(Tables(spark, data_dir).pull_requests)
    )


def changed_files_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed files per library module and month, as listed in pull request descriptions."""
    return digest.count_changed_files_by_module(
        digest.merged(Tables(spark, data_dir).pull_requests)
    )


def digest_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: date = BILLED_MONTH,
) -> DataFrame:
    """Archive the months before ``cutover``, then the rest, and return the page's sections.

    The ``cutover`` month is written twice to simulate a rerun, but appears only once in the output.
    """
    merged_prs = digest.merged(Tables(spark, data_dir).pull_requests)
    store = Store(spark, out_dir)
    month = col("month")
    cutover_month = f"{cutover:%Y-%m}"
    for month_filter in (
        month < cutover_month,
        month >= cutover_month,
        month == cutover_month,
    ):
        archive_months(merged_prs.where(month_filter), store)
    return publish_page(store)


def digest_app_page(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly tables of apps, contributors and changes, and return the page fragments."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    user_names = listings.get_user_names(tables.api_responses)
    archive_app_tables(digest.merged(tables.pull_requests), user_names, store)
    return publish_app_page(store)


def pull_request_app_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = BILLED_MONTH,
) -> DataFrame:
    """Predict each pull request's app with a model trained on earlier, manually labeled ones."""
    pull_requests = Tables(spark, data_dir).pull_requests
    return classify_pull_requests(pull_requests, train_before, Store(spark, out_dir))
