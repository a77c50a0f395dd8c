"""Jobs that build the monthly digest of code changes and its cumulative archive page."""

import html

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    format_string,
    left,
    length,
    lit,
    size,
)

from minutebook.functions import markup
from minutebook.functions.text import coalesce_text
from minutebook.operators import digest
from minutebook.services import summaries
from minutebook.services.http import Service
from minutebook.settings import DigestSettings
from minutebook.sinks.files import save_files, build_text_parts
from minutebook.sinks.store import Store
from minutebook.sources import listings
from minutebook.sources.tables import Tables

LINES = "digest_lines"
SUMMARIES = "digest_summaries"
SUMMARY_TEXT = "digest_summary_text"
MAILS = "digest_mails"
SECTIONS = "digest_sections"
PAGE = "digest_page"
APP_SECTIONS = "digest_app_sections"
APP_PAGE = "digest_app_page"


def write_digest(
    tables: Tables, store: Store, settings: DigestSettings, model: Service | None = None
) -> DataFrame:
    """Overwrite last month's digest lines and email record, and return the lines.

    No email is produced if there are no merges or no recipients. If a language ``model`` is given,
    also save the full per-app summary, render it as HTML and reference it in the email.
    """
    period = f"{settings.month.first:%Y-%m}"
    merged_prs = digest.merged(tables.pull_requests, settings.branch, settings.month)
    user_names = listings.get_user_names(tables.api_responses)
    lines = store.save_period(
        LINES, digest.digest_lines(merged_prs, user_names), period
    )

    body = format_string(
        "<p>%d changes were merged. See %s.</p>", count("*"), lit(store.path(LINES))
    )
    if model is not None:
        changes = summaries.describe_changes(merged_prs, user_names, model, store)
        fragments = store.save_period(
            SUMMARIES, summaries.render_summary_fragments(changes, user_names), period
        )
        parts = build_text_parts(fragments.orderBy("piece_no"), "html", ".html")
        if first_part := save_files(parts, store, SUMMARY_TEXT, period).first():
            folder = html.escape(first_part.path.removesuffix(first_part.file_name))
            body = concat(
                body, lit(f"\n<p>The summary of all of them is at {folder}</p>")
            )
    mail = lines.groupBy("month_label").agg(
        lit(settings.sender).alias("sender"),
        lit(list(settings.recipients)).cast("array<string>").alias("recipients"),
        concat(lit("Monthly Code Update - "), "month_label").alias("subject"),
        body.alias("body"),
    )
    store.save_period(MAILS, mail.where(size("recipients") > 0), period)
    return lines


def archive_digest(
    tables: Tables, store: Store, settings: DigestSettings, by_app: bool = False
) -> None:
    """Prepend last month's section to the archive page and, if ``by_app``, to the per-app page.

    The per-app page uses the month's stored summary, falling back to pull request titles.
    """
    merged_prs = digest.merged(tables.pull_requests, settings.branch, settings.month)
    archive_months(merged_prs, store)
    publish_page(store)
    if not by_app:
        return
    period = f"{settings.month.first:%Y-%m}"
    if store.has_period(SUMMARIES, period):
        fragments = store.read_period(SUMMARIES, period).drop("html")
        sections = store.table(APP_SECTIONS, "month")
        sections.replace_partitions(fragments.withColumnRenamed("markdown", "piece"))
    else:
        archive_app_tables(
            merged_prs, listings.get_user_names(tables.api_responses), store
        )
    publish_app_page(store)


def archive_months(merged_prs: DataFrame, store: Store) -> None:
    """Save one section per month of merged pull requests, overwriting that month's partition."""
    store.table(SECTIONS, "month").replace_partitions(
        digest.build_archive_sections(merged_prs)
    )


def publish_page(store: Store) -> DataFrame:
    """Write the archive as text, newest month first, and return its numbered sections.

    A page too large for one task is split into multiple files, ordered by file name.
    """
    sections = store.read(SECTIONS).select(
        "month", _section_no(store, SECTIONS), "section"
    )
    # Strip the trailing newline, since the text writer appends one to each row.
    text = left("section", length("section") - 1).alias("value")
    store.table(PAGE, file_format="text").replace(
        sections.orderBy("section_no").select(text)
    )
    return sections


def archive_app_tables(
    merged_prs: DataFrame, user_names: DataFrame, store: Store
) -> None:
    """Save each month's table of apps, contributors and titles, overwriting its partition."""
    changes = merged_prs.withColumn("update", coalesce_text("title"))
    fragments = digest.build_app_table_fragments(
        changes, user_names, piece=markup.MARKDOWN
    )
    store.table(APP_SECTIONS, "month").replace_partitions(fragments)


def publish_app_page(store: Store) -> DataFrame:
    """Write all stored tables as one Markdown page, newest month first; return its fragments."""
    fragments = store.read(APP_SECTIONS).select(
        "number", "month", "app", _section_no(store, APP_SECTIONS), "piece_no", "piece"
    )
    parts = build_text_parts(
        fragments.orderBy("section_no", "piece_no"), "piece", ".md"
    )
    save_files(parts, store, APP_PAGE, "all")
    return fragments


def _section_no(store: Store, table_name: str) -> Column:
    months_desc = lit(store.table(table_name).partitions()[::-1]).cast("array<string>")
    return array_position(months_desc, col("month")).cast("int").alias("section_no")
