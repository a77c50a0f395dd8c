"""Digest of merged pull requests: authors, approvers, changed files and rendered text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    when,
)

from minutebook.functions import markup
from minutebook.functions.dates import month_label, utc_date, utc_month
from minutebook.functions.fields import filter_records
from minutebook.functions.text import concat_ordered, stripped, coalesce_text
from minutebook.operators.keyed import (
    join_skewed_to_aggregate,
    with_row_number,
    sum_by_key,
)
from minutebook.periods import DateRange

UNASSIGNED_APP = "Unassigned"
# Column headers of the per-app table.
APP_HEADERS = ("App / Library", "Author/Reviewer", "Updates")

# Match a whole token of path characters that starts with libs/<module>/ and ends with .py.
_PATH_CHARACTER = "[A-Za-z0-9_./-]"
_LIBRARY_PATH_PATTERN = (
    rf"(?<!{_PATH_CHARACTER})libs/[A-Za-z0-9_.-]++/{_PATH_CHARACTER}++(?<=\.py)"
)


def merged(
    pull_requests: DataFrame, branch: str = "main", date_range: DateRange | None = None
) -> DataFrame:
    """Return PRs merged into ``branch``, adding ``month``, ``app``, ``login`` and ``approvers``.

    ``approvers`` holds the sorted, distinct logins that approved, excluding the author.
    """
    merged_at = col("merged_at")
    author = col("author.login")
    approval_logins = array_compact(
        filter_records("reviews", "state", "APPROVED")["login"]
    )
    approvers = sort_array(array_except(approval_logins, array(author)))
    in_range = date_range.holds(merged_at) if date_range else merged_at.isNotNull()
    return pull_requests.where((col("base_ref") == branch) & in_range).withColumns(
        {
            "month": utc_month(merged_at),
            "app": coalesce_text("app_label", UNASSIGNED_APP),
            "login": author,
            "approvers": coalesce(approvers, array()),
        }
    )


def _explode_participants(pulls: DataFrame) -> DataFrame:
    """Return one row per PR and ``login``: the author at ``position`` 0, then the approvers."""
    logins = concat(array("login"), "approvers")
    other_columns = (name for name in pulls.columns if name != "login")
    participants = pulls.select(
        *other_columns, posexplode(logins).alias("position", "login")
    )
    return participants.withColumn("is_author", col("position") == 0)


def _with_display_names(df: DataFrame, user_names: DataFrame) -> DataFrame:
    joined = join_skewed_to_aggregate(df, user_names, "login", "left")
    return joined.withColumn("name", coalesce("full_name", "login")).drop("full_name")


def digest_lines(pulls: DataFrame, user_names: DataFrame) -> DataFrame:
    """Format one line per pull request, using display names for its author and approvers."""
    name = col("name")
    is_author = col("is_author")
    participants = (
        _with_display_names(_explode_participants(pulls), user_names)
        .groupBy("number")
        .agg(
            coalesce_text(F.max(when(is_author, name))).alias("author_name"),
            concat_ordered(when(~is_author, name), "position", ", ").alias("reviewers"),
        )
    )
    line = format_string(
        "PR #%d: %s | Author: %s | Reviewers: %s | Description: %s",
        "number",
        coalesce_text("title"),
        "author_name",
        "reviewers",
        stripped(coalesce_text("body")),
    )
    return pulls.join(participants, "number").select(
        "number",
        month_label(utc_date("merged_at")).alias("month_label"),
        "author_name",
        "reviewers",
        line.alias("line"),
    )


def contributors(
    pulls: DataFrame,
    user_names: DataFrame,
    group_by: list[str],
    escape: Callable[[Column], Column] = lambda name: name,
) -> DataFrame:
    """Return each group's ``pull_count`` and distinct contributor names, tagged (A), (R) or (A/R).

    ``escape`` optionally escapes each name for the output format.
    """
    by_login = (
        _explode_participants(pulls)
        .groupBy(*group_by, "login")
        .agg(
            count_if("is_author").alias("authored"),
            count_if(~col("is_author")).alias("approved"),
        )
    )
    by_name = sum_by_key(
        _with_display_names(by_login, user_names).drop("login"), [*group_by, "name"]
    )
    role = (
        when(col("approved") == 0, "(A) ")
        .when(col("authored") == 0, "(R) ")
        .otherwise("(A/R) ")
    )
    return by_name.groupBy(*group_by).agg(
        F.sum("authored").alias("pull_count"),
        concat_ordered(concat(role, escape(col("name"))), "name", "<br>").alias(
            "contributors"
        ),
    )


def get_app_contributors(pulls: DataFrame, user_names: DataFrame) -> DataFrame:
    """Return the contributors per month and app, with the apps numbered in name order."""
    apps = contributors(pulls, user_names, ["month", "app"])
    app_order = row_number().over(Window.partitionBy("month").orderBy("app"))
    return apps.select(
        "month", "app", app_order.alias("app_order"), "pull_count", "contributors"
    )


def build_app_table_fragments(
    changes: DataFrame,
    user_names: DataFrame,
    escape: Callable[[Column], Column] = markup.in_one_cell,
    **styles: markup.TableStyle,
) -> DataFrame:
    """Render each month's table of apps, contributors and updates as one fragment per change.

    Returns ``number``, ``month``, ``app``, ``piece_no`` and one text column per style.
    Concatenating a month's fragments in ``piece_no`` order gives the full table, so no task has to
    hold it in memory. ``escape`` makes text safe for a table cell.
    """
    app_window = Window.partitionBy("month").orderBy("app")
    apps = (
        changes.groupBy("month", "app")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .join(
            contributors(changes, user_names, ["month", "app"], escape),
            ["month", "app"],
        )
        .withColumn("opens", lag("app").over(app_window).isNull())
        .withColumn("closes", lead("app").over(app_window).isNull())
    )
    # Join app data only to each app's first and last change, to avoid skew on high-volume apps.
    first_changes = apps.select(col("first").alias("number"), "opens", "contributors")
    last_changes = apps.select(col("last").alias("number"), "closes")
    projected = changes.select("number", "month", "app", "update")
    numbered = with_row_number(projected, ["month"], ["app", "number"], "piece_no")
    numbered = numbered.join(first_changes, "number", "left").join(
        last_changes, "number", "left"
    )

    def render_fragment(style: markup.TableStyle) -> Column:
        header = style.top(month_label(col("month").cast("date")), APP_HEADERS)
        new_row = concat(
            when(col("opens"), header).otherwise(style.row_end),
            lit(style.row_start),
            concat_ws(style.between, escape(col("app")), "contributors", lit("")),
        )
        return concat(
            when(col("opens").isNull(), "<br>").otherwise(new_row),
            lit("- "),
            escape(col("update")),
            when(col("closes"), style.row_end + style.bottom).otherwise(""),
        )

    fragments = (render_fragment(style).alias(name) for name, style in styles.items())
    return numbered.select("number", "month", "app", "piece_no", *fragments)


def compute_review_workload(pulls: DataFrame) -> DataFrame:
    """Count authored PRs, those without peer approval, and approvals given, per month and login."""
    is_author = col("is_author")
    return (
        _explode_participants(pulls.withColumn("is_unapproved", size("approvers") == 0))
        .where(col("login").isNotNull())
        .groupBy("month", "login")
        .agg(
            count_if(is_author).alias("authored"),
            count_if(is_author & col("is_unapproved")).alias("unapproved"),
            count_if(~is_author).alias("approved"),
        )
    )


def extract_code_paths(body: Column | str) -> Column:
    """Extract the distinct library source paths from a description, excluding docs and tests."""
    matches = regexp_extract_all(body, lit(_LIBRARY_PATH_PATTERN), 0)
    return F.filter(array_distinct(matches), lambda path: ~path.contains("//"))


def count_changed_files_by_module(pulls: DataFrame) -> DataFrame:
    """Count pull requests, distinct files and file changes per month and library module."""
    return (
        pulls.select(
            "month", "number", explode(extract_code_paths("body")).alias("path")
        )
        .groupBy("month", split("path", "/")[1].alias("module"))
        .agg(
            count_distinct("number").alias("pull_count"),
            count_distinct("path").alias("file_count"),
            count("*").alias("change_count"),
        )
    )


def build_archive_sections(pulls: DataFrame) -> DataFrame:
    """Build a Markdown section per month: heading, change counts per app and a horizontal rule."""
    app_counts = pulls.groupBy("month", "app").count()
    table = concat_ordered(format_string("| %s | %d |", "app", "count"), "app", "\n")
    heading = month_label(col("month").cast("date"))
    section = format_string("## %s\n\n%s\n\n---\n\n", heading, table)
    return app_counts.groupBy("month").agg(section.alias("section"))
