"""Tests for the monthly pull request digest and its archive page."""

from dataclasses import replace
from datetime import date
from pathlib import Path

from minutebook.jobs.digest import (
    APP_PAGE,
    LINES,
    MAILS,
    PAGE,
    archive_months,
    publish_page,
    write_digest,
)
from minutebook.operators import digest
from minutebook.plans.digest import (
    app_contributors,
    changed_files_by_module,
    digest_app_page,
    review_workload,
)
from minutebook.plans.example import DIGEST
from tests.support.compare import rows, values
from tests.support.records import make_pull_request, make_response


def make_user_responses(**names_by_login):
    return [
        make_response("user", login, {"name": name})
        for login, name in names_by_login.items()
    ]


def test_digest_line_lists_approvers_in_login_order_excluding_author(
    make_tables, store
):
    tables = make_tables(
        pull_requests=[
            make_pull_request(
                1, "ada", ["cy", "ada", "bo", "cy", None, "dee"], body="\xa0Why\r\n"
            ),
            make_pull_request(2, None, merged="2024-01-01", title=None, reviews=None),
            make_pull_request(3, merged="2024-02-01"),
            make_pull_request(4, merged=None),
            make_pull_request(5, base_ref="Main"),
        ],
        api_responses=[
            *make_user_responses(ada="Ada L.", bo="Zoë", cy="Al", dee=""),
            make_response("user", "ada", None, status=500),
        ],
    )
    assert values(write_digest(tables, store, DIGEST), "line") == [
        "PR #1: Change 1 | Author: Ada L. | Reviewers: Zoë, Al, dee | Description: Why",
        "PR #2:  | Author:  | Reviewers:  | Description: ",
    ]

    assert write_digest(
        tables, store, replace(DIGEST, run_date=date(2024, 6, 9))
    ).isEmpty()
    assert values(store.read(LINES), "period") == ["2024-01"] * 2
    emails = rows(store.read(MAILS), "subject", "recipients")
    assert emails == [("Monthly Code Update - January 2024", DIGEST.recipients)]


def test_merges_roles_of_contributors_with_same_display_name(spark, make_tables):
    tables = make_tables(
        pull_requests=[
            make_pull_request(1, "ada", ["bo", "cy"]),
            make_pull_request(2, "dee"),
            make_pull_request(3, None, app=None),
        ],
        api_responses=make_user_responses(ada="Sam", bo="Sam"),
    )
    assert rows(app_contributors(spark, tables.data_dir)) == [
        ("2024-01", "Ledger", 1, 2, "(A/R) Sam<br>(R) cy<br>(A) dee"),
        ("2024-01", "Unassigned", 2, 1, ""),
    ]


def test_review_workload_excludes_self_approvals(spark, make_tables):
    pull_requests = [
        make_pull_request(1, "ada", ["ada"]),
        make_pull_request(2, "ada", ["bo", "bo"]),
        make_pull_request(3, None, ["bo"]),
    ]
    workload_df = review_workload(
        spark, make_tables(pull_requests=pull_requests).data_dir
    )
    assert rows(workload_df.drop("month")) == [("ada", 2, 1, 0), ("bo", 0, 0, 2)]


def test_only_full_library_paths_count_as_changed_files(spark, make_tables):
    ignored_paths = (
        "libs/top.py libs/a//x.py tests/libs/a/x.py libs/a/x.pyc libs/a/y.py."
    )
    pull_requests = [
        make_pull_request(1, body="`libs/a/x.py`, libs/a/x.py\nlibs/a/b/z.py"),
        make_pull_request(2, body=ignored_paths),
    ]
    modules_df = changed_files_by_module(
        spark, make_tables(pull_requests=pull_requests).data_dir
    )
    assert rows(modules_df) == [("2024-01", "a", 1, 2, 2)]


def test_rearchiving_month_overwrites_its_section(make_tables, store):
    for pull_requests in (
        [make_pull_request(1, merged="2023-12-31"), make_pull_request(2)],
        [make_pull_request(2), make_pull_request(3), make_pull_request(4, app=None)],
    ):
        archive_months(
            digest.merged(make_tables(pull_requests=pull_requests).pull_requests), store
        )
    assert rows(publish_page(store), "section_no", "month") == [
        (1, "2024-01"),
        (2, "2023-12"),
    ]
    page = "".join(
        file.read_text() for file in sorted(Path(store.path(PAGE)).rglob("part-*"))
    )
    assert page == (
        "## January 2024\n\n| Ledger | 2 |\n| Unassigned | 1 |\n\n---\n\n"
        "## December 2023\n\n| Ledger | 1 |\n\n---\n\n"
    )


def test_app_page_lists_all_changes_without_duplicating_republished_month(
    make_tables, store
):
    def publish(*pull_requests):
        tables = make_tables(pull_requests=pull_requests)
        digest_app_page(tables.spark, tables.data_dir, store.root)
        return "".join(
            Path(path).read_text() for path in values(store.read(APP_PAGE), "path")
        )

    publish(make_pull_request(1, merged="2023-12-05", title=None), make_pull_request(2))
    approved_pr = make_pull_request(9, "bo", ["ada"], app="B|C", title="<a>\r\n")
    page = publish(make_pull_request(10, app="B|C"), approved_pr, make_pull_request(11))
    header = "\n\n| App / Library | Author/Reviewer | Updates |\n|---|---|---|\n"
    assert page == (
        f"## January 2024{header}| B&#124;C | (A/R) ada<br>(A) bo | - <a>  <br>- Change 10 |\n"
        "| Ledger | (A) ada | - Change 11 |\n\n---\n\n"
        f"## December 2023{header}| Ledger | (A) ada | -  |\n\n---\n\n"
    )
