"""Tests for input tables, raw API pages and provider usage files. Malformed bodies are synthetic."""

import csv
from datetime import date, datetime
from hashlib import sha1

import pytest

from minutebook.jobs import loading
from minutebook.periods import BillingPeriod
from minutebook.plans import loading as plans
from minutebook.sources import listings, pages, usage_files
from minutebook.sources.tables import SchemaMismatch, Tables
from minutebook.sources.usage_files import HEADERS, MissingUsageFile
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import (
    JANUARY_FILE,
    make_catalogue_page,
    make_letter_requests,
    make_response,
)


def write_csv(path, records, header=HEADERS.values(), encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([header, *records])


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.range(1).toDF("client_number").write.parquet(
        str(tmp_path / "client_orgs.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="should be string but is bigint.*is missing"
    ):
        Tables(spark, tmp_path).check_schema("client_orgs")


def test_valid_response_requires_status_200_and_single_strict_json_value(make_tables):
    invalid_bodies = [
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        "<p>",
    ]
    tables = make_tables(
        api_responses=[
            *(
                make_response("user", body, body)
                for body in [*invalid_bodies, " {}\n", "[]", "null"]
            ),
            make_response("user", "refused", "{}", status=500),
            make_response("user", "silent", None),
        ]
    )
    reasons = collect_by_key(
        pages.get_invalid_responses(tables.api_responses), "scope", "reason"
    )
    other_reasons = {"refused": "error_status", "silent": "no_body"}
    assert reasons == dict.fromkeys(invalid_bodies, "invalid_json") | other_reasons


def test_complete_listing_requires_contiguous_valid_pages_through_last_page(
    make_tables, store
):
    non_final_page = make_catalogue_page({}, has_more=True)
    final_page = make_catalogue_page({})
    tables = make_tables(
        api_responses=[
            make_response("processes", "whole after retry", non_final_page),
            make_response("processes", "whole after retry", None, page=1, status=503),
            make_response("processes", "whole after retry", final_page, page=1),
            make_response("tasks", "whole without tasks", {}),
            make_response("pulls", "whole pulls", [{"number": 1}]),
            make_response("pulls", "whole pulls", [], page=1),
            make_response("processes", "gap", non_final_page),
            make_response("processes", "gap", final_page, page=2),
            make_response("processes", "spoilt by retry", final_page),
            make_response("processes", "spoilt by retry", "{"),
            make_response(
                "list-items", "link left", {"value": [], "@odata.nextLink": ""}
            ),
            make_response("tasks", "no last page", {"tasks": []}),
            make_response("pulls", "no empty page", [{"number": 1}]),
        ]
    )
    completeness = collect_by_key(
        loading.check_listings(tables.api_responses, store), "scope", "complete"
    )
    assert len(completeness) == 8
    assert completeness == {scope: scope.startswith("whole") for scope in completeness}
    scopes_to_refetch = values(store.read("listings_to_refetch"), "scope")
    assert scopes_to_refetch == [
        scope for scope in completeness if not completeness[scope]
    ]


def test_task_closed_in_later_response_can_be_excluded(spark, make_tables, store):
    open_tasks = [{"id": "a", "status": "open"}, {"id": "b"}, {"name": "no id"}, None]
    tables = make_tables(
        api_responses=[
            make_response("tasks", "list", {"tasks": open_tasks}),
            make_response(
                "tasks", "list", {"tasks": [{"id": "a", "status": "closed"}]}
            ),
            make_response("tasks", "list", '{"tasks": [{"id": "cut off"}'),
        ]
    )
    tasks_df = plans.task_pages_load(spark, tables.data_dir, store.root)
    assert rows(tasks_df, "task_id", "is_closed", "times_seen") == [
        ("a", True, 2),
        ("b", False, 1),
    ]
    assert values(
        listings.tasks(tables.api_responses, include_closed=False), "task_id"
    ) == ["b"]
    assert values(store.read("quarantined_responses"), "reason") == ["invalid_json"]


def test_latest_list_item_version_replaces_all_earlier_fields(make_tables):
    responses_df = make_tables(
        api_responses=[
            make_letter_requests(a={"Old": "x"}, b={"Old": "x"}),
            make_letter_requests(a={"Title": "t", "title": None}, b={}),
        ]
    ).api_responses
    fields_df = listings.explode_item_fields(listings.list_items(responses_df)).drop(
        "list_id"
    )
    assert rows(fields_df) == [
        ("a", "Title", "t"),
        ("a", "title", None),
        ("b", "", None),
    ]
    ids_df = listings.list_items(responses_df, with_fields=False)
    assert rows(ids_df) == [("requests", "a"), ("requests", "b")]


def test_parses_pull_request_pages_into_typed_rows_and_ignores_empty_last_page(
    make_tables,
):
    pull_requests = [
        {"number": 2**40, "merged_at": "2024-01-31T23:30:00-01:00"},
        {"title": "no number"},
    ]
    tables = make_tables(
        api_responses=[
            make_response("pulls", "code", pull_requests),
            make_response("pulls", "code", [], page=1),
        ]
    )
    merged_at = datetime(2024, 2, 1, 0, 30)
    assert rows(listings.pulls(tables.api_responses)) == [
        ("code", 2**40, None, None, merged_at)
    ]


def test_drive_items_are_deduplicated_to_latest_location(make_tables):
    def make_page(*entries):
        return make_response("drive-items", "d", {"value": entries})

    file = {"id": "f", "name": "a.txt", "size": 5}
    tables = make_tables(
        api_responses=[
            make_page({"id": "m", "name": "Minutes", "folder": {}}, file),
            make_page(file | {"parentReference": {"driveId": "d", "id": "m"}}),
        ]
    )
    assert rows(listings.drive_items(tables.api_responses)) == [
        ("f", "a.txt", "file", ("d", "m"), 5),
        ("m", "Minutes", "folder", None, None),
    ]


def test_list_lookup_matches_unique_name_in_latest_complete_listing(spark, make_tables):
    def make_page(site_id, names, scan=2, page_number=0, next_link=None):
        entries = [{"id": list_id, "name": name} for list_id, name in names.items()]
        body = {"value": entries, "@odata.nextLink": next_link}
        return make_response("site-lists", site_id, body, scan, page_number)

    tables = make_tables(
        api_responses=[
            make_page("s", {"old": "Letters", "gone": "Deleted"}, scan=1),
            make_page("s", {"a": "Letters", "b": "Twice"}, next_link="more"),
            make_page("s", {"a": "Letters", "c": "Twice", "d": "Bob's"}, page_number=1),
            make_page("cut", {"e": "Letters"}, scan=3, next_link="more"),
        ]
    )
    expected = {
        ("s", "Letters"): ("found", "a"),
        ("s", "Bob's"): ("found", "d"),
        ("s", "Twice"): ("ambiguous", None),
        ("s", "letters"): ("missing", None),
        ("s", "Deleted"): ("missing", None),
        ("s", None): ("missing", None),
        ("cut", "Letters"): ("unknown", None),
        ("never listed", "Letters"): ("unknown", None),
    }
    requested_df = spark.createDataFrame(
        list(expected), "site_id string, list_name string"
    )
    results = listings.look_up_lists(requested_df, tables.api_responses).collect()
    assert {row[:2]: row[2:] for row in results} == expected and len(results) == len(
        expected
    )


def test_loading_usage_files_preserves_text(tmp_path, store):
    download_dir = tmp_path / "downloads"
    special_chars_name = ' Büro, "Süd"\nzwei\\ '
    write_csv(
        download_dir / JANUARY_FILE, [["o", special_chars_name, "", "p", "007", ""]] * 2
    )
    december_rows = [["o", "n", "m", "p", "1", "n/a"]]
    write_csv(
        download_dir / "account-usage-2023-11.csv", december_rows, encoding="utf-8-sig"
    )
    write_csv(download_dir / "account-usage-2024-0 (1).csv", [["stray"] * 6])

    assert rows(loading.load_usage_files(download_dir, store)) == [
        ("2023-12", "o", "n", "m", "p", 1, None, True),
        *[("2024-01", "o", special_chars_name, None, "p", 7, None, False)] * 2,
    ]
    assert values(store.read("usage_bad_numbers"), "period") == ["2023-12"]
    assert rows(store.read("usage_ignored_files")) == [
        ("account-usage-2024-0 (1).csv",)
    ]

    write_csv(download_dir / JANUARY_FILE, [])
    reloaded_df = loading.load_usage_files(
        download_dir, store, BillingPeriod(date(2024, 1, 1))
    )
    assert values(reloaded_df, "period") == ["2023-12"]


def test_read_raises_on_header_mismatch_or_missing_period(spark, tmp_path):
    write_csv(tmp_path / JANUARY_FILE, [["x"] * 6], header=sorted(HEADERS.values()))
    with pytest.raises(Exception, match="header does not conform"):
        usage_files.read_folder(spark, tmp_path).collect()
    with pytest.raises(MissingUsageFile):
        usage_files.read_folder(spark, tmp_path, BillingPeriod(date(2024, 2, 1)))


def test_json_validation_rejects_body_with_spoofed_sentinel(make_tables):
    # Synthetic, deliberately malformed bodies.
    bodies = ['1,"end of the landed body"', f'1,"{sha1(b"1").hexdigest()}"', "1]"]
    tables = make_tables(
        api_responses=[make_response("user", "u", body) for body in bodies]
    )
    assert (
        values(pages.get_invalid_responses(tables.api_responses), "reason")
        == ["invalid_json"] * 3
    )


def test_oversized_body_fails_job_with_descriptive_error(make_tables):
    tables = make_tables(
        api_responses=[make_response("user", "u", {"name": "x" * 21_000_000})]
    )
    with pytest.raises(Exception, match="too large to be read as JSON"):
        pages.get_listing_completeness(tables.api_responses).collect()
