"""Tests for document store lookups and letter generation from templates."""

import pytest

from minutebook.plans import documents
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import client, item, make_letter_requests

TREE = [
    item("s", "site", "Firm"),
    item("d", "drive", "Documents", "s"),
    item("acme", "folder", "10001 - Acme", "d"),
    item("minutes", "folder", "Minutes", "acme", size=1000),
    item("report", "file", "10001_runtime_report_2024-01.xlsx", "minutes", size=5),
    item("near", "file", "10001_assistant_processes_2024-01 (1).xlsx", "minutes"),
    item(
        "letter", "file", "letter.txt", "acme", size=2, content="Dear [[Name]], [[Sum]]"
    ),
    item("twin 1", "folder", "10002", "d"),
    item("twin 2", "folder", "10002", "d"),
    item("inside twin", "file", "x", "twin 1"),
    item("bare", "folder", "10003", "d"),
    item("empty site", "site", "Empty"),
    item("lost", "file", "x", "unknown"),
    item("loop", "folder", "x", "loop"),
]


def test_site_requires_exactly_one_document_library(spark, make_tables, store):
    ambiguous_site_items = [
        item("t", "site", "Firm"),
        *(item(drive_id, "drive", "Documents", "t") for drive_id in "ab"),
    ]
    tables = make_tables(drive_items=TREE + ambiguous_site_items)
    sites_df = documents.drive_lookup(spark, tables.data_dir, store.root)
    assert collect_by_key(sites_df, "site_id", "outcome", "drive_id") == {
        "s": ("found", "d"),
        "empty site": ("missing", None),
        "t": ("ambiguous", None),
    }
    assert values(store.read("site_libraries_rejects"), "site_id") == [
        "empty site",
        "t",
    ]


def test_rejects_ambiguous_client_folders(spark, make_tables, store):
    tables = make_tables(
        drive_items=TREE, client_orgs=[client(f"1000{n}") for n in range(1, 5)]
    )
    assert rows(documents.client_folder_lookup(spark, tables.data_dir, store.root)) == [
        ("10001", "found", "acme", "10001 - Acme", "minutes"),
        ("10002", "ambiguous_folder", None, None, None),
        ("10003", "no_minutes", "bare", "10003", None),
        ("10004", "no_folder", None, None, None),
    ]
    assert values(store.read("client_folders_rejects"), "client_number") == ["10002"]


@pytest.mark.parametrize("must_exist", [False, True])
def test_path_lookup_fails_at_first_unresolved_segment(
    spark, make_tables, store, must_exist
):
    paths_by_outcome = {
        "found": "Firm/Documents/10001 - Acme/letter.txt",
        "bad_path": "Firm/Documents",
        "no_site": "/Documents/x",
        "no_drive": "Firm/documents/x",
        "no_folder": "Firm/Documents//x",
        "no_file": "Firm/Documents/10003",
        "ambiguous": "Firm/Documents/10002/x",
    }
    requests = make_letter_requests(
        **{
            outcome: {"TemplatePath": path}
            for outcome, path in paths_by_outcome.items()
        }
    )
    tables = make_tables(drive_items=TREE, api_responses=[requests])
    files_df = documents.file_path_lookup(
        spark, tables.data_dir, store.root, must_exist
    )
    assert collect_by_key(files_df, "item_id", "outcome", "file_id") == {
        outcome: (outcome, "letter" if outcome == "found" else None)
        for outcome in paths_by_outcome
    }
    accepted_ids = paths_by_outcome.keys() - values(
        store.read("template_files_rejects"), "item_id"
    )
    assert accepted_ids == ({"found"} if must_exist else {"found", "no_file"})


def test_folders_aggregate_descendant_files_and_unreachable_items_have_no_path(
    spark, make_tables
):
    nodes_df = documents.drive_paths(spark, make_tables(drive_items=TREE).data_dir)
    nodes_by_id = collect_by_key(nodes_df, *nodes_df.columns)
    assert len(nodes_by_id) == len(TREE)
    assert nodes_by_id["s"] == (True, 0, "Firm", 4, 7)
    assert nodes_by_id["minutes"] == (
        True,
        3,
        "Firm/Documents/10001 - Acme/Minutes",
        2,
        5,
    )
    assert nodes_by_id["letter"] == (
        True,
        3,
        "Firm/Documents/10001 - Acme/letter.txt",
        1,
        2,
    )
    assert nodes_by_id["lost"] == nodes_by_id["loop"] == (False, None, None, None, None)


def test_export_without_exact_file_name_match_is_reported_missing(spark, make_tables):
    tables = make_tables(
        drive_items=TREE, client_orgs=[client("10001"), client("10000")]
    )
    missing_df = documents.missing_export_files(spark, tables.data_dir, ["2024-01"])
    assert values(missing_df, "kind") == ["assistant_processes", "unattended_processes"]


def test_template_placeholders_are_replaced_in_field_order(spark, make_tables, store):
    requests = make_letter_requests(
        chained={"TemplateId": "letter", "Sum": "[[Name]]", "Name": None},
        too_late={
            "Name": "Ada",
            "Sum": "[[Name]]",
            "Extra": "x",
            "TemplateId": "letter",
        },
        lost={"TemplateId": "report"},
    )
    tables = make_tables(drive_items=TREE, api_responses=[requests])
    letters_df = documents.template_fill(spark, tables.data_dir, store.root)
    assert collect_by_key(letters_df, "item_id", "filled_text") == {
        "chained": "Dear None, None",
        "too_late": "Dear Ada, [[Name]]",
        "lost": None,
    }
    assert values(store.read("letters_rejects"), "item_id") == ["lost"]
    assert rows(documents.template_audit(spark, tables.data_dir).drop("list_id")) == [
        ("chained", False, (), ("TemplateId",)),
        ("too_late", True, ("Name",), ("Extra", "TemplateId")),
    ]


def test_copy_within_same_drive_uses_relative_folder_path(spark, make_tables):
    requests = make_letter_requests(
        near={"TemplatePath": "s/d/t.txt", "TargetFolder": "s/d/a/b", "NewName": ""},
        far={"TemplatePath": "s/d/t.txt", "TargetFolder": "s/D", "NewName": "new"},
    )
    copy_plan_df = documents.template_copy_plan(
        spark, make_tables(api_responses=[requests]).data_dir
    )
    assert rows(copy_plan_df.drop("list_id")) == [
        ("far", False, "s/D", "new", "s/D/new"),
        ("near", True, "a/b", "t.txt", "s/d/a/b/t.txt"),
    ]
