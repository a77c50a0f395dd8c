"""Tests for the process dimension: sync, change preview and name history."""

from minutebook.jobs import sync
from minutebook.operators import catalogue
from minutebook.plans.catalogue import dimension_changes
from minutebook.plans.example import SYNCED_AT
from tests.support.compare import rows, values
from tests.support.records import (
    make_catalogue_page,
    client,
    make_response,
    parse_utc,
    make_workspace_responses,
)


def make_dimension_row(process_id, name="Old name"):
    attributes = [name, "w", "w-slug", "Production", "10001", "Acme"]
    return {"process_id": process_id, **dict(zip(catalogue.ATTRIBUTES, attributes))}


def test_sync_is_atomic_per_client(make_tables, store):
    tables = make_tables(
        client_orgs=[
            client("10001"),
            client("10002", "half"),
            client("10003", "locked", has_key=False),
            client("10004", workspace=None),
        ],
        dim_processes=[make_dimension_row("renamed"), make_dimension_row("retired")],
        api_responses=[
            *make_workspace_responses("w", {"renamed": None}, {"new": "Helper"}),
            *make_workspace_responses("locked", {"unreachable": "x"}),
            *make_workspace_responses("half", {"of an older scan": "x"}, scan=1),
            *make_workspace_responses("half", {"of a broken scan": "x"}, scan=2)[:2],
        ],
    )
    synced_df = sync.sync_processes(tables, store, SYNCED_AT)
    synced_at = SYNCED_AT.replace(tzinfo=None)
    shared_attributes = ("w", "w-slug", "Production", "10001", "Acme")
    assert rows(synced_df) == [
        ("new", "Helper", *shared_attributes, synced_at),
        ("renamed", None, *shared_attributes, synced_at),
        ("retired", "Old name", *shared_attributes, None),
    ]
    assert rows(store.read(sync.OUTCOMES)) == [
        ("10001", "synced", 1, 1),
        ("10002", "failed", 0, 0),
        ("10003", "no_api_key", 0, 0),
        ("10004", "no_scan", 0, 0),
    ]
    assert rows(store.read(sync.COUNTS)) == [(1, 3, False)]
    assert rows(sync.sync_processes(tables, store, SYNCED_AT)) == rows(synced_df)


def test_deduplication_prefers_last_client_and_assistants_and_later_syncs_upsert(
    make_tables, store
):
    initial_tables = make_tables(
        client_orgs=[client("9999", "last as text"), client("10001")],
        api_responses=[
            *make_workspace_responses(
                "last as text", {"p": "its process"}, {"p": "its assistant"}
            ),
            *make_workspace_responses("w", {"p": "another client's"}),
        ],
    )
    later_tables = make_tables(
        client_orgs=[client("10001")],
        api_responses=make_workspace_responses("w", {"q": "later"}),
    )
    sync.sync_processes(initial_tables, store, SYNCED_AT)
    dimension_df = sync.sync_processes(later_tables, store, SYNCED_AT)
    assert values(dimension_df, "process_name") == ["its assistant", "later"]
    assert values(store.read(sync.COUNTS), "succeeded") == [True]


def test_preview_distinguishes_null_from_empty_string(spark, make_tables):
    tables = make_tables(
        client_orgs=[client("10001")],
        dim_processes=[
            make_dimension_row("a", None),
            make_dimension_row("b", "") | {"client_name": "Was"},
            make_dimension_row("c"),
        ],
        api_responses=make_workspace_responses("w", {"a": None, "b": None, "d": "New"}),
    )
    assert rows(dimension_changes(spark, tables.data_dir).drop("client_number")) == [
        ("a", "same", ""),
        ("b", "update", "process_name,client_name"),
        ("c", "stale", ""),
        ("d", "insert", ""),
    ]


def test_reverted_name_creates_new_version_regardless_of_scan_id_gaps(make_tables):
    names_by_scan = {
        1: None,
        50_000: None,
        50_001: "A",
        90_000: "A",
        90_001: "B",
        900_000: "A",
    }
    days = [f"2024-01-0{day}" for day in range(1, 7)]
    tables = make_tables(
        api_responses=[
            make_response(
                "processes", "w", make_catalogue_page({"p": name}), scan_id, fetched=day
            )
            for (scan_id, name), day in zip(names_by_scan.items(), days)
        ]
    )
    timestamps = [parse_utc(day).replace(tzinfo=None) for day in days]
    assert rows(catalogue.build_name_history(tables.api_responses)) == [
        ("p", 1, None, timestamps[0], timestamps[2], 2),
        ("p", 2, "A", timestamps[2], timestamps[4], 2),
        ("p", 3, "B", timestamps[4], timestamps[5], 1),
        ("p", 4, "A", timestamps[5], None, 1),
    ]
