"""Tests for run history: merging polled data, row validation and the run log."""

from pathlib import Path

from minutebook.jobs import loading
from minutebook.operators import history, runs
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import client, make_response, run, step
from tests.support.traffic import make_incompressible_text, measure_shuffle_bytes


def test_merge_polls_upserts_whole_rows_and_is_idempotent(make_tables, store):
    polled = [
        {"id": "b"},
        {"id": "c", "started_at": "2024-01-31T23:30:00-01:00"},
        {"state": "new"},
    ]
    tables = make_tables(
        process_runs=[
            run("a", process="Old", fetched="2024-01-11"),
            run("a"),
            run("b"),
        ],
        api_responses=[
            make_response("process-runs", "w", {"data": polled}, fetched="2020-01-01"),
            make_response("process-runs", "w", None, status=502),
        ],
    )
    for _ in range(2):
        loading.merge_polls(tables, store, ["process_runs"])
        assert rows(
            store.read("process_runs"), "id", "process.name", "origin", "month"
        ) == [
            ("a", "Payroll", "kept", "2024-01"),
            ("b", None, "replaced", "undated"),
            ("c", None, "inserted", "2024-02"),
        ]
    assert values(store.read("quarantined_responses"), "status") == [502]
    assert values(store.read("quarantined_process_runs_entries"), "entry.state") == [
        "new"
    ]


def test_incremental_merge_rewrites_only_affected_month_partitions(make_tables, store):
    def merge(*entries):
        pages = [make_response("process-runs", "w", {"data": entries})]
        existing_runs = [run("a", "2023-10-05"), run("b", "2023-11-05")]
        (merged_df,) = loading.merge_polls(
            make_tables(process_runs=existing_runs, api_responses=pages),
            store,
            ["process_runs"],
        )
        return collect_by_key(merged_df, "id", "origin"), set(
            store.table("process_runs").live_folders()
        )

    _, before = merge({"id": "c", "started_at": "2023-12-05T00:00Z"})
    origins, after = merge({"id": "b", "started_at": "2024-01-05T00:00Z"})
    assert origins == {"a": "kept", "b": "replaced", "c": "inserted"}
    assert sorted(partition[-7:] for partition in before ^ after) == [
        "2023-11",
        "2024-01",
    ]


def test_merge_shuffles_only_rows_with_duplicate_keys(spark, make_tables, store):
    steps = [
        step(n, "r", 1.0) | {"error": make_incompressible_text(n, 2000)}
        for n in range(100)
    ]
    tables = make_tables(
        step_runs=[*steps, step(0, "r", 9.0, fetched="2024-01-11")],
        run_responses=[
            make_response("step-runs", "r", {"data": [{"id": 1}, {"id": 100}]})
        ],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: loading.merge_polls(tables, store, ["step_runs"])
    )
    assert 0 < shuffle_bytes < 20_000
    existing = dict.fromkeys(range(100), (1.0, "kept"))
    upserted = {1: (None, "replaced"), 100: (None, "inserted")}
    assert (
        collect_by_key(store.read("step_runs"), "id", "duration", "origin")
        == existing | upserted
    )


def test_steps_are_refetched_until_run_listing_and_steps_are_complete(
    make_tables, store
):
    def make_listing(run_id, *steps, has_more=False, scan=1):
        return make_response(
            "step-runs", run_id, {"data": steps, "has_more": has_more}, scan
        )

    run_ids = ["broken", "waiting", "unseen", "empty", "archived", "mended"]
    tables = make_tables(
        process_runs=[run("open", state=None), *map(run, run_ids)],
        step_runs=[step(1, "archived", 1.0), step(2, "mended", 1.0, state="new")],
        run_responses=[
            make_listing("broken"),
            make_listing("broken", has_more=True, scan=2),
            make_listing("waiting", {"id": 3, "state": "Completed"}),
            make_listing("empty"),
            make_listing("mended", {"id": 2, "state": "failed"}),
        ],
    )
    assert collect_by_key(
        loading.plan_step_fetch(tables, store), "run_id", "step_count", "verdict"
    ) == {
        "open": (0, "run_open"),
        "broken": (0, "listing_incomplete"),
        "waiting": (1, "steps_open"),
        "unseen": (0, "never_fetched"),
        "empty": (0, "done"),
        "archived": (1, "done"),
        "mended": (1, "done"),
    }
    requested_ids = values(store.read(loading.FETCH_REQUESTS), "run_id")
    assert requested_ids == ["broken", "open", "unseen", "waiting"]


def test_validation_assigns_one_status_per_ingested_row(make_tables, store):
    tables = make_tables(
        client_orgs=[client("10001"), client("10002")],
        process_runs=[run("r")] * 2,
        step_runs=[
            step(1, "r", None, workspace="earlier", fetched="2024-01-11"),
            step(1, "r", 0.0),
            step(2, "unknown", None, workspace="stray"),
            step(3, "unknown", None, started=None),
            step(4, "r", None, started=None),
            step(5, "r", None),
            step(6, "r", -1.0),
        ],
    )
    assert rows(loading.validate_runs(tables, store)) == [
        ("process_runs", "w", "ok", 1),
        ("process_runs", "w", "superseded", 1),
        ("step_runs", "earlier", "superseded", 1),
        ("step_runs", "stray", "unknown_workspace", 1),
        ("step_runs", "w", "negative_duration", 1),
        ("step_runs", "w", "no_duration", 1),
        ("step_runs", "w", "no_start", 1),
        ("step_runs", "w", "ok", 1),
        ("step_runs", "w", "orphan_step", 1),
    ]
    validated_table = store.table("checked_step_runs", "verdict")
    assert values(validated_table.read_partition(history.VALID), "id") == [1]
    assert values(validated_table.read_partition("orphan_step"), "id") == [3]


def test_run_log_is_append_only_and_continues_numbering(make_tables, store):
    def append(*process_runs):
        tables = make_tables(process_runs=process_runs)
        metered_df = runs.meter_process_runs(tables.process_runs, tables.step_runs)
        log_df = loading.append_run_log(
            history.select_loggable_runs(metered_df), tables, store
        )
        return collect_by_key(log_df, "run_uuid", "run_number")

    def read_part_files():
        return {file: file.read_bytes() for file in Path(store.root).rglob("part-*")}

    assert append(run("b"), run("a"), run("x", process=None)) == {
        "a": 1,
        "b": 2,
        "x": 1,
    }
    initial_files = read_part_files()
    batch = [
        run("b"),
        run("late", "2023-01-01"),
        run("y", process=None),
        run("unstarted", None),
    ]
    assert (
        append(*batch) == append(*batch) == {"a": 1, "b": 2, "late": 3, "x": 1, "y": 2}
    )
    assert initial_files.items() <= read_part_files().items()
