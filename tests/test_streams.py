"""Tests for streaming jobs: late data, corrections and recovery from mid-batch failures."""

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from minutebook.sinks.table import Table
from minutebook.sources import listings
from minutebook.sources.tables import read_table_stream
from minutebook.streaming.dimension import DimensionUpserter
from minutebook.streaming.outbox import InvoiceOutbox
from minutebook.streaming.runs import RunUpserter, RunMinutesAggregator
from minutebook.streaming.usage import AllowanceAlerts, DailyUsage
from tests.support.compare import collect_by_key, rows, values
from tests.support.files import write_rows
from tests.support.records import (
    make_assistant_run,
    make_catalogue_page,
    client,
    contract,
    invoice,
    make_response,
    run,
    step,
)

EARLIER, LATER = "2024-02-15", "2024-03-15"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per table and runs a streaming query on the new data.

    Each file's modification time is a month before the previous file's, simulating a file
    moved in from an archive.
    """
    file_counter = count()

    def write_and_process(start_query, **rows_by_table):
        streams = []
        for table, new_rows in rows_by_table.items():
            file_index = next(file_counter)
            file = tmp_path / table / f"{file_index}.parquet"
            write_rows(file, table, new_rows)
            mtime = (datetime.now() - timedelta(days=30 * file_index)).timestamp()
            os.utime(file, (mtime, mtime))
            streams.append(read_table_stream(spark, table, str(tmp_path / table)))
        assert start_query(*streams).awaitTermination(timeout=300)

    return write_and_process


def test_upsert_ignores_late_arriving_stale_record(deliver, store):
    upserter = RunUpserter(store)
    deliver(upserter.start, process_runs=[run("a", state="new"), run("b"), run("b")])
    deliver(
        upserter.start,
        process_runs=[
            run("a", None, fetched=LATER),
            run("b", state="new", fetched=EARLIER),
        ],
    )
    assert collect_by_key(upserter.runs(), "id", "state") == {
        "a": "completed",
        "b": "completed",
    }


def test_small_batch_does_not_read_or_rewrite_other_month_partitions(deliver, store):
    aggregator = RunMinutesAggregator(store)
    old_step = step(1, "old", 60.0, "2023-10-05")
    deliver(
        aggregator.start, process_runs=[run("old", "2023-10-05")], step_runs=[old_step]
    )

    # Deliberately corrupt the October files so that any read of that partition fails.
    october_files = {
        file: file.read_bytes()
        for file in Path(store.root).rglob("month=2023-10/part-*")
    }
    for file in october_files:
        file.write_bytes(b"unreadable")
    deliver(
        aggregator.start, process_runs=[run("new")], step_runs=[step(2, "new", 61.0)]
    )
    assert (
        set(Path(store.root).rglob("month=2023-10/part-*")) == october_files.keys()
        and october_files
    )

    for file, content in october_files.items():
        file.write_bytes(content)
    assert collect_by_key(aggregator.process_minutes(), "month", "minutes") == {
        "2023-10": 1,
        "2024-01": 2,
    }


def test_step_changes_logged_twice_are_counted_once(deliver, store, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    aggregator = RunMinutesAggregator(store)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Table, "replace_partitions", raise_storage_error)
        deliver(
            aggregator.start, process_runs=[run("r")], step_runs=[step(1, "r", 61.0)]
        )
    deliver(aggregator.start, process_runs=[], step_runs=[])
    assert rows(aggregator.process_minutes(), "runs", "steps", "minutes") == [(1, 1, 2)]


@pytest.mark.parametrize("stored", [False, True])
def test_failure_before_or_after_append_counts_steps_once(
    deliver, store, monkeypatch, stored
):
    original_append = Table.append

    def failing_append(*args):
        if stored:
            original_append(*args)
        raise OSError("storage is gone")

    aggregator = RunMinutesAggregator(store)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Table, "append", failing_append)
        deliver(
            aggregator.start, process_runs=[run("r")], step_runs=[step(1, "r", 61.0)]
        )
    deliver(aggregator.start, process_runs=[], step_runs=[])
    assert rows(aggregator.process_minutes(), "runs", "steps", "minutes") == [(1, 1, 2)]


def test_new_and_corrected_steps_do_not_rewrite_stored_steps(deliver, store):
    aggregator = RunMinutesAggregator(store)
    steps_table = store.table("run_minutes_steps")
    deliver(
        aggregator.start,
        process_runs=[run("r")],
        step_runs=[step(1, "x", 1.0, fetched=EARLIER)],
    )
    initial_dirs = set(steps_table.live_folders())
    deliver(
        aggregator.start,
        process_runs=[],
        step_runs=[step(1, "r", 600.0), step(2, "r", 1.0)],
    )
    deliver(
        aggregator.start, process_runs=[], step_runs=[step(1, "r", 61.0, fetched=LATER)]
    )
    assert initial_dirs < set(steps_table.live_folders())
    assert rows(aggregator.process_minutes(), "runs", "steps", "minutes") == [(1, 2, 3)]
    assert aggregator.waiting_steps().isEmpty()


def test_steps_are_buffered_until_run_arrives_and_reaggregated_on_run_update(
    deliver, store
):
    aggregator = RunMinutesAggregator(store)
    deliver(
        aggregator.start,
        process_runs=[],
        step_runs=[step(1, "r", 61.0), step(2, "other", 1.0)],
    )
    assert aggregator.process_minutes().isEmpty()
    assert values(aggregator.waiting_steps(), "id") == [1, 2]

    deliver(aggregator.start, process_runs=[run("r")], step_runs=[])
    assert rows(aggregator.process_minutes()) == [("w", "Payroll", "2024-01", 1, 1, 2)]
    assert values(aggregator.waiting_steps(), "id") == [2]

    deliver(
        aggregator.start,
        process_runs=[run("r", "2024-02-01", process=None, fetched=LATER)],
        step_runs=[
            step(1, "r", 900.0, fetched=EARLIER),
            step(2, "r", 1.0, fetched=LATER),
        ],
    )
    assert rows(aggregator.process_minutes()) == [("w", "", "2024-02", 1, 2, 3)]
    assert aggregator.waiting_steps().isEmpty()


@pytest.mark.parametrize("failing_table", ["live_usage_days", "live_usage_months"])
def test_interrupted_batch_completes_on_restart_without_double_counting(
    deliver, make_tables, store, monkeypatch, failing_table
):
    usage = DailyUsage(store, make_tables(client_orgs=[client("10001")]).client_orgs)
    deliver(
        usage.start,
        step_runs=[step(1, "r", 600.0)],
        assistant_runs=[make_assistant_run("a", 1.0)],
    )
    december_dirs = set(Path(store.root).rglob("month=2023-12"))

    original_replace_partitions = Table.replace_partitions

    def fail_for_one_table(table, *args):
        if table.folder.path == store.path(failing_table):
            raise OSError("storage is gone")
        original_replace_partitions(table, *args)

    corrected_steps = [
        step(1, "r", 61.0, "2024-01-11", fetched=LATER),
        step(2, "r", None, "2024-01-11"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Table, "replace_partitions", fail_for_one_table)
        deliver(usage.start, step_runs=corrected_steps, assistant_runs=[])

    deliver(usage.start, step_runs=[], assistant_runs=[])
    assert rows(usage.daily()) == [
        ("10001", date(2023, 12, 10), 1, 0, 1),
        ("10001", date(2024, 1, 11), 2, 2, 0),
    ]
    assert rows(usage.monthly()) == [
        ("10001", "2023-12", 1, 0, 1),
        ("10001", "2024-01", 2, 2, 0),
    ]
    assert set(Path(store.root).rglob("month=2023-12")) == december_dirs


def test_late_rows_update_alert_and_corrections_retract_it(deliver, make_tables, store):
    tables = make_tables(
        client_orgs=[client("10001"), client("no account")],
        crm_accounts=[contract("10001", included="10")],
    )
    alerts = AllowanceAlerts(store, tables.client_orgs, tables.crm_accounts)

    def ingest_and_get_alerts(*steps):
        deliver(alerts.start, step_runs=steps, assistant_runs=[])
        return rows(
            alerts.alerts(), "crossed_on", "minutes_at_crossing", "month_minutes"
        )

    initial_alerts = ingest_and_get_alerts(
        step(1, "r", 600.0, "2024-01-10"), step(2, "r", 60.0, "2024-01-20")
    )
    assert initial_alerts == [(date(2024, 1, 20), 11, 11)]
    assert ingest_and_get_alerts(step(3, "r", 120.0, "2024-01-05")) == [
        (date(2024, 1, 10), 12, 13)
    ]
    assert ingest_and_get_alerts(step(1, "r", 420.0, "2024-01-10", fetched=LATER)) == []


def test_dimension_upsert_uses_latest_response_regardless_of_read_order(
    deliver, make_tables, store
):
    tables = make_tables(
        client_orgs=[client("10001"), client("10002"), client("10003", has_key=False)],
        dim_processes=[
            {"process_id": key, "process_name": "Stored"} for key in ("p", "retired")
        ],
    )
    older_page = make_response(
        "processes", "w", make_catalogue_page({"p": "Older", "q": "Only"})
    )
    newer_page = make_response(
        "assistants", "w", make_catalogue_page({"p": "Newer"}, has_more=True)
    )
    unmatched_page = make_response(
        "processes", "no client", make_catalogue_page({"p": "Foreign"})
    )
    upserter = DimensionUpserter(
        store, tables.client_orgs, listings.workspaces(tables.api_responses)
    )

    for pages in (
        [newer_page, make_response("processes", "w", "{")],
        [older_page, unmatched_page],
    ):
        deliver(
            lambda stream: upserter.start(stream, tables.dim_processes),
            api_responses=pages,
        )
    assert rows(
        upserter.dimension(), "process_id", "process_name", "client_number"
    ) == [
        ("p", "Newer", "10002"),
        ("q", "Only", "10002"),
        ("retired", "Stored", None),
    ]
    assert values(upserter.quarantined(), "reason") == ["invalid_json"]


@pytest.mark.parametrize("ids_may_repeat", [False, True])
def test_invoice_is_queued_once_even_if_backdated(deliver, store, ids_may_repeat):
    outbox = InvoiceOutbox(store, ["Exempt"], ids_may_repeat)
    refund = invoice("refund", "-5")
    late_invoice = invoice("late", name=None, created="2024-02-20 23:00")
    deliver(
        outbox.start,
        invoices=[refund, invoice("zero", "0"), invoice("undated", dated=None)],
    )
    duplicates = [refund] if ids_may_repeat else []
    deliver(
        outbox.start,
        invoices=[*duplicates, late_invoice, invoice("exempt", name="Exempt")],
    )
    assert rows(outbox.queued()) == [
        ("late", "Unknown", 100, date(2024, 2, 20), True),
        ("refund", "Acme", -5, date(2024, 2, 1), False),
    ]
    hold_reasons = collect_by_key(outbox.held_back(), "id", "held")
    assert hold_reasons == {"zero": "Zero Amount", "exempt": "Excluded - Do Not Send"}
