"""Small, hand-calculated test cases for each rule in the audit and export queries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from minutebook.query import discover_queries
from tests.support.compare import rows
from tests.support.records import (
    account,
    make_assistant_run,
    client,
    contract,
    make_customer,
    field,
    invoice,
    item,
    make_letter_requests,
    make_response,
    run,
    step,
    make_usage_line,
)

OLD = "2024-01-12"


@pytest.fixture
def result(spark, make_tables):
    """Return a function that runs a named query on the given tables and returns sorted rows."""
    return lambda name, **tables: rows(
        discover_queries()[name](spark, make_tables(**tables).data_dir)
    )


def test_lifetime_usage_rounds_each_record_and_accumulates_across_idle_months(result):
    actual = result(
        "lifetime_usage",
        client_orgs=[
            client("a"),
            client("shares", has_key=False),
            client("idle", "other"),
        ],
        process_runs=[
            run("r", "2023-09-30 23:59:59.9", state="failed"),
            run("no steps", "2024-02-01"),
            run("no start", None),
            run("no client", workspace="stray"),
        ],
        step_runs=[
            *[step(1, "r", 1.0)] * 2,
            step(2, "r", 600.0, fetched=OLD),
            step(2, "r", 60.5),
            step(3, "r", None),
            step(4, "no start", 60.0),
        ],
        assistant_runs=[
            make_assistant_run("r", 600.0),
            make_assistant_run("untimed", None),
        ],
    )
    months = [("2023-09", 3, 0, 3), ("2023-12", 0, 10, 13), ("2024-02", 0, 0, 13)]
    assert actual == [
        (number, *month) for number in ("a", "shares") for month in months
    ]


def test_assistant_export_returns_latest_records_for_december_in_utc(result):
    actual = result(
        "assistant_export",
        client_orgs=[client("10001"), client("10000"), client("10002", has_key=False)],
        usage_exports=[
            make_usage_line("1", name="First"),
            make_usage_line("1", name="Another"),
        ],
        assistant_runs=[
            make_assistant_run("first", 60.5, "2023-12-01", state="failed"),
            make_assistant_run("last", None, "2023-12-31 23:59:59", assistant=None),
            make_assistant_run("too late", 1.0, "2023-12-31 23:59:59.001"),
            make_assistant_run("too early", 1.0, "2023-11-30 23:59:59"),
            make_assistant_run("moved", 1.0, fetched=OLD),
            make_assistant_run("moved", 1.0, "2024-01-05"),
        ],
    )
    assert {(row[0], *row[2:4]) for row in actual} == {("10001", "w", "First")}
    assert [(row[1], *row[4:]) for row in actual] == [
        ("first", "Helper", "Helper", "failed", datetime(2023, 12, 1), 60.5, 2),
        ("last", None, None, "completed", datetime(2023, 12, 31, 23, 59, 59), None, 0),
    ]


def test_usage_is_unbilled_unless_exactly_one_client_is_billable(result):
    workspaces = ["fine", "locked", "shared", "stray"]
    assert result(
        "unbilled_usage",
        client_orgs=[
            *(client(number, "fine") for number in ("10001", "T1")),
            *(client("10000", "locked"), client("10002", "locked", has_key=False)),
            *(client(number, "shared") for number in ("10003", "10004")),
        ],
        process_runs=[
            *(run(name, workspace=name) for name in workspaces),
            run("x", None),
        ],
        step_runs=[step(1, "shared", 61.0)],
        assistant_runs=[make_assistant_run("a", 1.0, "2024-01-31", workspace="shared")],
    ) == [
        ("locked", "2024-01", "not_billable", 0, 1, 0),
        ("shared", "2024-01", "shared", 2, 2, 3),
        ("stray", "2024-01", "no_client", 0, 1, 0),
    ]


def test_usage_reconciliation_full_outer_joins_exported_and_metered_minutes(result):
    assert result(
        "usage_reconciliation",
        usage_exports=[
            *(
                make_usage_line(minutes, process="equal")
                for minutes in ("1", "1", "1.5")
            ),
            make_usage_line("9", process="equal", file="account-usage-2024-0 (1).csv"),
            make_usage_line("5", process="differs"),
            make_usage_line("4", process="equal", file="account-usage-2023-11.csv"),
            make_usage_line("7", process=None),
        ],
        process_runs=[
            run(str(name), process=name) for name in ("equal", "differs", "Equal", None)
        ],
        step_runs=[
            step(1, "equal", 1.0),
            step(2, "equal", 1.0),
            step(3, "Equal", 180.0),
        ],
    ) == [
        ("Equal", "2024-01", None, 3, -3, "runs_only"),
        ("differs", "2024-01", 5, 0, 5, "differs"),
        ("equal", "2023-12", 4, None, 4, "export_only"),
        ("equal", "2024-01", 2, 2, 0, "equal"),
    ]


def test_process_activity_reports_status_and_failures_per_process(result):
    assert result(
        "process_activity",
        dim_processes=[
            {"process_id": key, "client_number": "1"} for key in ("busy", "new", "old")
        ],
        process_runs=[
            run("a", "2024-02-01", "busy", state="failed"),
            run("b", None, "busy", state="Failed"),
            run("c", "2024-01-31 23:59:59", "old"),
            run("d", process=None),
        ],
        step_runs=[step(1, "a", 61.0), step(2, "b", 1.0)],
        assistant_runs=[make_assistant_run("e", 1.0, None, "stray")],
    ) == [
        ("busy", "1", "active", 2, 3, 1, 2, datetime(2024, 2, 1)),
        ("new", "1", "never_run", 0, 0, 0, 0, None),
        ("old", "1", "idle", 1, 0, 0, 0, datetime(2024, 1, 31, 23, 59, 59)),
        ("stray", None, "unlisted", 1, 1, 0, 0, None),
    ]


def test_heavy_workspaces_counts_rows_including_duplicates_by_fetch_month(result):
    row_counts = {"huge": 995, "heavy": 4, "light": 1}
    steps = [
        step(1, "r", 1.0, workspace=name)
        for name, n in row_counts.items()
        for _ in range(n)
    ]
    steps.append(step(2, "r", 1.0, workspace="light", fetched="2024-02-29 23:59:59"))
    assert result("heavy_workspaces", step_runs=steps) == [
        ("2024-02", "light", 1, 1),
        ("2024-03", "heavy", 1000, 4),
        ("2024-03", "huge", 1000, 995),
    ]


def test_each_kind_of_master_data_gap_is_found_and_counted(result):
    assert result(
        "master_data_gaps",
        client_orgs=[client("10001"), client("10002", has_key=False)],
        crm_accounts=[
            *map(account, ["10001", "7", None]),
            account("7", field("Account #", "7")),
        ],
        accounting_customers=[
            make_customer("c", "100015 - Longer"),
            make_customer("d", " 10002"),
        ],
        usage_exports=[
            make_usage_line("1", name, file="any") for name in ("o", "O", "O", None)
        ],
        invoices=[invoice(f"to {key}", customer_id=key) for key in ("c", "gone", None)],
    ) == [
        ("account_without_client", "7", 2),
        ("client_without_account", "10002", 1),
        ("client_without_customer", "10002", 1),
        ("client_without_key", "10002", 1),
        ("invoice_without_customer", "to None", 1),
        ("invoice_without_customer", "to gone", 1),
        ("usage_without_client", "O", 2),
    ]


def test_invoice_reconciliation_compares_bills_with_invoices_booked_on_same_date(
    result,
):
    booked = {"10001": [], "10002": ["1000", None], "10003": ["1000"], "10004": [None]}
    booked["10005"] = ["1000.01"]
    actual = result(
        "invoice_reconciliation",
        client_orgs=[*map(client, booked), client("10006")],
        crm_accounts=list(map(contract, booked)),
        accounting_customers=[make_customer(number, number) for number in booked],
        usage_exports=[make_usage_line("1")],
        invoices=[invoice("other day", "1000", "2024-02-06", "10001")]
        + [
            invoice(f"{n} {t}", t, "2024-02-05", n)
            for n, totals in booked.items()
            for t in totals
        ],
    )
    assert [row[4:] for row in actual] == [
        (0, 0, -1000, "not_booked"),
        (2, 1000, 0, "several"),
        (1, 1000, 0, "equal"),
        (1, 0, -1000, "underbilled"),
        (1, Decimal("1000.01"), Decimal("0.01"), "overbilled"),
    ]


def test_period_alignment_can_reduce_charge_or_leave_it_unchanged(result):
    assert result(
        "period_alignment_gap",
        client_orgs=[client("10001"), client("10002", "idle")],
        crm_accounts=[contract("10001", price="0.125")],
        usage_exports=[make_usage_line("100")],
        assistant_runs=[
            make_assistant_run("december", 180.0),
            make_assistant_run("january", 1.0, "2024-01-31 23:59:59.5"),
            make_assistant_run("february", 600.0, "2024-02-01"),
        ],
    ) == [
        ("10001", 103, 101, Decimal("0.38"), Decimal("0.13"), Decimal("-0.25")),
        ("10002", 100, 100, 50, 50, 0),
    ]


def test_report_invoice_gap_compares_latest_report_month_with_invoice(result):
    assert result(
        "report_invoice_gap",
        client_orgs=[client("10001"), client("10002", "no runs"), client("10003")],
        crm_accounts=[contract("10001"), contract("10002")],
        accounting_customers=[make_customer("c", "10001"), make_customer("d", "10002")],
        usage_exports=[make_usage_line("104")],
        process_runs=[run("december", "2023-12-10"), run("january")],
        step_runs=[step(1, "december", 9e4), step(2, "january", 112 * 60.0)],
    ) == [("10001", "2024-01", 104, 112, 1, 3, 2)]


def test_due_invoices_are_unsent_unless_latest_response_succeeded(result):
    responses = [("sent", 503), ("sent", 200), ("failed", 200), ("failed", 400)]
    assert result(
        "unsent_invoices",
        invoices=[
            *map(invoice, ["sent", "failed"]),
            invoice("late", dated="2023-11-05", name=None),
            invoice("zero", "0"),
            invoice("template", dated=None),
            invoice("excluded", name="10003 - ostrevane payroll"),
        ],
        api_responses=[
            make_response("invoice-send", key, None, status=code)
            for key, code in responses
        ],
    ) == [
        ("failed", "Acme", date(2024, 2, 1), 100, "Error: 400", False),
        ("late", "Unknown", date(2023, 11, 5), 100, "Not Sent", True),
    ]


def test_cc_addresses_come_from_last_field_trimmed_and_in_order(result):
    cc_fields = [
        field("Billing CC", text) for text in ("overridden", "\tb@x ,, B@x\n,b@x, no")
    ]
    accounts = [
        account("1", *cc_fields),
        account("2", field("Billing CC", " , ")),
        account("3"),
    ]
    actual = result("billing_recipients", crm_accounts=accounts)
    assert {row[0:3:2] for row in actual} == {
        (accounts[0]["list_order"], accounts[0]["id"])
    }
    assert [(row[1], *row[3:]) for row in actual] == [
        (1, "b@x", False),
        (2, "B@x", False),
        (3, "b@x", True),
        (4, "no", False),
    ]


def test_crm_folder_lists_uses_latest_valid_response_and_counts_current_tasks(result):
    lists = [{"id": "l", "name": "Due"}, {"name": "No id"}, {"id": "l"}]
    tasks = [
        {"id": "a", "status": "closed"},
        {"id": "a"},
        {"id": "b", "status": "closed"},
    ]
    assert result(
        "crm_folder_lists",
        api_responses=[
            make_response("folder", "f", {"name": "Old", "lists": [{"id": "gone"}]}),
            make_response("folder", "f", {"name": "New", "lists": lists}),
            make_response("folder", "f", "{"),
            make_response("folder", "bare", {"name": "Bare"}),
            make_response(
                "tasks", "l", {"tasks": [*tasks, {"id": "c", "status": "Closed"}]}
            ),
        ],
    ) == [
        ("f", 0, "New", "l", "Due", 2, 1),
        ("f", 1, "New", None, "No id", 0, 0),
        ("f", 2, "New", "l", None, 2, 1),
    ]


def test_daily_invoice_summary_counts_all_invoices_and_formats_total(result):
    same_day_invoices = [invoice(str(total), total) for total in ("1234.5", "0", None)]
    other_invoices = [
        invoice("refund", "-0.5", "2024-02-02"),
        invoice("template", dated=None),
    ]
    assert result(
        "daily_invoice_summary", invoices=same_day_invoices + other_invoices
    ) == [
        (
            date(2024, 2, 1),
            3,
            1234.5,
            "1,234.50",
            "<p>3 invoices, 1,234.50 in all.</p>",
        ),
        (date(2024, 2, 2), 1, -0.5, "-0.50", "<p>1 invoices, -0.50 in all.</p>"),
    ]


def test_column_width_is_max_cell_or_header_length_plus_two(result):
    assert result(
        "report_column_widths",
        client_orgs=[client("10001"), client("10002", "bare"), client("10003", "idle")],
        process_runs=[
            run("a", process="😀\n" * 150),
            run("b", process=None, workspace="bare"),
        ],
        step_runs=[step(1, "a", -6e8)],
    ) == [
        *[("10001", "Date", 12), ("10001", "Process", 302), ("10001", "Runtime", 11)],
        *[("10002", "Date", 12), ("10002", "Process", 9), ("10002", "Runtime", 9)],
    ]


def test_target_folder_lookup_resolves_path_or_reports_first_missing_level(result):
    paths = ["S/D/F", "X/D/F", "S/X/F", "S/D/a file", "S/D/twin/F", "S/D"]
    tree = [
        item("s", "site", "S"),
        item("d", "drive", "D", "s"),
        item("x", "file", "a file", "d"),
    ]
    tree += [
        item(key, "folder", name, "d")
        for key, name in zip("fgh", ["F", "twin", "twin"])
    ]
    requests = {
        str(number): {"TargetFolder": path} for number, path in enumerate(paths)
    }
    responses = [make_letter_requests(untargeted={}, **requests)]
    actual = result("target_folder_lookup", drive_items=tree, api_responses=responses)
    errors = ["no_site", "no_drive", "no_folder", "ambiguous", "bad_path"]
    assert [row[3:] for row in actual] == [
        ("found", "f"),
        *((error, None) for error in errors),
    ]


def test_usage_restatement_distinguishes_added_removed_and_changed_runs(result):
    at_cutoff = {"fetched": "2024-02-04 10:00"}
    after_cutoff = {"fetched": "2024-02-04 10:00:00.000001"}
    assert result(
        "usage_restatement",
        process_runs=[
            *(run(key, **at_cutoff) for key in ("same", "changed", "moved")),
            run("moved", "2024-02-02", **after_cutoff),
        ],
        step_runs=[
            step(1, "changed", 60.0, **at_cutoff),
            step(1, "changed", 180.0, **after_cutoff),
            step(2, "moved", 600.0, **at_cutoff),
        ],
        assistant_runs=[
            make_assistant_run("same", 6000.0, "2024-01-10", **after_cutoff)
        ],
    ) == [("w", "2024-01", 11, 103, 92, 1, 1, 1), ("w", "2024-02", 10, 10, 0, 0, 0, 0)]


def test_task_lookup_matches_open_tasks_across_lists_and_keeps_unmatched_rows(result):
    statuses = {"moved": "open", "lost": None, "done": "closed"}
    previous_tasks = [{"id": key, "status": status} for key, status in statuses.items()]
    current_tasks = [
        {"id": key, "name": "Now", "status": "closed"}
        for key in ("moved", "done", "Lost")
    ]
    assert result(
        "task_lookup",
        api_responses=[
            make_response(
                "tasks", "new list", {"tasks": current_tasks}, fetched="2024-02-01"
            ),
            make_response(
                "tasks",
                "old list",
                {"tasks": previous_tasks},
                fetched="2024-01-31 23:59:59.9",
            ),
        ],
    ) == [
        ("lost", None, False, None, None, None),
        ("moved", "open", True, "new list", "Now", "closed"),
    ]


def test_queries_handle_extreme_step_duration(result):
    tables = {
        "process_runs": [run("r")],
        "step_runs": [step(1, "r", 6e15), step(2, "r", 30.0, "2024-02-10")],
    }
    minutes = 10**14 + 1
    expected_uplift = ("w", "2024-01", 1, 6 * 10**15 + 30, minutes, minutes, 0)
    assert result("rounding_uplift", **tables) == [expected_uplift]
    assert result("peak_concurrency", **tables) == [("w", 2, 2, datetime(2024, 2, 10))]
