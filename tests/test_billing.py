"""Tests for the monthly billing job: outcomes, documents, write flags and resuming stopped runs."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from minutebook.jobs import billing, counters
from minutebook.jobs.client_files import ALL_TABLES
from minutebook.operators import crm, reports
from minutebook.plans import billing as plans
from minutebook.plans.example import ALL_WRITES, BILLING
from minutebook.settings import BillingSettings, ClientRange, WriteFlags
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables
from minutebook.sources.usage_files import MissingUsageFile
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import (
    account,
    make_assistant_run,
    client,
    contract,
    make_customer,
    field,
    run,
    step,
    make_usage_line,
)

PERIOD = "2024-01"
ONLY_INVOICES = WriteFlags(invoices=True)
TRIAL_CLIENT_RANGE = ClientRange(10_001, 10_002)


@pytest.fixture
def firm(make_tables):
    """Table factory with three clients: one billable, one with no contract, one with no API key."""

    def build_tables(minutes="103", lifetime="500"):
        fields = [
            field("Service Type", "0", ["Managed Service"]),
            field("Type", "1", ["Client", "Client (Maintenance)"]),
            field("Runtime Lifetime", lifetime),
        ]
        return make_tables(
            client_orgs=[
                client("10001"),
                client("10002"),
                client("10003", has_key=False),
            ],
            usage_exports=[make_usage_line(minutes)] if minutes else [],
            crm_accounts=[contract("10001", *fields, price="0.125", bill_day="31")],
            accounting_customers=[make_customer("c", "10001 - Acme")],
            process_runs=[run("r")],
            step_runs=[step(1, "r", 61.0)],
        )

    return build_tables


def list_stored_tables(store):
    table_names = (table_dir.name for table_dir in Path(store.root).glob("*"))
    return {name for name in table_names if store.has_period(name, PERIOD)}


def test_client_errors_are_recorded_without_blocking_other_clients(make_tables):
    client_numbers = [str(number) for number in range(10_001, 10_008)]
    tables = make_tables(
        client_orgs=[client(number, organization=number) for number in client_numbers],
        usage_exports=[
            make_usage_line("100", "10001"),
            make_usage_line("999999999", "10007"),
        ],
        crm_accounts=[
            *map(contract, ["10001", "10002", "10005", "10006"]),
            contract("10004", bill_day="soon"),
            contract("10007", price="999999999"),
        ],
        accounting_customers=[
            *(make_customer(number, number) for number in ["10001", "10002", "10007"]),
            make_customer("c", "10006", email=None),
        ],
    )
    bills_df = billing.bills(tables, BILLING)
    assert collect_by_key(
        bills_df, "client_number", "outcome", "due_date", "total_amount"
    ) == {
        "10001": ("invoiced", date(2024, 3, 5), 1000),
        "10002": ("invoiced", date(2024, 2, 5), 1000),
        "10003": ("no_contract", None, None),
        "10004": ("bad_bill_day", None, None),
        "10005": ("no_customer", None, None),
        "10006": ("no_email", None, None),
        "10007": ("amount_too_large", None, None),
    }


def test_invoice_flag_writes_invoices_attachments_and_rejects(firm, store):
    billing.run_billing(firm(), store, BILLING, ONLY_INVOICES)

    (invoice_file,) = Path(store.path(billing.INVOICES)).rglob("part-*.json")
    fee_line = {
        "DetailType": "SalesItemLineDetail",
        "Amount": 1000,
        "Description": "Managed Automation Maintenance for the period from "
        "February 29, 2024 to March 28, 2024.",
        "SalesItemLineDetail": {
            "ItemRef": {"value": "11", "name": "Managed Automation Services"}
        },
    }
    overage_line = {
        "DetailType": "SalesItemLineDetail",
        "Amount": 0.38,
        "Description": "Runtime Overage for January 2024",
        "SalesItemLineDetail": {
            "ItemRef": {"value": "1010000001", "name": "Runtime Overage Minutes"},
            "UnitPrice": 0.125,
            "Qty": 3,
        },
    }
    assert json.loads(invoice_file.read_text()) == {
        "client_number": "10001",
        "invoice": {
            "AllowIPNPayment": True,
            "AllowOnlineCreditCardPayment": False,
            "AllowOnlineACHPayment": True,
            "TxnDate": "2024-02-29",
            "DueDate": "2024-03-29",
            "Line": [fee_line, overage_line],
            "CustomerRef": {"value": "c"},
            "BillEmail": {"Address": "billing@acme.example"},
            "SalesTermRef": {"value": "1"},
        },
    }
    attachments_df = store.read(billing.ATTACHMENTS)
    assert collect_by_key(attachments_df, "report", "file_name") == {
        "10001_runtime_report_2024-01": "Runtime Detail.xlsx"
    }
    assert rows(store.read_period(billing.REJECTS, PERIOD)) == [
        ("10002", "rejected", "no_contract"),
        ("10003", "skipped", "no_api_key"),
    ]


@pytest.mark.parametrize(
    ("switch", "own_tables"),
    [
        ("invoices", {billing.INVOICES, billing.ATTACHMENTS}),
        ("files", set(ALL_TABLES)),
        ("crm", {counters.TOTALS, counters.UPDATES, counters.ACCOUNTS}),
    ],
)
def test_each_write_flag_enables_only_its_own_tables(firm, store, switch, own_tables):
    billing.run_billing(firm(), store, BILLING, WriteFlags(**{switch: True}))
    assert list_stored_tables(store) == {billing.BILLS, billing.REJECTS, *own_tables}


def test_writes_nothing_on_dry_run_or_missing_usage_file(firm, store):
    assert billing.run_billing(firm(), store, BILLING).count() == 2
    with pytest.raises(MissingUsageFile):
        billing.run_billing(firm(minutes=None), store, BILLING, ALL_WRITES)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("writes_before_stop", [1, 4])
def test_restart_resumes_interrupted_run_despite_changed_inputs(
    firm, store, writes_before_stop
):
    write_flags = WriteFlags(invoices=True, crm=True)
    write_counter = count()
    with pytest.raises(billing.StopRequestedError):
        billing.run_billing(
            firm(),
            store,
            BILLING,
            write_flags,
            should_stop=lambda: next(write_counter) >= writes_before_stop,
        )
    assert len(list_stored_tables(store) - {counters.UPDATES}) == writes_before_stop

    next_day_settings = replace(BILLING, invoice_month=date(2024, 2, 2))
    billing.run_billing(firm(minutes="9000"), store, next_day_settings, write_flags)
    assert rows(billing.read_totals(store, PERIOD)) == [
        ("10001", 1, Decimal("1000.38"), 603)
    ]

    paths_before_rerun = set(Path(store.root).rglob("*"))
    billing.run_billing(firm(), store, BILLING, write_flags)
    assert set(Path(store.root).rglob("*")) == paths_before_rerun


def test_rejects_changed_settings_for_already_billed_clients(firm, store):
    billing.run_billing(
        firm(), store, replace(BILLING, clients=ClientRange(10_002)), ONLY_INVOICES
    )
    changed_settings = replace(BILLING, net_terms_clients=())
    with pytest.raises(billing.SettingsMismatchError):
        billing.run_billing(firm(), store, changed_settings, ONLY_INVOICES)
    billing.run_billing(
        firm(),
        store,
        replace(changed_settings, clients=TRIAL_CLIENT_RANGE),
        ONLY_INVOICES,
    )


def test_sequential_overlapping_batches_match_single_run(spark, firm, store, tmp_path):
    tables = firm()
    single_run_store = Store(spark, tmp_path / "whole")
    billing.run_billing(tables, single_run_store, BILLING, ALL_WRITES)
    for batch in (
        ClientRange(20_000, 20_001),
        ClientRange(10_002, 10_003),
        ClientRange(),
    ):
        billing.run_billing(tables, store, replace(BILLING, clients=batch), ALL_WRITES)
    assert list_stored_tables(store) == list_stored_tables(single_run_store)
    for name in list_stored_tables(single_run_store):
        assert rows(store.read(name)) == rows(single_run_store.read(name)), name


def test_redo_with_different_flags_clears_stale_rows_and_preserves_other_clients(
    firm, store
):
    billing.run_billing(firm(minutes="9000"), store, BILLING, ALL_WRITES)
    trial_settings = replace(BILLING, clients=TRIAL_CLIENT_RANGE)
    billing.run_billing(firm(), store, trial_settings, WriteFlags(crm=True), redo=True)
    for name in (billing.INVOICES, billing.ATTACHMENTS, *ALL_TABLES):
        assert "10001" not in values(store.read(name), "client_number")

    billing.run_billing(firm(), store, trial_settings, ONLY_INVOICES)
    totals_by_client = collect_by_key(
        store.read(billing.BILLS), "client_number", "total_minutes", "total_amount"
    )
    assert totals_by_client == {
        "10001": (103, Decimal("1000.38")),
        "10002": (9000, None),
    }
    assert rows(billing.read_totals(store, PERIOD)) == [
        ("10001", 1, Decimal("1000.38"), 603)
    ]
    assert values(store.read("run_data"), "client_number") == ["10002"]


def test_reports_account_missing_previous_month_counter_update(
    firm, make_tables, store
):
    tables, only_crm = firm(), WriteFlags(crm=True)
    billing.run_billing(tables, store, BILLING, only_crm)
    february_tables = make_tables(
        usage_exports=[make_usage_line("50", file="account-usage-2024-1.csv")]
    )
    february_settings = BillingSettings.for_run(date(2024, 3, 1))
    tables = tables.replacing(usage_exports=february_tables.usage_exports)
    billing.run_billing(tables, store, february_settings, only_crm)
    assert rows(store.read(counters.GAPS)) == [("10001", 500, 603, "2024-02")]


def test_amount_overflow_is_flagged_in_overage_backfill_and_alignment(
    spark, make_tables, store
):
    tables = make_tables(
        client_orgs=[client("10001"), client("10002")],
        usage_exports=[make_usage_line("999999999")],
        crm_accounts=[contract("10001", price="999999999")],
    )
    overage_df = plans.client_overage(spark, tables.data_dir)
    assert collect_by_key(overage_df, "client_number", "amount_too_large") == {
        "10001": True,
        "10002": False,
    }
    plans.billing_backfill(spark, tables.data_dir, store.root)
    plans.period_alignment_gap(spark, tables.data_dir, store.root)
    for name in ("billing_backfill_rejects", "alignment_gaps_rejects"):
        assert rows(store.read(name), "client_number", "reason") == [
            ("10001", "amount_too_large")
        ]


def test_interrupted_redo_clears_stale_invoice_and_does_not_double_count_minutes(
    firm, store
):
    write_flags = WriteFlags(invoices=True, crm=True)
    write_counter = count()
    billing.run_billing(firm(), store, BILLING, write_flags)

    corrected_tables = firm(minutes="108", lifetime="603")
    with pytest.raises(billing.StopRequestedError):
        billing.run_billing(
            corrected_tables,
            store,
            BILLING,
            write_flags,
            redo=True,
            should_stop=lambda: next(write_counter) >= 1,
        )
    assert not store.has_period(billing.INVOICES, PERIOD)

    billing.run_billing(corrected_tables, store, BILLING, write_flags)
    assert rows(billing.read_totals(store, PERIOD)) == [("10001", 1, 1001, 608)]
    assert values(store.read(counters.UPDATES), "new_value") == ["608"]


def test_write_back_updates_only_counters_and_is_idempotent(spark, make_tables, store):
    def make_accounts(lifetime, prior_month):
        fields = [
            field(crm.LIFETIME_FIELD, "overridden"),
            field(crm.LIFETIME_FIELD, lifetime),
            None,
            field(crm.PRIOR_MONTH_FIELD, prior_month),
        ]
        accounts = [
            account("10001", *fields),
            account("prospect", field(crm.LIFETIME_FIELD, "1")),
        ]
        return [
            record | {"id": "a", "list_order": index}
            for index, record in enumerate(accounts)
        ]

    tables = make_tables(
        client_orgs=[client("10001"), client("10002")],
        usage_exports=[make_usage_line("7")],
        crm_accounts=make_accounts("500.9", None),
    )
    dry_run_rows = rows(billing.write_back_usage(tables, store, BILLING))
    assert not Path(store.root).exists()

    for _ in range(2):
        assert (
            rows(billing.write_back_usage(tables, store, BILLING, update=True))
            == dry_run_rows
        )
        updated_df = store.read_period(counters.ACCOUNTS, PERIOD)
        assert rows(updated_df) == rows(
            make_tables(crm_accounts=make_accounts("507", "7")).crm_accounts
        )
        tables = Tables(spark, tables.data_dir, crm_accounts=updated_df)
    assert values(store.read("clients_without_account"), "client_number") == ["10002"]


def test_backfilling_one_period_preserves_other_periods(make_tables, store):
    def build_tables(minutes):
        usage_lines = [
            make_usage_line(minutes),
            make_usage_line(minutes, file="account-usage-2023-11.csv"),
        ]
        return make_tables(client_orgs=[client("10001")], usage_exports=usage_lines)

    billing.backfill(build_tables("10"), store)
    backfill_df = billing.backfill(build_tables("20"), store, periods=[PERIOD])
    assert collect_by_key(backfill_df, "period", "overage_amount") == {
        "2023-12": 5,
        PERIOD: 10,
    }


def test_small_client_range_filters_runs_before_metering(
    make_tables, store, monkeypatch
):
    earlier_fetch_date = "2024-01-11"
    tables = make_tables(
        client_orgs=[
            client("10001"),
            *(client(f"1000{n}", "other") for n in range(2, 6)),
        ],
        usage_exports=[make_usage_line("1")],
        process_runs=[
            run("came", workspace="other", fetched=earlier_fetch_date),
            run("came"),
            run("left", fetched=earlier_fetch_date),
            run("left", workspace="other"),
            run("foreign", workspace="other"),
        ],
        step_runs=[
            step(1, "came", 61.0, workspace="other"),
            step(2, "came", 600.0, fetched=earlier_fetch_date),
            step(2, "foreign", 600.0),
            step(3, "foreign", 600.0),
        ],
        assistant_runs=[
            make_assistant_run("own", 1.0),
            make_assistant_run("far", 1.0, workspace="other"),
        ],
    )
    metered_ids = []
    original_report_runs = reports.report_runs

    def spy_report_runs(*args):
        metered_ids.extend(set(values(df, "id")) for df in args[:3])
        return original_report_runs(*args)

    monkeypatch.setattr(reports, "report_runs", spy_report_runs)
    bills_df = billing.run_billing(
        tables, store, BILLING.for_batch(TRIAL_CLIENT_RANGE), WriteFlags(files=True)
    )
    assert metered_ids == [{"came", "left"}, {1, 2}, {"own"}]
    assert rows(bills_df, "total_minutes", "has_report") == [(2, True)]
    run_data_df = store.read_period("run_data", PERIOD)
    assert collect_by_key(run_data_df, "run_id", "runtime") == {"came": 2, "own": 1}
