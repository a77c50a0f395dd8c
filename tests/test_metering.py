"""Tests for client selection, billable minutes and contract terms."""

from datetime import date
from decimal import Decimal

import pytest

from minutebook.operators import clients, crm, metering, runs
from minutebook.periods import BillingPeriod
from minutebook.settings import ClientRange
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import (
    account,
    make_assistant_run,
    client,
    field,
    run,
    step,
    make_usage_line,
)

JANUARY = date(2024, 1, 1)


def billed(tables, period=BillingPeriod(JANUARY)):
    return metering.billed_minutes(
        tables.client_orgs, tables.usage_exports, tables.assistant_runs, period
    )


def test_screen_clients_reports_first_exclusion_reason(make_tables):
    expected = {
        "T100": "bad_number",
        "10001 ": "bad_number",
        "9999": "out_of_range",
        "20030": "out_of_range",
        "10000": "own",
        "010000": "selected",
        "20029": "selected",
    }
    tables = make_tables(
        client_orgs=[*map(client, expected), client("10002", has_key=False)]
    )
    screened_df = clients.screen_clients(
        tables.client_orgs, ClientRange(10_000, 20_030)
    )
    assert collect_by_key(screened_df, "client_number", "verdict") == expected | {
        "10002": "no_api_key"
    }


def test_metering_uses_latest_step_versions_and_rounds_up_per_step(make_tables):
    tables = make_tables(
        process_runs=[run("a"), run("a"), run("b"), run("no steps")],
        step_runs=[
            *[step(1, "a", 61.0)] * 2,
            step(2, "a", 61.0),
            step(3, "a", 600.0, fetched="2024-01-11"),
            step(3, "a", None),
            step(4, "a", 600.0, fetched="2024-01-11"),
            step(4, "b", -70.0),
            step(5, "unknown run", 60.0),
        ],
    )
    metered_df = runs.meter_process_runs(tables.process_runs, tables.step_runs)
    assert collect_by_key(
        metered_df, "run_id", "step_count", "timed_steps", "minutes"
    ) == {
        "a": (3, 2, 4),
        "b": (1, 1, -1),
        "no steps": (0, 0, 0),
    }


@pytest.mark.parametrize(
    ("period", "minutes"),
    [
        (BillingPeriod(JANUARY), 2 + 4),
        (BillingPeriod(JANUARY, closed_end=False), 2 + 4 + 8),
        (BillingPeriod(JANUARY, aligned=True), 16),
    ],
    ids=["month before", "with its last fraction of a second", "same month"],
)
def test_assistant_runs_are_filtered_by_billing_period(make_tables, period, minutes):
    tables = make_tables(
        client_orgs=[client("10001")],
        assistant_runs=[
            make_assistant_run("a", 1 * 60.0, "2023-11-30 23:59:59.999"),
            make_assistant_run("b", 2 * 60.0, "2023-12-01", state="failed"),
            make_assistant_run("c", 4 * 60.0, "2023-12-31 23:59:59"),
            make_assistant_run("d", 8 * 60.0, "2023-12-31 23:59:59.5"),
            make_assistant_run("e", 16 * 60.0, "2024-01-01"),
            make_assistant_run("f", None),
        ],
    )
    assert values(billed(tables, period), "assistant_minutes") == [minutes]


def test_latest_run_version_determines_billing_month(make_tables):
    tables = make_tables(
        client_orgs=[client("10001")],
        assistant_runs=[
            make_assistant_run("moved out", 600.0, "2023-12-10", fetched="2023-12-11"),
            make_assistant_run("moved out", 600.0, "2023-11-10"),
            make_assistant_run("moved in", 600.0, None, fetched="2023-10-01"),
            make_assistant_run("moved in", 61.0, "2023-12-10"),
            make_assistant_run(
                "fetched by a slow clock", 1.0, "2023-12-10", fetched="2023-11-01"
            ),
        ],
    )
    assert values(billed(tables), "assistant_minutes") == [3]


def test_clients_sharing_an_organization_are_each_billed_its_period_usage(make_tables):
    tables = make_tables(
        client_orgs=[
            client("10001"),
            client("10002"),
            client("10003", organization=None),
        ],
        usage_exports=[
            make_usage_line("n/a", name="First spelling"),
            *(make_usage_line("10") for _ in range(2)),
            make_usage_line("100", file="account-usage-2024-1.csv"),
            make_usage_line("1000", organization=None),
        ],
    )
    assert collect_by_key(
        billed(tables), "client_number", "organization_name", "total_minutes"
    ) == {
        "10001": ("First spelling", 20),
        "10002": ("First spelling", 20),
        "10003": ("", 0),
    }


def test_default_rate_applies_only_when_field_is_missing(make_tables):
    tables = make_tables(
        client_orgs=[
            client(name) for name in ("absent", "empty", "twice", "no account")
        ],
        crm_accounts=[
            account("absent"),
            account("absent", field("Consumption Rate", "9")),
            account("empty", field("Consumption Rate", None)),
            account(
                "twice",
                field("Consumption Rate", "9"),
                field("Consumption Rate", "0.125"),
            ),
        ],
    )
    terms_df = crm.with_contract_terms(tables.client_orgs, tables.crm_accounts)
    assert collect_by_key(terms_df, "client_number", "consumption_rate") == {
        "absent": Decimal("0.5"),
        "empty": 0,
        "twice": Decimal("0.125"),
        "no account": Decimal("0.5"),
    }


def test_dropdown_value_is_resolved_by_option_index(make_tables):
    expected = {"0": "Client", "01": "Partner", "2": None, "-1": None, "9" * 20: None}
    tables = make_tables(
        client_orgs=[client(index) for index in expected],
        crm_accounts=[
            account(i, field("Type", i, ["Client", "Partner"])) for i in expected
        ],
    )
    terms_df = crm.with_contract_terms(tables.client_orgs, tables.crm_accounts)
    assert collect_by_key(terms_df, "client_number", "client_type") == expected


def test_reordered_options_count_as_a_distinct_variant(make_tables):
    option_lists = [[], ["a", "b"], ["b", "a"], ["a", "b"]]
    tables = make_tables(
        crm_accounts=[account("1", field("Type", "0", names)) for names in option_lists]
    )
    options_df = crm.get_field_options(tables.crm_accounts)
    assert rows(options_df, "option_index", "option_name", "variants") == [
        (0, "a", 2),
        (1, "b", 2),
    ]
