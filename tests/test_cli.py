"""Tests for the two CLI entry points: scheduled jobs and predefined queries."""

from pathlib import Path

import pytest

from minutebook import cli, query
from minutebook.cli import JobResult
from minutebook.jobs import billing, digest
from minutebook.sources.usage_files import HEADERS
from tests.support.compare import rows
from tests.support.files import write_rows
from tests.support.records import (
    JANUARY_FILE,
    client,
    contract,
    make_customer,
    make_pull_request,
    make_response,
    make_usage_line,
    make_workspace_responses,
)


@pytest.fixture
def call(spark, store):
    def run_cli(data_dir, *args):
        common_args = [
            "--data",
            str(data_dir),
            "--out",
            store.root,
            "--run-date",
            "2024-02-07",
        ]
        return cli.run(spark, cli.parse_arguments([*common_args, *args]))

    return run_cli


@pytest.fixture
def tables(make_tables):
    return make_tables(
        client_orgs=[client("10001"), client("10002", "unvisited"), client("30000")],
        crm_accounts=[contract("10001")],
        accounting_customers=[make_customer("c", "10001")],
        usage_exports=[make_usage_line("1")],
        api_responses=make_workspace_responses("w", {}),
    )


@pytest.mark.parametrize("actions", [[], ["--digest", "--send-invoices"]])
def test_rejects_zero_or_multiple_actions_before_reading_data(call, tmp_path, actions):
    result = call(tmp_path / "no such folder", *actions)
    assert (result, result.exit_code) == (JobResult("rejected"), 1)


def test_billing_defaults_to_dry_run(call, tables, store):
    result = call(tables.data_dir, "--create-invoices", "--upper-client", "20030")
    assert (result, result.exit_code) == (JobResult("succeeded", 1, 1), 0)
    assert [table_dir.name for table_dir in Path(store.root).iterdir()] == [cli.RUN_LOG]


def test_billing_reads_raw_provider_usage_csv(call, tables, store, tmp_path):
    (tmp_path / JANUARY_FILE).write_text(
        f"{','.join(HEADERS.values())}\no,Acme,P,p,104,0\n"
    )
    call(
        tables.data_dir,
        "--create-invoices",
        "--write-invoices",
        f"--usage-folder={tmp_path}",
    )
    invoiced_df = store.read(billing.BILLS).dropna(subset="total_amount")
    assert rows(invoiced_df, "period", "total_minutes", "total_amount") == [
        ("2024-01", 104, 1001)
    ]


def test_bills_another_month_from_prefixed_files_and_stored_runs(
    call, tables, store, tmp_path
):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "usage+7-2024-5.csv").write_text(
        f"{','.join(HEADERS.values())}\no,A,P,p,100,0\n"
    )
    payload = {
        "data": [{"id": "h", "started_at": "2024-05-09T08:00:00Z", "duration": 181}]
    }
    response = make_response("assistant-runs", "w", payload) | {"workspace_id": "w"}
    write_rows(
        Path(tables.data_dir, "run_responses.parquet"), "run_responses", [response]
    )

    june_args = ["--create-invoices", "--run-date=2024-07-02"]
    load_args = [
        "--load-landed",
        f"--usage-folder={download_dir}",
        "--usage-prefix=usage+7-",
    ]
    assert call(tables.data_dir, *june_args).error_type == "MissingUsageFile"
    assert call(tables.data_dir, *june_args, *load_args).exit_code == 0
    assert call(tables.data_dir, *june_args, "--write-invoices").exit_code == 0
    invoiced_df = store.read(billing.BILLS).dropna(subset="total_amount")
    assert rows(invoiced_df, "period", "total_minutes", "total_amount") == [
        ("2024-06", 104, 1001)
    ]


def test_incomplete_sync_returns_exit_code_one(call, tables):
    result = call(tables.data_dir, "--sync-processes")
    assert (result, result.exit_code) == (JobResult("incomplete", 2, 1), 1)


def test_digest_without_recipients_is_archived_but_not_emailed(
    call, make_tables, store
):
    assert call(make_tables().data_dir, "--digest") == JobResult("succeeded")
    tables = make_tables(
        pull_requests=[make_pull_request(1), make_pull_request(2, merged="2023-12-01")]
    )
    assert call(tables.data_dir, "--digest") == JobResult("succeeded", 1)
    assert rows(store.read(digest.SECTIONS), "month") == [("2024-01",)]
    assert store.read(digest.MAILS).isEmpty()


def test_failure_logs_exception_type_without_message(call, store, tmp_path):
    # This is a dummy token. Spark's error message includes the path that contains it.
    assert call(tmp_path / "token=hunter2", "--digest").exit_code == 1
    run_log_df = cli.read_run_log(store).drop("finished_at")
    assert rows(run_log_df) == [("digest", "failed", 1, 0, 0, "AnalysisException")]
    (log_file,) = Path(store.path(cli.RUN_LOG)).glob("*.json")
    assert "hunter2" not in log_file.read_text()


def test_lists_all_queries_with_descriptions(capsys):
    query.main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == query.discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_result_and_side_output_tables(spark, tables, store, monkeypatch):
    monkeypatch.setattr(query, "build_session", lambda: spark)
    query.main(["customer_match", "--data", tables.data_dir, "--out", store.root])
    assert store.read("customer_match_result").count() == 3
    assert store.read("customer_matches_rejects").count() == 2


def test_query_uses_run_date_and_client_range_options(
    spark, make_tables, store, monkeypatch
):
    monkeypatch.setattr(query, "build_session", lambda: spark)
    tables = make_tables(
        client_orgs=[client("10001"), client("10002")],
        usage_exports=[
            make_usage_line("1"),
            make_usage_line("6", file="account-usage-2024-5.csv"),
        ],
    )
    options = ["--run-date=2024-07-02", "--lower-client=10002"]
    query.main(
        ["billed_minutes", "--data", tables.data_dir, "--out", store.root, *options]
    )
    result_df = store.read("billed_minutes_result")
    assert rows(result_df, "client_number", "total_minutes") == [("10002", 6)]
