"""Tests for remote service calls. All services, responses and API keys are fake."""

import json
from datetime import date
from email import message_from_bytes
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError, URLError
from zipfile import ZipFile

import pytest

from minutebook.jobs import loading, posting, sending, sync
from minutebook.jobs.digest import APP_PAGE, MAILS, archive_digest, write_digest
from minutebook.operators import digest, runs
from minutebook.periods import DateRange
from minutebook.plans.example import BILLING, DIGEST, SENDING, SYNCED_AT
from minutebook.services import http, run_fetch, summaries
from minutebook.services.http import HttpTransport, Request, Response, RetryingTransport
from minutebook.sources import listings
from minutebook.sources.tables import Tables
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import (
    make_catalogue_page,
    client,
    contract,
    make_customer,
    invoice,
    make_pull_request,
    make_response,
    run,
    make_usage_line,
)
from tests.support.services import BASE_URL, CallLog, accounting_system, ok
from tests.support.traffic import make_incompressible_text, measure_shuffle_bytes


@pytest.fixture
def log(tmp_path_factory):
    return CallLog(tmp_path_factory.mktemp("calls"))


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [([429, 0, 200], [1, 2]), ([503, 502, 500, 504], [1, 2, 4]), ([400], [])],
    ids=["recovers", "gives up", "is refused"],
)
def test_retries_only_transient_failures_with_exponential_backoff(
    monkeypatch, statuses, waits
):
    actual_waits, status_iter = [], iter(statuses)
    monkeypatch.setattr(http.time, "sleep", actual_waits.append)
    response = RetryingTransport(lambda request: Response(next(status_iter)))(
        Request(BASE_URL)
    )
    assert (response.status, response.attempts, actual_waits) == (
        statuses[-1],
        len(statuses),
        waits,
    )


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError(BASE_URL, 429, "", {}, BytesIO(b"slow down")),
            Response(429, "slow down"),
        ),
        (URLError("unreachable"), Response(http.NO_RESPONSE)),
    ],
)
def test_http_errors_become_responses_and_auth_is_not_redirected(
    monkeypatch, failure, expected
):
    def failing_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "key of 10001"}
        raise failure

    monkeypatch.setattr(http.request, "urlopen", failing_urlopen)
    # Dummy API key for this test.
    transport = HttpTransport(lambda account: {"Authorization": f"key of {account}"})
    assert transport(Request(BASE_URL, account="10001")) == expected


def make_stub_provider(pages):
    """Return a stub transport that serves pages by path and always returns 503 for other paths."""

    def handle_request(request):
        path = request.url.removeprefix(f"{BASE_URL}/workspaces/").replace(
            "?limit=500", ""
        )
        return ok(pages[path]) if path in pages else Response(503)

    return handle_request


def test_fetched_runs_and_steps_can_be_metered(make_tables, store, log):
    def make_page_with_next(next_url, *entries):
        return {"data": entries, "has_more": True, "next": next_url}

    second_page_url = f"{BASE_URL}/workspaces/w/more"
    pages = {
        "w/process-runs": make_page_with_next(
            second_page_url, {"id": "old", "started_at": "2020-01-01T00:00Z"}
        ),
        "w/more": {"data": [{"id": "a&b", "started_at": "2024-01-10T00:00:00Z"}]},
        "w/step-runs&process_run_id=a%26b": {
            "data": [{"id": 1, "duration": 61}, {"id": 2}]
        },
        "w/assistant-runs": make_page_with_next(
            "https://elsewhere.example/", {"id": "h", "duration": 1}
        ),
        "x/assistant-runs": make_page_with_next(
            f"{BASE_URL}/workspaces/x/assistant-runs?limit=500"
        ),
    }
    clients = [
        client("10001"),
        client("10002", "x"),
        client("10003", "locked", has_key=False),
    ]
    responses_df = run_fetch.fetch_runs(
        make_tables(client_orgs=clients).client_orgs,
        log.service(make_stub_provider(pages)),
        store,
        steps_for=DateRange(date(2024, 1, 1), date(2024, 2, 1)),
    )

    assert rows(run_fetch.build_fetch_report(responses_df).drop("listings")) == [
        ("w", "assistant-runs", 1, 1, 1, 1),
        ("w", "process-runs", 0, 2, 2, 2),
        ("w", "step-runs", 0, 1, 1, 2),
        ("x", "assistant-runs", 1, 1, 1, 0),
        ("x", "process-runs", 1, 1, 2, 0),
    ]
    assert sorted(call.account for call in log.calls()) == ["10001"] * 4 + ["10002"] * 3
    assert len(collect_by_key(responses_df, "response_id", "scope")) == 6

    with pytest.raises(loading.IncompleteListingsError, match="3 listings"):
        loading.load_fetched_runs(responses_df, make_tables(), store)
    assert not store.table("process_runs").exists()
    run_dfs = loading.load_fetched_runs(
        responses_df, make_tables(), store, allow_incomplete=True
    )
    assert collect_by_key(runs.meter_all_runs(*run_dfs), "run_id", "minutes") == {
        "old": 0,
        "a&b": 2,
        "h": 1,
    }


def test_second_fetch_skips_fully_fetched_runs(make_tables, store, log):
    states = {"done": "completed", "running": "in_progress", "lost": "failed"}
    pages = {
        "w/process-runs": {
            "data": [{"id": run_id, "state": state} for run_id, state in states.items()]
        },
        "w/step-runs&process_run_id=done": {"data": [{"id": 1, "state": "failed"}]},
        "w/step-runs&process_run_id=running": {"data": []},
    }
    clients_df = make_tables(client_orgs=[client("10001")]).client_orgs
    for expected in (["done", "lost", "running"], ["lost", "running"]):
        responses_df = run_fetch.fetch_runs(
            clients_df, log.service(make_stub_provider(pages)), store
        )
        assert values(responses_df.where("endpoint = 'step-runs'"), "scope") == expected
    scan_ids = collect_by_key(
        store.read(run_fetch.FETCHED_RESPONSES_TABLE), "response_id", "scan_id"
    )
    assert list(scan_ids.values()) == [1] * 5 + [2] * 4


def test_fetch_does_not_shuffle_step_payloads(spark, make_tables, store, log):
    steps = [
        {"id": n, "state": "failed", "error": make_incompressible_text(n, 2000)}
        for n in range(100)
    ]
    pages = {
        "w/process-runs": {"data": [{"id": "r", "state": "failed"}]},
        "w/step-runs&process_run_id=r": {"data": steps},
    }
    clients_df = make_tables(client_orgs=[client("10001")]).client_orgs
    service = log.service(make_stub_provider(pages))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: run_fetch.fetch_runs(clients_df, service, store)
        )
        < 20_000
    )
    assert values(store.read(run_fetch.FULLY_FETCHED_RUNS_TABLE), "id") == ["r"]


def test_sync_uses_latest_fetched_catalogue(spark, make_tables, store, log):
    tables = make_tables(client_orgs=[client("10001")])
    for name in ("First", "Renamed"):
        catalogue_page = make_catalogue_page({"p": name})
        pages = {
            "w": {"name": "Live"},
            "w/processes": catalogue_page,
            "w/assistants": {},
        }
        run_fetch.fetch_catalogues(
            tables.client_orgs, log.service(make_stub_provider(pages)), store
        )
    fetched_tables = Tables(
        spark,
        tables.data_dir,
        api_responses=store.read(run_fetch.FETCHED_RESPONSES_TABLE),
    )
    dimension_df = sync.sync_processes(fetched_tables, store, SYNCED_AT)
    assert rows(dimension_df, "process_name", "workspace_name") == [("Renamed", "Live")]


def test_reposting_retries_only_failed_requests_with_original_request_id(
    make_tables, store, log
):
    def fail_for_one_customer(request):
        return (
            Response(503)
            if b'"value":"busy"' in request.body
            else accounting_system(request)
        )

    tables = make_tables(
        client_orgs=[client("10001", workspace="idle"), client("10002")],
        crm_accounts=[contract("10001"), contract("10002")],
        accounting_customers=[
            make_customer("fine", "10001"),
            make_customer("busy", "10002"),
        ],
        usage_exports=[make_usage_line("1")],
        process_runs=[run("r")],
    )
    first_df = posting.post_period(
        tables, store, BILLING, log.service(fail_for_one_customer)
    )
    assert collect_by_key(first_df, "client_number", "outcome") == {
        "10001": "posted",
        "10002": "try_again",
    }
    assert not log.calls("/upload")

    retry_df = posting.post_period(
        tables, store, BILLING, log.service(accounting_system)
    )
    outcomes = collect_by_key(retry_df, "client_number", "outcome", "attached_files")
    assert outcomes == {"10001": ("posted", 0), "10002": ("posted", 2)}
    urls = [call.url for call in log.calls("/invoice")]
    assert sorted(map(urls.count, set(urls))) == [1, 3]

    (upload,) = (
        call for call in log.calls("/upload") if b"Run Data 1.xlsx" not in call.body
    )
    form = message_from_bytes(
        f"Content-Type: {upload.content_type}\r\n\r\n".encode() + upload.body
    )
    metadata, file = form.get_payload()
    (link,) = json.loads(metadata.get_payload())["AttachableRef"]
    assert (
        link["EntityRef"]["value"]
        == collect_by_key(retry_df, "client_number", "invoice_id")["10002"]
    )
    assert file.get_filename() == "Runtime Detail.xlsx"
    assert ZipFile(BytesIO(file.get_payload(decode=True))).testzip() is None


def test_failed_upload_is_retried_with_originally_billed_report(
    make_tables, store, log
):
    def fail_uploads(request):
        return Response(503) if "/upload" in request.url else accounting_system(request)

    tables = make_tables(
        client_orgs=[client("10001")],
        crm_accounts=[contract("10001")],
        accounting_customers=[make_customer("c", "10001")],
        usage_exports=[make_usage_line("1")],
        process_runs=[run("r")],
    )
    first_df = posting.post_period(tables, store, BILLING, log.service(fail_uploads))
    assert rows(first_df, "outcome", "attached_files") == [("try_again", 0)]

    updated_tables = tables.replacing(process_runs=make_tables().process_runs)
    retry_df = posting.post_period(
        updated_tables, store, BILLING, log.service(accounting_system)
    )
    assert rows(retry_df, "outcome", "attached_files") == [("posted", 2)]
    assert len({call.body for call in log.calls("/upload")}) == 2
    assert len(log.calls("/invoice")) == 1


def test_ingested_success_response_overrides_earlier_failure(make_tables, store, log):
    unavailable_service = log.service(lambda request: Response(503))
    failed_df = sending.send_invoices(
        make_tables(invoices=[invoice("a")]), store, SENDING, unavailable_service
    )
    assert values(failed_df, "status") == ["Error: 503"]

    tables = make_tables(
        invoices=[invoice("a")], api_responses=[make_response("invoice-send", "a", {})]
    )
    assert values(
        sending.send_invoices(tables, store, SENDING, unavailable_service), "status"
    ) == ["Sent"]
    assert values(store.read(sending.REQUESTS), "already_sent") == [True]


def test_invoice_is_not_sent_twice(make_tables, store, log):
    tables = make_tables(
        invoices=[invoice("new"), invoice("earlier"), invoice("zero", "0")],
        api_responses=[make_response("invoice-send", "earlier", {})],
    )
    for _ in range(2):
        statuses_df = sending.send_invoices(
            tables, store, SENDING, log.service(accounting_system)
        )
        assert rows(statuses_df, "id", "status") == [
            ("earlier", "Sent"),
            ("new", "Sent"),
            ("zero", "Zero Amount"),
        ]
    assert len(log.calls()) == len(log.calls("/invoice/new/send")) == 1


def test_summary_includes_all_changes_regardless_of_model_response(
    make_tables, store, log
):
    def respond_with_partial_summary(request):
        # Stubbed model responses for this test.
        descriptions = [
            {"number": 1, "app": "Payroll", "update": "Handles <b> | pipes"},
            {"number": 40, "app": "Never asked", "update": "x"},
        ]
        reply = (
            "Sorry."
            if b"PR #40" in request.body
            else f"```json\n{json.dumps(descriptions)}\n```"
        )
        return ok({"choices": [{"message": {"content": reply}}]})

    tables = make_tables(
        pull_requests=[
            make_pull_request(1, "ada", ["bo"]),
            make_pull_request(2, "cy"),
            make_pull_request(40, "cy"),
        ]
    )
    pulls_df = digest.merged(tables.pull_requests)
    names_df = listings.get_user_names(tables.api_responses)
    write_digest(tables, store, DIGEST, log.service(respond_with_partial_summary))
    archive_digest(tables, store, DIGEST, by_app=True)
    (page_path,) = values(store.read(APP_PAGE), "path")
    assert Path(page_path).read_text().splitlines()[2:6] == [
        "| App / Library | Author/Reviewer | Updates |",
        "|---|---|---|",
        "| Ledger | (A) cy | - Change 2<br>- Change 40 |",
        "| Payroll | (A) ada<br>(R) bo | - Handles &lt;b&gt; &#124; pipes |",
    ]
    expected_row = (
        "<tr><td>Ledger</td><td>(A) cy</td><td>- Change 2<br>- Change 40</td></tr>"
    )
    assert expected_row in read_emailed_summary(store)

    descriptions_df = summaries.describe_changes(
        pulls_df, names_df, log.service(respond_with_partial_summary), store
    )
    assert collect_by_key(descriptions_df, "number", "by_model") == {
        1: True,
        2: False,
        40: False,
    }
    assert sum(b"PR #1:" in call.body for call in log.calls()) == 1


def test_digest_email_references_all_changes_grouped_by_app(make_tables, store, log):
    tables = make_tables(
        pull_requests=[
            make_pull_request(n, "ada" if n < 240 else "bo") for n in range(250)
        ]
    )
    write_digest(tables, store, DIGEST, log.service(lambda request: Response(400)))
    updates = "<br>".join(f"- Change {number}" for number in range(250))
    assert (
        f"<td>Ledger</td><td>(A) ada<br>(A) bo</td><td>{updates}</td>"
        in read_emailed_summary(store)
    )


def read_emailed_summary(store):
    (body,) = values(store.read(MAILS), "body")
    summary_dir = Path(body.split()[-1].removesuffix("</p>"))
    return "".join(part.read_text() for part in sorted(summary_dir.glob("part-*")))
