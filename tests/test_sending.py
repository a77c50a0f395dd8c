"""Tests for the daily invoice sending job."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from xml.etree.ElementTree import fromstring

import pytest

from minutebook.jobs.sending import MAILS, REQUESTS, STATUSES, send_invoices
from minutebook.plans.example import SENDING
from tests.support.compare import collect_by_key, rows, values
from tests.support.records import invoice, make_response


def test_assigns_status_per_invoice_and_email_totals_all_invoices(
    make_tables, store, tmp_path
):
    tables = make_tables(
        invoices=[
            invoice("no total", None, name="Exempt"),
            invoice("excluded", "1000", name="Exempt"),
            invoice("other case", "200", name="exempt"),
            invoice("retried", "34.5"),
            invoice("refused", "-0.1"),
            invoice("yesterday", dated="2024-01-31"),
        ],
        api_responses=[
            make_response("invoice-send", "retried", None, status=503),
            make_response("invoice-send", "retried", "not JSON"),
            make_response("invoice-send", "refused", None, status=400),
        ],
    )
    template = tmp_path / "mail.txt"
    template.write_text("[[invoice_count]]\n[[total_all_invoices]]\n")
    settings = replace(
        SENDING, excluded_customers=("Exempt",), template_path=str(template)
    )

    assert collect_by_key(send_invoices(tables, store, settings), "id", "status") == {
        "no total": "Zero Amount",
        "excluded": "Excluded - Do Not Send",
        "other case": "Not Sent",
        "retried": "Sent",
        "refused": "Error: 400",
    }
    requests = collect_by_key(store.read(REQUESTS), "invoice_id", "already_sent")
    assert requests == {"other case": False, "retried": True, "refused": False}
    assert rows(store.read(MAILS), "recipients", "subject", "body") == [
        ((SENDING.bookkeeper,), "Invoices Sent Today", "5\n1,234.40\n")
    ]


@pytest.mark.parametrize("count", [2, 1001])
def test_email_references_full_invoice_list_regardless_of_size(
    make_tables, store, count
):
    ids = [f"{number:04}" for number in range(count)]
    tables = make_tables(
        invoices=[invoice(invoice_id, name='A, "B"') for invoice_id in ids]
    )
    send_invoices(tables, store, SENDING)
    (body,) = values(store.read(MAILS), "body")
    totals, reference = (element.text for element in fromstring(f"<mail>{body}</mail>"))
    assert totals == f"{count} invoices, {100 * count:,}.00 in all."
    files = sorted(Path(reference.split()[-1]).glob("part-*"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["Id"], row["Name"], row["Status"]) for row in csv_rows] == [
        (invoice_id, 'A, "B"', "Not Sent") for invoice_id in ids
    ]


def test_rerun_overwrites_only_its_partition_and_skips_email_without_invoices(
    make_tables, store
):
    tables = make_tables(
        invoices=[invoice("first"), invoice("second", dated="2024-02-02")]
    )
    send_invoices(tables, store, SENDING)
    send_invoices(tables, store, replace(SENDING, run_date=date(2024, 2, 2)))
    assert send_invoices(make_tables(), store, SENDING).isEmpty()
    for table_name in (STATUSES, REQUESTS, MAILS):
        assert values(store.read(table_name), "period") == ["2024-02-02"]


@pytest.mark.parametrize("address", ["sender", "bookkeeper"])
def test_blank_address_raises_before_any_write(make_tables, store, address):
    with pytest.raises(ValueError, match="address"):
        send_invoices(make_tables(), store, replace(SENDING, **{address: " "}))
    assert not Path(store.root).exists()
