"""Input row factories with neutral defaults, so tests only specify the relevant fields."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count

JANUARY_FILE = "account-usage-2024-0.csv"

# Increasing IDs make rows sort in creation order, mimicking their order in a file or listing.
_id_counter = count(1)


def parse_utc(text):
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text):
    return text and date.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


def client(number, workspace="w", organization="o", has_key=True):
    return {
        "client_number": number,
        "organization_id": organization,
        "workspace_id": workspace,
        "has_api_key": has_key,
    }


def _make_record_version(
    record_id, started, fetched="2024-03-01", workspace="w", state="completed"
):
    return {
        "id": record_id,
        "workspace_id": workspace,
        "state": state,
        "started_at": parse_utc(started),
        "fetched_at": parse_utc(fetched),
    }


def _to_named_struct(process):
    """Expand a string into a struct with that ID and name. Return other values unchanged."""
    return {"id": process, "name": process} if isinstance(process, str) else process


def run(run_id, started="2024-01-10", process="Payroll", **copy):
    return _make_record_version(run_id, started, **copy) | {
        "process": _to_named_struct(process)
    }


def step(step_id, run_id, seconds, started="2024-01-10", **copy):
    return _make_record_version(step_id, started, **copy) | {
        "process_run_id": run_id,
        "duration": seconds,
    }


def make_assistant_run(
    run_id, seconds, started="2023-12-10", assistant="Helper", **copy
):
    return _make_record_version(run_id, started, **copy) | {
        "assistant": _to_named_struct(assistant),
        "duration": seconds,
    }


def make_usage_line(
    minutes, organization="o", file=JANUARY_FILE, name="Acme", process="Payroll"
):
    return {
        "row_id": next(_id_counter),
        "file_name": file,
        "organization_id": organization,
        "organization_name": name,
        "process_name": process,
        "process_id": process,
        "total_minutes": minutes,
        "on_demand_minutes": "0",
    }


def field(name, value, options=()):
    option_structs = [{"id": f"option-{option}", "name": option} for option in options]
    return {
        "id": f"field-{name}",
        "name": name,
        "value": value,
        "type_config": {"options": option_structs},
    }


def account(number, *fields, name="Acme"):
    list_order = next(_id_counter)
    return {
        "list_order": list_order,
        "id": f"account-{list_order}",
        "name": name,
        "custom_fields": [field("Account #", number), *fields],
    }


def contract(number, *fields, rate="1000", included="100", price="0.25", bill_day="5"):
    """Build a CRM account with all the contract fields required for invoicing."""
    return account(
        number,
        field("Rate", rate),
        field("Included Consumption", included),
        field("Consumption Rate", price),
        field("Day to Bill", bill_day),
        *fields,
    )


def make_customer(customer_id, name=None, email="billing@acme.example", parent=None):
    return {
        "id": customer_id,
        "fully_qualified_name": name,
        "primary_email_addr": {"address": email},
        "parent_ref": {"value": parent},
    }


def line(amount, item_id="11", qty=None, price=None, kind="SalesItemLineDetail"):
    detail = {"item_ref": {"value": item_id}, "unit_price": money(price), "qty": qty}
    return {
        "detail_type": kind,
        "amount": money(amount),
        "sales_item_line_detail": detail,
    }


def invoice(
    invoice_id,
    total="100",
    dated="2024-02-01",
    customer_id="c",
    name="Acme",
    lines=None,
    created="2024-02-01",
):
    return {
        "id": invoice_id,
        "customer_ref": {"value": customer_id, "name": name},
        "txn_date": day(dated),
        "total_amt": money(total),
        "line_items": lines,
        "created_at": parse_utc(created),
    }


def template(
    template_id,
    interval_type,
    start_date,
    every=1,
    day_of_month=None,
    active=True,
    lines=None,
):
    schedule = {
        "interval_type": interval_type,
        "num_interval": every,
        "day_of_month": day_of_month,
        "start_date": day(start_date),
    }
    recurring_info = {"name": template_id, "active": active, "schedule_info": schedule}
    return invoice(template_id, dated=None, lines=lines) | {
        "recurring_info": recurring_info
    }


def make_pull_request(
    number, author="ada", approvers=(), merged="2024-01-15", app="Ledger", **overrides
):
    return {
        "number": number,
        "title": f"Change {number}",
        "base_ref": "main",
        "created_at": parse_utc("2023-12-01"),
        "merged_at": parse_utc(merged),
        "author": {"login": author},
        "reviews": [{"state": "APPROVED", "login": login} for login in approvers],
        "app_label": app,
    } | overrides


def item(item_id, kind, name, parent=None, size=None, content=None):
    return {
        "id": item_id,
        "name": name,
        "kind": kind,
        "parent_reference": {"id": parent},
        "size": size,
        "content": content,
    }


def make_response(
    endpoint, scope, body, scan=1, page=0, status=200, fetched="2024-03-01"
):
    """Build an API response row, serializing the body as JSON unless it is a string or None."""
    return {
        "response_id": next(_id_counter),
        "scan_id": scan,
        "endpoint": endpoint,
        "scope": scope,
        "page_no": page,
        "status": status,
        "fetched_at": parse_utc(fetched),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_catalogue_page(names_by_id, has_more=False):
    """Build a page of processes or assistants from an ID-to-name mapping."""
    entries = [{"id": entry_id, "name": name} for entry_id, name in names_by_id.items()]
    return {"data": entries, "has_more": has_more}


def make_workspace_responses(workspace, processes, assistants=None, scan=1):
    """Build the three API responses that make up a complete workspace scan."""
    metadata = {
        "name": "Production",
        "url": f"https://runner.example/{workspace}-slug/live",
        "organization": {"name": "Acme"},
    }
    return [
        make_response("workspace", workspace, metadata, scan),
        make_response("processes", workspace, make_catalogue_page(processes), scan),
        make_response(
            "assistants", workspace, make_catalogue_page(assistants or {}), scan
        ),
    ]


def make_letter_requests(**fields_by_item):
    entries = [
        {"id": item_id, "fields": fields} for item_id, fields in fields_by_item.items()
    ]
    return make_response("list-items", "requests", {"value": entries})
