"""Generate random input tables that cover edge cases. All data is synthetic.

Values are drawn from small pools to produce duplicate keys, sort ties, and dangling or cyclic
references. Nullable fields are often null. The tables satisfy only the guarantees in the README.
"""

import json
from random import Random

from tests.support.records import day, money, parse_utc

TEXTS = [
    *(
        "",
        " ",
        "Total",
        "total",
        "Alpha",
        "alpha ",
        "\u00a0Beta\u2003",
        "\x1fGamma",
        "#1",
        "null",
    ),
    *(
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "$1 %s",
        "<b>&",
        "Ünï",
        "～",
        "😀",
    ),
]
TIMESTAMPS = [
    *(
        "2023-09-01",
        "2023-10-31 23:59:59.5",
        "2023-11-30 23:59:59.999999",
        "2023-12-01",
    ),
    *("2023-12-15 12:00", "2023-12-15 12:01", "2023-12-29", "2023-12-31 23:59:59"),
    *(
        "2023-12-31 23:59:59.000001",
        "2024-01-01",
        "2024-01-15 11:59:30",
        "2024-01-15 12:00",
    ),
    *("2024-01-31 23:59:59", "2024-01-31 23:59:59.5", "2024-02-01", "2024-02-29 23:00"),
]
TIMESTAMP_STRINGS = [
    "2024-01-31T23:30:00-01:00",
    "2024-02-01T00:00:00.5Z",
    "2024-02-30T00:00:00Z",
    "now",
]
DAYS = [
    "2020-02-29",
    "2023-12-31",
    "2024-01-31",
    "2024-02-01",
    "2024-02-05",
    "2024-02-29",
]
SECONDS = [
    0.0,
    0.0004,
    0.0005,
    0.01,
    30.0,
    59.9995,
    60.0,
    60.01,
    61.0,
    -0.5,
    -70.0,
    3600.0,
    9e4,
]
NUMBERS = [
    "0",
    "1",
    "5",
    "5",
    "007",
    "31",
    "40",
    "250",
    "1.5",
    "0.125",
    "0.0050",
    "123456",
]
INVALID_NUMBERS = [
    "",
    " 5",
    "5\n",
    "-5",
    "+5",
    "5.",
    ".5",
    "1e3",
    "1.23456",
    "1234567890",
    "٥",
    "x",
]
CLIENTS = [
    *(str(number) for number in range(10_000, 10_024)),
    *(
        "1",
        "9999",
        "010000",
        "010001",
        "100011",
        "1000111",
        "20029",
        "20030",
        "30001",
        "30002",
    ),
    *("9" * 18, "9" * 19, "T100", "t100", "1_001", "10001 ", "10001\n", "١٠٠٠١", "4%"),
]
WORKSPACES = ["w1", "w1", "w1", "W1", "", *(f"w{number}" for number in range(2, 30))]
ORGANIZATIONS = ["o1", "o1", "w1", "", *(f"o{number}" for number in range(2, 40))]
PROCESSES = ["", "P1", *(f"p{number}" for number in range(1, 14))]
RUNS = ["", *(f"r{number}" for number in range(200))]
CUSTOMERS = [str(number) for number in range(90)]
COMPANIES = [
    "Harbor Tax",
    "Harbour Tax",
    "harbor-tax 2",
    "Arbor Tax",
    "Harb Tx",
    "Oak",
    "Elmwood",
]
LOGINS = ["ada", "Ada", "bo", "cy", "dee", "Émile", ""]
NODE_NAMES = ["a", "A", "b", "", "a.tar.gz", ".keep", "a b+c*~%2F", "a/b", "Ünï😀."]
FIELD_NAMES = ["Title", "title", "Client", " Client", "a.b", "$1", "[x", "Ünï"]


class _RandomGenerator(Random):
    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def pick(self, pool, null_rate=0.12):
        return self.maybe(self.choice(pool), null_rate)

    def several(self, factory, max_size):
        """Generate a list that may be null, be empty or contain nulls."""
        return self.maybe(
            [self.maybe(factory(), 0.05) for _ in range(self.randint(0, max_size))],
            0.08,
        )

    def members(self, **fields):
        """Build a JSON object, randomly omitting null fields."""
        return {
            name: v
            for name, v in fields.items()
            if v is not None or self.random() < 0.5
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomGenerator(seed)
    drive_items, paths = _random_drive_items(rng)
    return {
        "client_orgs": [
            _random_client(rng, client_number) for client_number in CLIENTS
        ],
        "process_runs": _random_record_versions(
            rng, RUNS, 300, lambda: {"process": _random_process(rng)}
        ),
        "assistant_runs": _random_record_versions(
            rng,
            RUNS,
            300,
            lambda: {"assistant": _random_process(rng), "duration": rng.pick(SECONDS)},
        ),
        "step_runs": _random_record_versions(
            rng,
            range(-5, 600),
            900,
            lambda: {"process_run_id": rng.choice(RUNS), "duration": rng.pick(SECONDS)},
        ),
        "usage_exports": [
            _random_usage_line(rng, row_id) for row_id in rng.sample(range(999), 300)
        ],
        "crm_accounts": [
            _random_account(rng, list_order)
            for list_order in rng.sample(range(999), 70)
        ],
        "accounting_customers": [_random_customer(rng, key) for key in CUSTOMERS[:80]],
        "invoices": _random_invoices(rng),
        "dim_processes": [
            _random_dimension_row(rng, key) for key in [*PROCESSES[:9], "retired"]
        ],
        "pull_requests": [
            _random_pull_request(rng, number) for number in [*range(120), 2**40]
        ],
        "drive_items": drive_items,
        "api_responses": _random_api_responses(rng, drive_items, paths),
        "run_responses": _random_run_responses(rng),
    }


def _random_client(rng, client_number):
    return {
        "client_number": client_number,
        "organization_id": rng.pick(ORGANIZATIONS, 0.25),
        "workspace_id": rng.pick(WORKSPACES, 0.25),
        "has_api_key": rng.random() < 0.9,
    }


def _random_process(rng):
    return rng.maybe(rng.members(id=rng.pick(PROCESSES), name=rng.pick(TEXTS)))


def _random_record_versions(rng, ids, count, make_extra_columns):
    """Generate record versions. Rows with the same id and fetched_at are exact duplicates."""
    versions = {}
    for _ in range(count):
        key = rng.choice(ids), parse_utc(rng.choice(TIMESTAMPS))
        versions[key] = dict(zip(("id", "fetched_at"), key)) | make_extra_columns()
        versions[key] |= {
            "workspace_id": rng.choice(WORKSPACES),
            "state": rng.pick(["completed", "failed", "Failed", "new"]),
            "started_at": parse_utc(rng.pick(TIMESTAMPS)),
        }
    distinct_rows = list(versions.values())
    return distinct_rows + rng.choices(distinct_rows, k=count // 5)


def _random_number(rng):
    return rng.pick(NUMBERS if rng.random() < 0.85 else INVALID_NUMBERS, 0.05)


def _random_usage_line(rng, row_id):
    months = [
        "2024-0",
        "2024-0",
        "2024-0",
        "2024-1",
        "2023-11",
        "2023-10",
        "2024-00",
        "2023-12",
    ]
    suffixes = [".csv"] * 9 + [" (1).csv", ".csv\n", "xcsv"]
    return {
        "row_id": row_id,
        "file_name": f"account-usage-{rng.choice(months)}{rng.choice(suffixes)}",
        "organization_id": rng.pick(ORGANIZATIONS if rng.random() < 0.85 else TEXTS),
        "organization_name": rng.pick(TEXTS),
        "process_name": rng.pick(TEXTS),
        "process_id": rng.pick(PROCESSES),
        "total_minutes": _random_number(rng),
        "on_demand_minutes": _random_number(rng),
    }


def _random_account(rng, list_order):
    def make_field(name, value, option_names=()):
        options = [
            rng.maybe({"id": option, "name": rng.maybe(option), "label": "label"}, 0.05)
            for option in rng.sample(option_names, len(option_names))
        ]
        config = rng.maybe({"options": options})
        return {
            "id": rng.pick(TEXTS),
            "name": name,
            "value": value,
            "type_config": config,
        }

    def pick_option_index():
        return rng.pick(["0", "0", "1", "01", "2", "-1", "1.0", "9" * 12])

    def make_custom_fields():
        billing_fields = [
            "Rate",
            "Included Consumption",
            "Consumption Rate",
            "Day to Bill",
        ]
        runtime_fields = ["Runtime Prior Month", "Runtime Lifetime"]
        return [
            make_field("Account #", rng.pick([*CLIENTS, "77777"], 0.05)),
            *(
                make_field(name, _random_number(rng))
                for name in [*billing_fields, *runtime_fields, "rate"]
            ),
            make_field(
                "Service Type",
                pick_option_index(),
                ["Managed Service", "Managed Service", "Project"],
            ),
            make_field("Type", pick_option_index(), ["Client", "Client (Maintenance)"]),
            make_field(
                "Billing CC",
                rng.maybe(",".join(rng.choices(TEXTS, k=rng.randint(0, 5)))),
            ),
            make_field(None, "0", ["Nameless"]),
            None,
        ]

    custom_fields = [
        field for field in make_custom_fields() if rng.random() < 0.9
    ] + rng.sample(make_custom_fields(), 3)
    rng.shuffle(custom_fields)
    return {
        "list_order": list_order,
        "id": f"a{rng.randrange(50)}",
        "name": rng.pick(COMPANIES),
        "status": rng.pick(["open", "closed"]),
        "custom_fields": rng.maybe(custom_fields, 0.05),
    }


def _random_customer(rng, customer_id):
    client_number = rng.choice([*CLIENTS, *[""] * 9, " 10002", "40000"])
    email = rng.pick(
        [f"{customer_id}@x.example"] * 9 + ["a@x.example", "A@X.example", "", "w1"]
    )
    return {
        "id": customer_id,
        "fully_qualified_name": rng.maybe(
            f"{client_number} - {rng.choice(COMPANIES)}", 0.05
        ),
        "primary_email_addr": rng.maybe({"address": email}, 0.05),
        "parent_ref": rng.maybe({"value": rng.pick(CUSTOMERS)}),
    }


def _random_invoices(rng):
    amounts = ["0", "0.01", "0.38", "-0.38", "3", "-75", "1234.5", "9999999.99"]

    def make_line_item():
        detail = {
            "item_ref": rng.maybe({"value": rng.pick(["", "11", "22"]), "name": None}),
            "unit_price": money(rng.pick(["0.125", "1", "0.005"])),
            "qty": rng.pick([0, 1, 3, -3]),
        }
        return {
            "detail_type": rng.pick(
                ["SalesItemLineDetail"] * 4 + ["SubTotalLineDetail"]
            ),
            "description": rng.pick(TEXTS),
            "amount": money(rng.pick(amounts)),
            "sales_item_line_detail": rng.maybe(detail),
        }

    def make_base_invoice():
        name = rng.pick(
            ["10002 - Quenmoth Tax Partners", "10003 - Ostrevane Payroll", "Acme", ""]
        )
        return {
            "customer_ref": rng.maybe({"value": rng.pick(CUSTOMERS), "name": name}),
            "txn_date": day(rng.pick(DAYS)),
            "total_amt": money(rng.pick(amounts)),
            "line_items": rng.several(make_line_item, 4),
        }

    def make_recurring_info():
        schedule = {
            "interval_type": rng.pick(
                ["Daily", "Weekly", "Monthly", "Yearly", "monthly"]
            ),
            "num_interval": rng.pick([1, 1, 2, 5, 0, -1, 2**31 - 1]),
            "day_of_month": rng.pick([1, 15, 30, 31, 99, 0, -1]),
            "start_date": day(
                rng.pick([*DAYS, "2024-03-20", "2025-02-28", "2025-03-01"])
            ),
        }
        active = rng.pick([True, True, True, False])
        return {
            "name": rng.pick(TEXTS),
            "active": active,
            "schedule_info": rng.maybe(schedule),
        }

    base_invoices = [make_base_invoice() for _ in range(120)]
    for empty_items in (None, [], [None]):
        base_invoices += [
            invoice | {"line_items": empty_items} for invoice in base_invoices[:9]
        ]
    return [
        rng.choice(base_invoices)
        | {
            "id": str(invoice_id),
            "doc_number": rng.pick(TEXTS),
            "due_date": day(rng.pick(DAYS)),
            "recurring_info": rng.maybe(make_recurring_info(), 0.5),
            "created_at": parse_utc(rng.choice(TIMESTAMPS[-5:])),
        }
        for invoice_id in range(250)
    ]


def _random_dimension_row(rng, process_id):
    text_columns = (
        "process_name",
        "workspace_text_id",
        "workspace_name",
        "client_name",
    )
    return {name: rng.pick(TEXTS[:3]) for name in text_columns} | {
        "process_id": process_id,
        "workspace_id": rng.pick(WORKSPACES),
        "client_number": rng.pick(CLIENTS),
        "last_synced_at": parse_utc(rng.pick(TIMESTAMPS)),
    }


def _random_pull_request(rng, number):
    body_tokens = [
        *(
            "libs/a/x.py",
            "libs/a/b/y.py",
            "libs/B/.py",
            "libs/x.py",
            "libs//x.py",
            "libs/a//x.py",
        ),
        *(
            "libs/a/x.py.",
            "xlibs/a/x.py",
            "./libs/a/x.py",
            "`libs/b/z.py`",
            "libs/a/x.pyc",
            *TEXTS,
        ),
    ]

    def make_review():
        return {
            "state": rng.pick(["APPROVED"] * 3 + ["approved"]),
            "login": rng.pick(LOGINS),
        }

    return {
        "number": number,
        "title": rng.pick(TEXTS),
        "body": rng.maybe(" ".join(rng.choices(body_tokens, k=rng.randint(0, 6)))),
        "base_ref": rng.pick(["main"] * 6 + ["Main"]),
        "created_at": parse_utc(rng.choice(TIMESTAMPS)),
        "merged_at": parse_utc(rng.pick(TIMESTAMPS)),
        "author": rng.maybe({"login": rng.pick(LOGINS)}),
        "reviews": rng.several(make_review, 5),
        "app_label": rng.pick(["Ledger", "ledger", "Unassigned", "", "😀", "～"]),
    }


def _random_drive_items(rng):
    """Return tree nodes and their paths, with duplicate names, invalid nesting, orphans and a cycle."""
    items, paths = [], {}

    def add_node(kind, name, parent_id):
        node_id = f"n{len(items)}"
        tokens = [f"[[{field}]]" for field in FIELD_NAMES] + [
            "[[",
            "]]",
            "[[]]",
            "[[a\nb]]",
            "\r",
        ]
        content = "".join(rng.choices(tokens + TEXTS[:5], k=rng.randint(0, 8)))
        items.append(
            {
                "id": node_id,
                "name": name,
                "kind": kind,
                "parent_reference": (
                    {"id": parent_id} if parent_id else rng.maybe({"id": None}, 0.5)
                ),
                "size": rng.pick([0, 7, 2**40]),
                "content": rng.maybe(content, 0.3),
            }
        )
        paths[node_id] = f"{paths[parent_id]}/{name}" if parent_id in paths else name
        return node_id

    site_ids = [
        add_node("site", name, None)
        for name in ("s1", "s2", "s3", "s4", "s5", "twin", "twin")
    ]
    site_ids.append(add_node("site", "inner", site_ids[0]))
    libraries = ["Documents"] * 3 + ["documents", "b"]
    parent_ids = [
        add_node("drive", rng.choice(libraries), rng.choice(site_ids))
        for _ in range(10)
    ]
    for client_number in rng.choices(CLIENTS, k=40):
        parent_ids.append(
            add_node("folder", f"{client_number} - x", rng.choice(parent_ids[:10]))
        )
    for _ in range(40):
        name = rng.choice(["Minutes", "Minutes", "Minutes 2", "minutes"])
        folder_id = add_node("folder", name, rng.choice(parent_ids))
        export_name = (
            f"{rng.choice(CLIENTS)}_runtime_report_2023-1{rng.randrange(3)}.xlsx"
        )
        add_node(rng.choice(["file", "file", "folder"]), export_name, folder_id)
    for _ in range(150):
        kind = rng.choice(["folder", "folder", "folder", "file"])
        parent_id = rng.choice(parent_ids[-2:] if rng.random() < 0.6 else parent_ids)
        parent_ids.append(add_node(kind, rng.choice(NODE_NAMES), parent_id))
    add_node("file", "a", add_node("folder", "lost", "nowhere"))
    add_node(
        "file",
        "a",
        add_node("folder", "b", add_node("folder", "loop", f"n{len(items) + 1}")),
    )
    return items, list(paths.values())


def _build_body_factories(rng, drive_items, paths):
    """Map each endpoint to its request scopes and a factory for well-formed response bodies."""
    make_object, pick = rng.members, rng.pick
    urls = [
        f"https://h.example{suffix}"
        for suffix in ("//Ab%20/x/", ":8443/a b?x=1/2", "#/x")
    ]

    def make_cursor_page(make_record):
        return make_object(
            data=rng.several(make_record, 4), has_more=pick([False] * 9 + [True])
        )

    def make_process_run():
        process = _random_process(rng)
        return make_object(
            id=pick(RUNS),
            state=pick(TEXTS),
            started_at=pick(TIMESTAMP_STRINGS),
            process=process,
        )

    def make_task():
        return make_object(
            id=pick(RUNS[:6]), name=pick(TEXTS), status=pick(["closed", "Closed"])
        )

    def make_task_page():
        return make_object(
            tasks=rng.several(make_task, 5), last_page=pick([True, False])
        )

    def make_path():
        return rng.maybe(
            rng.choice(paths) + rng.choice([""] * 6 + ["/", "/a", "/nothing/a"])
        )

    def make_request():
        fields = {
            name: pick([*TEXTS, "[[Title]]", "[[Client]]"]) for name in FIELD_NAMES
        }
        fields |= {
            "TemplatePath": make_path(),
            "TargetFolder": make_path(),
            "NewName": pick(["", "new"]),
        }
        fields["TemplateId"] = pick([item["id"] for item in drive_items] + ["nothing"])
        sampled_fields = rng.sample(
            list(fields.items()), rng.choice([0, 6, 10, 12, 12])
        )
        return make_object(id=pick(RUNS), fields=rng.maybe(dict(sampled_fields)))

    def make_pull_request():
        number = pick([1, 2, 2**40])
        user = rng.maybe(make_object(login=pick(LOGINS)))
        return make_object(
            number=number,
            title=pick(TEXTS),
            merged_at=pick(TIMESTAMP_STRINGS),
            user=user,
        )

    def make_completion_choice():
        fragments = ["```", "```html", "\n", "\u00a0", "x", "`"]
        text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        return make_object(message=rng.maybe(make_object(content=rng.maybe(text))))

    def make_workspace():
        organization = rng.maybe(make_object(name=pick(TEXTS[:3])))
        return make_object(
            name=pick(TEXTS[:3]), url=pick([*urls, ""]), organization=organization
        )

    def make_catalogue_page():
        return make_cursor_page(
            lambda: make_object(id=pick(PROCESSES + RUNS[:30]), name=pick(TEXTS[:2]))
        )

    def make_odata_page():
        return make_object(
            value=rng.several(make_request, 12), **{"@odata.nextLink": pick(urls, 0.7)}
        )

    def make_folder():
        return make_object(
            name=pick(TEXTS), lists=rng.several(lambda: _random_process(rng), 4)
        )

    return {
        "workspace": (WORKSPACES, make_workspace),
        "processes": (WORKSPACES, make_catalogue_page),
        "assistants": (WORKSPACES, make_catalogue_page),
        "process-runs": (WORKSPACES, lambda: make_cursor_page(make_process_run)),
        "tasks": (PROCESSES, make_task_page),
        "folder": (RUNS[:9], make_folder),
        "list-items": (["l1", "l2"], make_odata_page),
        "pulls": (["code", "docs"], lambda: rng.several(make_pull_request, 2) or []),
        "user": (
            LOGINS[1:],
            lambda: make_object(name=pick(["", "Sam", "Sam", "ada", "<Zoë>"])),
        ),
        "invoice-send": ([str(invoice_id) for invoice_id in range(250)], dict),
        "completion": (
            ["code"],
            lambda: make_object(choices=rng.several(make_completion_choice, 3)),
        ),
    }


def _random_api_responses(rng, drive_items, paths):
    body_factories = _build_body_factories(rng, drive_items, paths)
    workspace_scan = ["workspace", "processes", "assistants"]
    scans = (
        [workspace_scan] * 70
        + [["invoice-send"]] * 200
        + [[name] for name in list(body_factories)[3:]] * 35
    )
    return _random_responses(rng, body_factories, scans)


def _random_run_responses(rng):
    make_object, pick = rng.members, rng.pick

    def make_page_factory(make_extra_fields):
        def make_record():
            state = pick(["completed", "failed", "Completed"])
            started_at = pick(TIMESTAMP_STRINGS)
            return make_object(
                state=state,
                started_at=started_at,
                duration=pick(SECONDS),
                **make_extra_fields(),
            )

        return lambda: make_object(
            data=rng.several(make_record, 3), has_more=pick([False] * 9 + [True])
        )

    def make_step_fields():
        step_id = pick([*range(550, 700), 2**62])
        return {"id": step_id, "step_name": pick(TEXTS), "error": pick(TEXTS)}

    def make_assistant_fields():
        return {"id": pick(RUNS), "assistant": _random_process(rng)}

    body_factories = {
        "step-runs": (RUNS, make_page_factory(make_step_fields)),
        "assistant-runs": (WORKSPACES, make_page_factory(make_assistant_fields)),
    }
    responses = _random_responses(
        rng, body_factories, [["step-runs"]] * 160 + [["assistant-runs"]] * 40
    )
    return [
        response | {"workspace_id": rng.choice(WORKSPACES)} for response in responses
    ]


def _random_responses(rng, body_factories, scans):
    page_sequences = [[0]] * 20 + [[0, 0], [0, 0], [0, 1], [0, 1, 1], [0, 2], []]
    responses = []
    for scan_id, endpoints in zip(rng.sample(range(20_000), len(scans)), scans):
        scope = rng.choice(body_factories[endpoints[0]][0])
        for endpoint in endpoints:
            for page_no in rng.choice(page_sequences):
                body = json.dumps(
                    body_factories[endpoint][1](), ensure_ascii=rng.random() < 0.5
                )
                # Deliberately malformed bodies: truncated, with trailing data, non-JSON, or missing.
                malformed_bodies = [
                    body[:-1],
                    f"{body} x",
                    f"{body}]",
                    body * 2,
                    "<html>",
                    "",
                    None,
                ]
                responses.append(
                    {
                        "scan_id": scan_id,
                        "endpoint": endpoint,
                        "scope": scope,
                        "page_no": page_no,
                        "status": (
                            200 if rng.random() < 0.95 else rng.choice([201, 429, 500])
                        ),
                        "fetched_at": parse_utc(rng.choice(TIMESTAMPS)),
                        "body": (
                            f" {body}\n"
                            if rng.random() < 0.95
                            else rng.choice(malformed_bodies)
                        ),
                    }
                )
    rng.shuffle(responses)
    return [response | {"response_id": i} for i, response in enumerate(responses)]
