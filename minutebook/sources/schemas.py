"""Explicit schemas for the input tables and response bodies. Schema inference is never used."""

_ID_NAME_STRUCT = "struct<id: string, name: string>"

TABLE_SCHEMAS = {
    "client_orgs": """
        client_number string, organization_id string, workspace_id string, has_api_key boolean""",
    "process_runs": f"""
        id string, workspace_id string, process {_ID_NAME_STRUCT}, state string,
        started_at timestamp_ltz, fetched_at timestamp_ltz""",
    "step_runs": """
        id bigint, process_run_id string, workspace_id string, step_name string, state string,
        started_at timestamp_ltz, duration double, error string, fetched_at timestamp_ltz""",
    "assistant_runs": f"""
        id string, workspace_id string, assistant {_ID_NAME_STRUCT}, state string,
        started_at timestamp_ltz, duration double, fetched_at timestamp_ltz""",
    "usage_exports": """
        row_id bigint, file_name string, organization_id string, organization_name string,
        process_name string, process_id string, total_minutes string, on_demand_minutes string""",
    "crm_accounts": """
        list_order bigint, id string, name string, status string,
        custom_fields array<struct<
            id: string, name: string, value: string,
            type_config: struct<options: array<struct<id: string, name: string, label: string>>>
        >>""",
    "accounting_customers": """
        id string, fully_qualified_name string, primary_email_addr struct<address: string>,
        parent_ref struct<value: string>""",
    "invoices": """
        id string, doc_number string, customer_ref struct<value: string, name: string>,
        txn_date date, due_date date, total_amt decimal(18,2),
        line_items array<struct<
            detail_type: string, description: string, amount: decimal(18,2),
            sales_item_line_detail: struct<
                item_ref: struct<value: string, name: string>,
                unit_price: decimal(18,4), qty: bigint
            >
        >>,
        recurring_info struct<
            name: string, active: boolean,
            schedule_info: struct<
                interval_type: string, num_interval: int, day_of_month: int, start_date: date
            >
        >,
        created_at timestamp_ltz""",
    "dim_processes": """
        process_id string, process_name string, workspace_id string, workspace_text_id string,
        workspace_name string, client_number string, client_name string,
        last_synced_at timestamp_ltz""",
    "pull_requests": """
        number bigint, title string, body string, base_ref string, created_at timestamp_ltz,
        merged_at timestamp_ltz, author struct<login: string>,
        reviews array<struct<state: string, login: string>>, app_label string""",
    "drive_items": """
        id string, name string, kind string, parent_reference struct<drive_id: string, id: string>,
        size bigint, content string""",
    "api_responses": """
        response_id bigint, scan_id bigint, endpoint string, scope string, page_no int, status int,
        fetched_at timestamp_ltz, body string""",
    "run_responses": """
        response_id bigint, scan_id bigint, endpoint string, scope string, page_no int, status int,
        fetched_at timestamp_ltz, body string, workspace_id string""",
}


def _cursor_page_schema(entry_schema: str) -> str:
    return f"struct<data: array<{entry_schema}>, has_more: boolean, next: string>"


def _linked_page_schema(entry_schema: str) -> str:
    return f"struct<value: array<{entry_schema}>, `@odata.nextLink`: string>"


BODY_SCHEMAS = {
    "workspace": f"struct<id: string, name: string, url: string, organization: {_ID_NAME_STRUCT}>",
    "processes": _cursor_page_schema(_ID_NAME_STRUCT),
    "assistants": _cursor_page_schema(_ID_NAME_STRUCT),
    "process-runs": _cursor_page_schema(
        f"struct<id: string, state: string, started_at: string, process: {_ID_NAME_STRUCT}>"
    ),
    "assistant-runs": _cursor_page_schema(
        f"""struct<id: string, state: string, started_at: string, duration: double,
            assistant: {_ID_NAME_STRUCT}>"""
    ),
    "step-runs": _cursor_page_schema(
        """struct<id: bigint, state: string, started_at: string, duration: double,
            step_name: string, error: string>"""
    ),
    "tasks": """struct<
        tasks: array<struct<id: string, name: string, status: string>>, last_page: boolean>""",
    "folder": f"struct<id: string, name: string, lists: array<{_ID_NAME_STRUCT}>>",
    "site-lists": _linked_page_schema(_ID_NAME_STRUCT),
    "list-items": _linked_page_schema(
        "struct<id: string, fields: map<string, string>>"
    ),
    "drive-items": _linked_page_schema(
        """struct<id: string, name: string, size: bigint, folder: struct<childCount: bigint>,
            parentReference: struct<driveId: string, id: string>>"""
    ),
    "pulls": """array<
        struct<number: bigint, title: string, merged_at: string, user: struct<login: string>>>""",
    "user": "struct<login: string, name: string>",
    "completion": "struct<choices: array<struct<message: struct<content: string>>>>",
}
