"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.loading`."""

from minutebook.plans.shared_sql import (
    LIST_ITEMS,
    RESPONSES,
    RUN_RESPONSES,
    UNATTENDED_RUNS,
    current,
    entries,
    parse_timestamp_sql,
    latest_entries_sql,
    latest_valid_response_sql,
    url_slug_sql,
    strip_whitespace_sql,
)

LAST_PAGES = f"""(
    SELECT *, count(*) OVER page AS answers FROM {RESPONSES}
    WINDOW page AS (PARTITION BY scan_id, scope, endpoint, page_no)
    QUALIFY response_id = max(response_id) OVER page)"""

SCAN_COMPLETENESS = f"""
    SELECT scan_id, scope, endpoint, sum(answers)::BIGINT AS responses, count(*) AS pages,
           count(doc) AS good_pages,
           list(page_no::BIGINT ORDER BY page_no) = range(pages) AND good_pages = pages
               AND last(is_final ORDER BY page_no) AS complete
    FROM (SELECT *, CASE
              WHEN endpoint IN ('processes', 'assistants', 'process-runs', 'step-runs')
                  THEN (doc->>'has_more') IS DISTINCT FROM 'true'
              WHEN endpoint = 'tasks'
                  THEN (doc->>'last_page') IS NOT DISTINCT FROM 'true' OR (doc->>'tasks') IS NULL
              WHEN endpoint = 'list-items' THEN (doc->>'$."@odata.nextLink"') IS NULL
              WHEN endpoint = 'pulls' THEN json(doc)::VARCHAR = '[]'
              ELSE page_no = 0 END AS is_final
          FROM {LAST_PAGES})
    GROUP BY 1, 2, 3"""

WORKSPACE_ATTRIBUTES = f"""
    coalesce(doc->>'name', '') AS workspace_name, {url_slug_sql("doc->>'url'")} AS workspace_text_id,
    coalesce(doc->>'$.organization.name', '') AS organization_name"""

WORKSPACE_DIRECTORY = f"""
    SELECT scope AS workspace_id, {WORKSPACE_ATTRIBUTES}, fetched_at
    FROM {latest_valid_response_sql("workspace")}"""

TASK_PAGES_LOAD = f"""
    SELECT scope AS list_id, entry->>'id' AS task_id, entry->>'name' AS name,
           entry->>'status' AS status, coalesce((entry->>'status') = 'closed', false) AS is_closed,
           times_seen
    FROM {latest_entries_sql("tasks", "$.tasks", "id")}"""

CRM_FOLDER_LISTS = f"""
    WITH folders AS (SELECT *, doc->>'name' AS folder_name FROM {latest_valid_response_sql("folder")})
    SELECT scope AS folder_id, (position - 1)::INT AS list_position, folder_name,
           entry->>'id' AS list_id, entry->>'name' AS list_name,
           count(*) FILTER (NOT is_closed) AS open_tasks,
           count(*) FILTER (is_closed) AS closed_tasks
    FROM {entries("'folder'", "$.lists", "folders")}
    LEFT JOIN ({TASK_PAGES_LOAD}) t ON t.list_id = (entry->>'id') GROUP BY 1, 2, 3, 4, 5"""

LIST_ITEM_PAGES_LOAD = f"""
    WITH items AS {LIST_ITEMS}
    SELECT list_id, item_id, unnest(map_keys(fields)) AS field_name,
           unnest(map_values(fields)) AS field_value
    FROM items
    UNION ALL
    SELECT list_id, item_id, '', NULL FROM items WHERE coalesce(cardinality(fields), 0) = 0"""

PULL_PAGES_LOAD = f"""
    SELECT scope AS repository, (entry->>'number')::BIGINT AS number, entry->>'title' AS title,
           entry->>'$.user.login' AS author_login, {parse_timestamp_sql("entry->>'merged_at'")} AS merged_at
    FROM {latest_entries_sql("pulls", "$", "number")}"""

MODEL_REPLY_CLEANUP = f"""
    WITH replies AS (
        SELECT response_id, {strip_whitespace_sql("doc->>'$.choices[0].message.content'")} AS reply,
               if(starts_with(reply, '```'), reply[strpos(reply, chr(10)) + 1:], reply) AS opened
        FROM {RESPONSES} WHERE endpoint = 'completion' AND doc IS NOT NULL)
    SELECT response_id, {strip_whitespace_sql("if(ends_with(opened, '```'), opened[:-4], opened)")} AS content,
           starts_with(reply, '```') OR ends_with(reply, '```') AS was_fenced
    FROM replies"""

RUN_HISTORY_MERGE = f"""
    WITH polled AS (
        SELECT entry->>'id' AS id, scope AS workspace_id, entry->>'$.process.id' AS process_id,
               entry->>'$.process.name' AS process_name, entry->>'state' AS state,
               {parse_timestamp_sql("entry->>'started_at'")} AS started_at
        FROM {latest_entries_sql("process-runs", "$.data", "id", also_by="endpoint")})
    SELECT *, if(id IN (SELECT id FROM process_runs), 'replaced', 'inserted') AS origin FROM polled
    UNION ALL
    SELECT id, workspace_id, process.id, process.name, state, started_at, 'kept'
    FROM {current("process_runs")} ANTI JOIN polled USING (id)"""


def _upsert_pages_sql(
    kind: str, run_id_col: str, assistant_id_col: str, name_col: str, error_col: str
) -> str:
    """Build SQL to upsert polled runs. Each ``*_col`` is a history table column or NULL."""
    polled_sql = latest_entries_sql(
        f"{kind}-runs", "$.data", "id", "endpoint", RUN_RESPONSES
    )
    return f"""(
        WITH polled AS (
            SELECT '{kind}' AS kind, entry->>'id' AS id, workspace_id,
                   if(kind = 'step', scope, NULL) AS process_run_id,
                   entry->>'$.assistant.id' AS assistant_id, entry->>'$.{name_col}' AS name,
                   entry->>'state' AS state, {parse_timestamp_sql("entry->>'started_at'")} AS started_at,
                   (entry->>'duration')::DOUBLE AS duration, entry->>'error' AS error
            FROM {polled_sql}),
        history AS (SELECT * REPLACE (id::VARCHAR AS id) FROM {current(f"{kind}_runs")})
        SELECT *, if(id IN (SELECT id FROM history), 'replaced', 'inserted') AS origin FROM polled
        UNION ALL
        SELECT '{kind}', id, workspace_id, {run_id_col}, {assistant_id_col}, {name_col}, state, started_at, duration,
               {error_col}, 'kept'
        FROM history ANTI JOIN polled USING (id))"""


_MERGED_STEPS = _upsert_pages_sql(
    "step", "process_run_id", "NULL", "step_name", "error"
)
_MERGED_ASSISTANTS = _upsert_pages_sql(
    "assistant", "NULL", "assistant.id", "assistant.name", "NULL"
)
STEP_PAGES_LOAD = f"{_MERGED_STEPS} UNION ALL {_MERGED_ASSISTANTS}"

_IS_OPEN = "coalesce(state NOT IN ('completed', 'failed'), true)"
STEP_FETCH_PLAN = f"""
    SELECT id AS run_id, workspace_id, coalesce(steps, 0) AS step_count,
           coalesce(unfinished, 0) AS open_steps,
           CASE WHEN {_IS_OPEN} THEN 'run_open' WHEN NOT complete THEN 'listing_incomplete'
                WHEN open_steps > 0 THEN 'steps_open'
                WHEN complete IS NULL AND step_count = 0 THEN 'never_fetched'
                ELSE 'done' END AS verdict
    FROM ({RUN_HISTORY_MERGE})
    LEFT JOIN (SELECT process_run_id, count(*) AS steps, count(*) FILTER ({_IS_OPEN}) AS unfinished
               FROM {_MERGED_STEPS} GROUP BY 1) ON process_run_id = id
    LEFT JOIN (SELECT scope, arg_max(complete, scan_id) AS complete
               FROM ({SCAN_COMPLETENESS.replace("api_responses", "run_responses")})
               WHERE endpoint = 'step-runs' GROUP BY 1) ON scope = id"""

TASK_LOOKUP = f"""
    WITH last AS (
        SELECT entry->>'id' AS task_id, fetched_at >= '2024-02-01' AS is_later, scope AS list_id,
               entry->>'name' AS name, entry->>'status' AS task_status
        FROM {entries("'tasks'", "$.tasks")} WHERE task_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY task_id, is_later ORDER BY response_id DESC, position DESC) = 1)
    SELECT task_id, earlier.task_status AS earlier_status, later.is_later IS NOT NULL AS found,
           later.list_id, later.name, later.task_status AS status
    FROM (FROM last WHERE NOT is_later AND task_status IS DISTINCT FROM 'closed') earlier
    LEFT JOIN (FROM last WHERE is_later) later USING (task_id)"""


def _validation_status_sql(
    table: str, orphan_condition: str, duration_expr: str
) -> str:
    return f"""
        SELECT '{table}' AS source, workspace_id, CASE
            WHEN row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) > 1 THEN 'superseded'
            WHEN NOT EXISTS (FROM client_orgs c WHERE c.workspace_id = t.workspace_id)
                THEN 'unknown_workspace'
            WHEN {orphan_condition} THEN 'orphan_step' WHEN started_at IS NULL THEN 'no_start'
            WHEN {duration_expr} IS NULL THEN 'no_duration' WHEN {duration_expr} < 0 THEN 'negative_duration'
            ELSE 'ok' END AS verdict
        FROM {table} t"""


_IS_ORPHAN = "process_run_id NOT IN (SELECT id FROM process_runs)"

RUN_VALIDATION = f"""
    SELECT source, workspace_id, verdict, count(*) AS row_count
    FROM ({_validation_status_sql("process_runs", "false", "0")} UNION ALL
          {_validation_status_sql("step_runs", _IS_ORPHAN, "duration")} UNION ALL
          {_validation_status_sql("assistant_runs", "false", "duration")})
    GROUP BY 1, 2, 3"""

RUN_LOG_APPEND = f"""
    SELECT 'run-' || r.id AS id, started_at::DATE::VARCHAR AS date_created, organization_id,
           d.client_number, client_name, r.workspace_id AS workspace_uuid, workspace_name,
           r.process.id AS process_uuid, r.process.name AS process_name,
           row_number() OVER (PARTITION BY r.workspace_id, r.process.id ORDER BY started_at, r.id)
               AS run_number,
           r.id AS run_uuid, minutes
    FROM {UNATTENDED_RUNS} r LEFT JOIN dim_processes d ON d.process_id = r.process.id
    LEFT JOIN client_orgs c ON c.client_number = d.client_number WHERE started_at IS NOT NULL"""
