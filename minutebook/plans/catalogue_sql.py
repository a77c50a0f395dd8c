"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.catalogue`."""

from minutebook.plans.loading_sql import (
    LAST_PAGES,
    SCAN_COMPLETENESS,
    WORKSPACE_ATTRIBUTES,
)
from minutebook.plans.shared_sql import entries

LIST_ENDPOINTS = "'processes', 'assistants'"
_COMPARED_COLUMNS = (
    "process_name",
    "workspace_id",
    "workspace_text_id",
    "workspace_name",
    "client_number",
    "client_name",
)

_CLIENT_SCANS_CTE = f"""
    visits AS (
        SELECT client_number, scope, scan_id, CASE
            WHEN NOT has_api_key THEN 'no_api_key' WHEN scan_id IS NULL THEN 'no_scan'
            WHEN complete_listings < 3 THEN 'failed' ELSE 'synced' END AS outcome
        FROM client_orgs
        LEFT JOIN (SELECT scope, scan_id, count(*) FILTER (complete) AS complete_listings
                   FROM ({SCAN_COMPLETENESS}) WHERE endpoint IN ('workspace', {LIST_ENDPOINTS}) GROUP BY 1, 2
                   QUALIFY scan_id = max(scan_id) OVER (PARTITION BY scope))
             ON scope = workspace_id),
    visited_pages AS (
        SELECT * FROM visits JOIN {LAST_PAGES} USING (scope, scan_id) WHERE outcome = 'synced'),
    listed AS (
        SELECT * FROM {entries(LIST_ENDPOINTS, "$.data", "visited_pages")}
        WHERE (entry->>'id') IS NOT NULL)"""

_UPSERT_ROWS_CTE = f"""{_CLIENT_SCANS_CTE},
    winners AS (
        SELECT entry->>'id' AS process_id, entry->>'name' AS process_name, scope AS workspace_id,
               workspace_text_id, workspace_name, client_number, organization_name AS client_name,
               TIMESTAMP '2024-03-01 06:00:00' AS last_synced_at
        FROM listed JOIN (SELECT client_number, {WORKSPACE_ATTRIBUTES} FROM visited_pages
                          WHERE endpoint = 'workspace') USING (client_number)
        QUALIFY row_number() OVER (
            PARTITION BY process_id
            ORDER BY client_number DESC, endpoint, page_no DESC, position DESC) = 1)"""

SYNC_OUTCOMES = f"""
    WITH {_CLIENT_SCANS_CTE}
    SELECT client_number, v.outcome, count(*) FILTER (endpoint = 'processes') AS processes,
           count(*) FILTER (endpoint = 'assistants') AS assistants
    FROM visits v LEFT JOIN listed USING (client_number) GROUP BY 1, 2"""

STORED_DIMENSION = """(
    SELECT * REPLACE (timezone('UTC', last_synced_at) AS last_synced_at) FROM dim_processes)"""

PROCESS_DIMENSION_SYNC = f"""
    WITH {_UPSERT_ROWS_CTE}
    SELECT * FROM winners
    UNION ALL
    SELECT * FROM {STORED_DIMENSION} ANTI JOIN winners USING (process_id)"""

_CHANGED_COLUMNS = ", ".join(
    f"if(d.{c} IS DISTINCT FROM w.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS
)

DIMENSION_CHANGES = f"""
    WITH {_UPSERT_ROWS_CTE}
    SELECT process_id, if(w.process_id IS NULL, d.client_number, w.client_number) AS client_number,
           CASE WHEN d.process_id IS NULL THEN 'insert' WHEN w.process_id IS NULL THEN 'stale'
                WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'same' ELSE 'update' END AS change,
           if(change = 'update', concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
    FROM dim_processes d FULL JOIN winners w USING (process_id)"""

PROCESS_NAME_HISTORY = f"""
    WITH sightings AS (
        SELECT entry->>'id' AS process_id, entry->>'name' AS process_name, scan_id, fetched_at
        FROM {entries(LIST_ENDPOINTS, "$.data")} WHERE process_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY process_id, scan_id ORDER BY response_id DESC, position DESC) = 1),
    versions AS (
        SELECT process_id, process_name, min(scan_id) AS since,
               arg_min(fetched_at, scan_id) AS valid_from, count(*) AS seen
        FROM (SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY scan_id)
                      - row_number() OVER (PARTITION BY process_id, process_name ORDER BY scan_id)
                        AS island
              FROM sightings)
        GROUP BY process_id, process_name, island)
    SELECT process_id, row_number() OVER in_order::INT AS version_no, process_name, valid_from,
           lead(valid_from) OVER in_order AS valid_to, seen AS sightings
    FROM versions WINDOW in_order AS (PARTITION BY process_id ORDER BY since)"""
