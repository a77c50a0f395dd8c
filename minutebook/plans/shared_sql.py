"""DuckDB SQL fragments shared by the reference queries.

The queries read the input tables through views of the same name. They define the expected results,
favoring readability over scalability, and return timestamps as timezone-naive UTC values.
"""


def current(table: str) -> str:
    return f"""(
        SELECT * REPLACE (timezone('UTC', started_at) AS started_at) FROM {table}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""


def parse_integer_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN {column} END)::BIGINT"


def strip_whitespace_sql(expr: str) -> str:
    whitespace_pattern = r"[\pZ\t\n\v\f\r\x{85}]"
    return f"regexp_replace({expr}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"""CASE WHEN regexp_full_match({expr}, '{timestamp_pattern}')
        THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END"""


def url_slug_sql(url: str) -> str:
    path = f"regexp_replace(regexp_replace({url}, '(?s)[?#].*', ''), '^[a-zA-Z]+://[^/]*', '')"
    return f"coalesce(regexp_extract({path}, '[^/]+'), '')"


RESPONSES = """(
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
           CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM api_responses)"""
RUN_RESPONSES = RESPONSES.replace("api_responses", "run_responses")


def entries(endpoints: str, path: str, responses: str = RESPONSES) -> str:
    """Build SQL to unnest a JSON array in valid responses into ``entry`` and ``position``."""
    return f"""(
        SELECT * EXCLUDE (found), unnest(found) AS entry, generate_subscripts(found, 1) AS position
        FROM (SELECT * EXCLUDE (body, doc), json_extract(doc, '{path}[*]') AS found
              FROM {responses} WHERE endpoint IN ({endpoints})))"""


def latest_entries_sql(
    endpoint: str,
    path: str,
    key: str,
    also_by: str = "scope",
    responses: str = RESPONSES,
) -> str:
    """Build SQL to keep the latest ingested entry per ``also_by`` and JSON field ``key``."""
    return f"""(
        SELECT *, count(*) OVER same AS times_seen FROM {entries(repr(endpoint), path, responses)}
        WHERE (entry->>'{key}') IS NOT NULL
        WINDOW same AS (PARTITION BY {also_by}, entry->>'{key}')
        QUALIFY row_number() OVER (same ORDER BY response_id DESC, position DESC) = 1)"""


def latest_valid_response_sql(endpoint: str) -> str:
    return f"""(
        SELECT * FROM {RESPONSES} WHERE endpoint = '{endpoint}' AND doc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY scope ORDER BY response_id DESC) = 1)"""


IS_BILLABLE = """(has_api_key AND regexp_full_match(client_number, '[0-9]+')
    AND TRY_CAST(client_number AS HUGEINT) > 10000)"""
BILLABLE = f"(SELECT * FROM client_orgs WHERE {IS_BILLABLE})"

MINUTES = "coalesce(ceil(duration / 60), 0)::BIGINT"

UNATTENDED_RUNS = f"""(
    SELECT r.*, coalesce(s.steps, 0) AS steps, coalesce(s.timed, 0) AS timed,
           coalesce(s.minutes, 0)::BIGINT AS minutes
    FROM {current("process_runs")} r
    LEFT JOIN (SELECT process_run_id, count(*) AS steps, count(duration) AS timed,
                      sum({MINUTES}) AS minutes
               FROM {current("step_runs")} GROUP BY 1) s ON s.process_run_id = r.id)"""

ASSISTANT_RUNS = f"(SELECT *, {MINUTES} AS minutes FROM {current('assistant_runs')})"

IN_DECEMBER = "started_at BETWEEN '2023-12-01' AND '2023-12-31 23:59:59'"

USAGE_LINES = rf"""(
    SELECT *, {parse_integer_sql("total_minutes")} AS minutes,
           printf('%s-%02d', file_name[15:18], TRY_CAST(file_name[20:-5] AS INT) + 1) AS period
    FROM usage_exports
    WHERE regexp_full_match(file_name, 'account-usage-[0-9]{{4}}-([0-9]|10|11)\.csv'))"""

LIST_ITEMS = f"""(
    SELECT scope AS list_id, entry->>'id' AS item_id,
           CAST(entry->'fields' AS MAP(VARCHAR, VARCHAR)) AS fields
    FROM {latest_entries_sql("list-items", "$.value", "id")})"""
