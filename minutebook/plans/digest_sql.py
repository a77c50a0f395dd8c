"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.digest`."""

from minutebook.plans.shared_sql import latest_valid_response_sql, strip_whitespace_sql

_MERGED_PULLS_CTE = """
    merged AS (
        SELECT *, strftime(timezone('UTC', merged_at), '%Y-%m') AS month,
               coalesce(app_label, 'Unassigned') AS app
        FROM pull_requests WHERE base_ref = 'main' AND merged_at IS NOT NULL)"""

_PARTICIPANTS_CTE = f"""{_MERGED_PULLS_CTE},
    people AS (
        SELECT number, month, app, author.login, true AS wrote FROM merged
        UNION
        SELECT number, month, app, review.login, false
        FROM (SELECT *, unnest(reviews) AS review FROM merged)
        WHERE review.state = 'APPROVED' AND review.login IS NOT NULL
          AND review.login IS DISTINCT FROM author.login)"""

_NAMED_PARTICIPANTS_CTE = f"""{_PARTICIPANTS_CTE},
    named AS (
        SELECT people.*, coalesce(nullif(doc->>'name', ''), login) AS name
        FROM people LEFT JOIN {latest_valid_response_sql("user")} ON scope = login)"""

MONTHLY_CHANGE_DIGEST = f"""
    WITH {_NAMED_PARTICIPANTS_CTE}
    SELECT number, 'January 2024' AS month_label, author_name, reviewers,
           'PR #' || number || ': ' || coalesce(title, '') || ' | Author: ' || author_name
               || ' | Reviewers: ' || reviewers || ' | Description: '
               || {strip_whitespace_sql("coalesce(body, '')")} AS line
    FROM merged
    JOIN (SELECT number, coalesce(any_value(name) FILTER (wrote), '') AS author_name,
                 coalesce(string_agg(name, ', ' ORDER BY login) FILTER (NOT wrote), '') AS reviewers
          FROM named GROUP BY 1) USING (number)
    WHERE month = '2024-01'"""

APP_CONTRIBUTORS = f"""
    WITH {_NAMED_PARTICIPANTS_CTE},
    tagged AS (
        SELECT month, app, name, CASE WHEN bool_and(wrote) THEN '(A) '
               WHEN bool_or(wrote) THEN '(A/R) ' ELSE '(R) ' END AS tag
        FROM named GROUP BY 1, 2, 3)
    SELECT month, app, row_number() OVER (PARTITION BY month ORDER BY app)::INT AS app_order,
           pull_count, coalesce(string_agg(tag || name, '<br>' ORDER BY name), '') AS contributors
    FROM tagged JOIN (SELECT month, app, count(*) AS pull_count FROM merged GROUP BY 1, 2)
    USING (month, app) GROUP BY month, app, pull_count"""


def _escape_table_cell_sql(expr: str) -> str:
    return f"replace(translate({expr}, chr(10) || chr(13), '  '), '|', '&#124;')"


DIGEST_APP_PAGE = f"""
    WITH {_MERGED_PULLS_CTE}
    SELECT number, month, app, dense_rank() OVER (ORDER BY month DESC)::INT AS section_no,
           row_number() OVER section AS piece_no,
           CASE WHEN lag(app) OVER section = app THEN '<br>' ELSE
               if(piece_no > 1, ' |\n', strftime((month || '-01')::DATE, '## %B %Y')
                   || '\n\n| App / Library | Author/Reviewer | Updates |\n|---|---|---|\n')
               || '| ' || {_escape_table_cell_sql("app")} || ' | ' || {_escape_table_cell_sql("contributors")} || ' | ' END
           || '- ' || {_escape_table_cell_sql("coalesce(title, '')")}
           || if(lead(app) OVER section IS NULL, ' |\n\n---\n\n', '') AS piece
    FROM merged JOIN ({APP_CONTRIBUTORS}) USING (month, app)
    WINDOW section AS (PARTITION BY month ORDER BY app_order, number)"""

REVIEW_WORKLOAD = f"""
    WITH {_PARTICIPANTS_CTE}
    SELECT month, login, count(*) FILTER (wrote) AS authored,
           count(*) FILTER (wrote AND alone) AS unapproved, count(*) FILTER (NOT wrote) AS approved
    FROM (SELECT *, bool_and(wrote) OVER (PARTITION BY number) AS alone FROM people)
    WHERE login IS NOT NULL GROUP BY 1, 2"""

CHANGED_FILES_BY_MODULE = f"""
    WITH {_MERGED_PULLS_CTE}
    SELECT month, parts[2] AS module, count(DISTINCT number) AS pull_count,
           count(DISTINCT path) AS file_count, count(DISTINCT (number, path)) AS change_count
    FROM (SELECT *, string_split(path, '/') AS parts
          FROM (SELECT month, number, unnest(regexp_extract_all(body, '[A-Za-z0-9_./-]+')) AS path
                FROM merged))
    WHERE path LIKE 'libs/%.py' AND len(parts) >= 3 AND NOT list_contains(parts, '')
    GROUP BY 1, 2"""

DIGEST_ARCHIVE = rf"""
    WITH {_MERGED_PULLS_CTE}
    SELECT month, row_number() OVER (ORDER BY month DESC)::INT AS section_no,
           '## ' || strftime((month || '-01')::DATE, '%B %Y') || e'\n\n'
               || string_agg('| ' || app || ' | ' || changes || e' |\n', '' ORDER BY app)
               || e'\n---\n\n' AS section
    FROM (SELECT month, app, count(*) AS changes FROM merged GROUP BY 1, 2) GROUP BY month"""
