"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.reports`."""

from minutebook.plans.accounts_sql import CONTRACT_TERMS
from minutebook.plans.shared_sql import (
    ASSISTANT_RUNS,
    BILLABLE,
    IN_DECEMBER,
    UNATTENDED_RUNS,
    parse_integer_sql,
)

_BOTH_MONTHS = """
    coalesce(sum(runtime) FILTER (month(run_date) = 12), 0)::BIGINT AS minutes_2023_12,
    coalesce(sum(runtime) FILTER (month(run_date) = 1), 0)::BIGINT AS minutes_2024_01"""

REPORT_RUN_DATA = f"""
    SELECT client_number, 'unattended' AS kind, id AS run_id,
           CASE WHEN r.process IS NOT NULL THEN coalesce(r.process.name, '') END AS process,
           started_at::DATE AS run_date, minutes AS runtime
    FROM {BILLABLE} JOIN {UNATTENDED_RUNS} r USING (workspace_id)
    WHERE started_at BETWEEN '2023-12-01' AND '2024-01-31 23:59:59'
    UNION ALL
    SELECT client_number, 'assistant', id, assistant.name, started_at::DATE, minutes
    FROM {BILLABLE} JOIN {ASSISTANT_RUNS} USING (workspace_id) WHERE {IN_DECEMBER}"""

RUNTIME_REPORT = f"""
    WITH named AS (SELECT * FROM ({REPORT_RUN_DATA}) WHERE process IS NOT NULL)
    SELECT client_number, is_total, process,
           row_number() OVER (PARTITION BY client_number ORDER BY is_total, process)::INT AS row_no,
           minutes_2023_12, minutes_2024_01
    FROM (SELECT client_number, false AS is_total, process, {_BOTH_MONTHS} FROM named GROUP BY 1, 3
          UNION ALL
          SELECT client_number, true, 'Total', {_BOTH_MONTHS} FROM named GROUP BY 1)"""

DAILY_COMPARE = f"""
    SELECT client_number, day(run_date)::INT AS day_of_month, {_BOTH_MONTHS}
    FROM ({REPORT_RUN_DATA}) GROUP BY 1, 2"""

OVERAGE_SHEET = f"""
    WITH latest AS (
        SELECT client_number, strftime(run_date, '%Y-%m') AS month, sum(runtime)::BIGINT AS total
        FROM ({REPORT_RUN_DATA}) WHERE process IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY client_number ORDER BY month DESC) = 1)
    SELECT client_number, unnest([1, 2, 3, 4, 5]) AS line_no, month,
           unnest(['Prior Month Total Runtime', 'Included Minutes', 'Overage Minutes',
                   'Consumption Rate', 'Total Overage Cost']) AS label,
           unnest([total, included_minutes, extra, consumption_rate,
                   extra * consumption_rate])::DECIMAL(28,4) AS value
    FROM (SELECT *, greatest(total - included_minutes, 0) AS extra
          FROM latest JOIN ({CONTRACT_TERMS}) USING (client_number) WHERE total > 0)"""

REPORT_COLUMN_WIDTHS = f"""
    SELECT client_number, column_name,
           (greatest(max(length(shown)), length(column_name)) + 2)::INT AS width
    FROM (SELECT client_number, unnest(['Process', 'Date', 'Runtime']) AS column_name,
                 unnest([process, run_date::VARCHAR, runtime::VARCHAR]) AS shown
          FROM ({REPORT_RUN_DATA}))
    GROUP BY 1, 2"""

UNATTENDED_EXPORT = f"""
    SELECT client_number, row_id, organization_id, organization_name, process_name, process_id,
           {parse_integer_sql("u.total_minutes")} AS total_minutes,
           {parse_integer_sql("u.on_demand_minutes")} AS on_demand_minutes
    FROM {BILLABLE} JOIN usage_exports u USING (organization_id)
    WHERE file_name = 'account-usage-2024-0.csv'"""

FILE_USAGE = f"""(
    SELECT client_number,
           coalesce(first(organization_name ORDER BY row_id), '') AS organization_name,
           coalesce(sum(total_minutes), 0)::BIGINT AS unattended_minutes
    FROM {BILLABLE} LEFT JOIN ({UNATTENDED_EXPORT}) USING (client_number) GROUP BY 1)"""

ASSISTANT_EXPORT = f"""
    SELECT client_number, id AS run_id, workspace_id AS organization_id, organization_name,
           assistant.id AS process_id, assistant.name AS process_name, state, started_at, duration,
           minutes
    FROM {BILLABLE} JOIN {FILE_USAGE} USING (client_number)
    JOIN {ASSISTANT_RUNS} USING (workspace_id) WHERE {IN_DECEMBER}"""

CLIENT_EXPORT_FILES = f"""
    SELECT client_number, kind, '2024-01' AS period,
           client_number || '_' || kind || '_2024-01' AS export_name, row_count
    FROM (SELECT client_number, 'unattended_processes' AS kind, count(row_id) AS row_count
          FROM {BILLABLE} LEFT JOIN ({UNATTENDED_EXPORT}) USING (client_number) GROUP BY 1
          UNION ALL
          SELECT client_number, 'assistant_processes', count(*) FILTER (kind = 'assistant')
          FROM {BILLABLE} LEFT JOIN ({REPORT_RUN_DATA}) USING (client_number) GROUP BY 1
          UNION ALL
          SELECT client_number, 'runtime_report', count(*) FROM ({REPORT_RUN_DATA}) GROUP BY 1)"""
