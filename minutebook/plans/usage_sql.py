"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.usage`."""

from minutebook.plans.shared_sql import (
    ASSISTANT_RUNS,
    IS_BILLABLE,
    MINUTES,
    UNATTENDED_RUNS,
    USAGE_LINES,
    current,
)

ALL_RUNS = f"""(
    SELECT *, strftime(started_at, '%Y-%m') AS month
    FROM (SELECT 'unattended' AS kind, workspace_id, process.id AS process_id, state, started_at,
                 minutes
          FROM {UNATTENDED_RUNS}
          UNION ALL
          SELECT 'assistant', workspace_id, assistant.id, state, started_at, minutes
          FROM {ASSISTANT_RUNS}))"""

PROCESS_RUN_MINUTES = f"""
    SELECT id AS run_id, workspace_id, started_at, steps AS step_count, timed AS timed_steps,
           minutes
    FROM {UNATTENDED_RUNS}"""

LIFETIME_USAGE = f"""
    SELECT client_number, month,
           coalesce(sum(minutes) FILTER (kind = 'unattended'), 0)::BIGINT AS unattended_minutes,
           coalesce(sum(minutes) FILTER (kind = 'assistant'), 0)::BIGINT AS assistant_minutes,
           sum(sum(minutes)) OVER (PARTITION BY client_number ORDER BY month)::BIGINT
               AS lifetime_minutes
    FROM client_orgs JOIN {ALL_RUNS} USING (workspace_id) WHERE month IS NOT NULL GROUP BY 1, 2"""

TOP_PROCESSES = f"""
    SELECT client_number, month,
           row_number() OVER (own ORDER BY minutes DESC, process_id)::INT AS usage_rank,
           process_id, minutes, minutes / sum(minutes) OVER own AS share
    FROM (SELECT client_number, month, process_id, sum(minutes)::BIGINT AS minutes
          FROM client_orgs JOIN {ALL_RUNS} USING (workspace_id)
          WHERE month IS NOT NULL AND process_id IS NOT NULL GROUP BY 1, 2, 3)
    WHERE minutes > 0 WINDOW own AS (PARTITION BY client_number, month) QUALIFY usage_rank <= 5"""

USAGE_SPIKES = f"""
    WITH days AS (
        SELECT workspace_id, started_at::DATE AS day, sum(minutes)::BIGINT AS minutes
        FROM {ALL_RUNS} WHERE started_at IS NOT NULL GROUP BY 1, 2)
    SELECT d.workspace_id, d.day, d.minutes,
           coalesce(sum(e.minutes) FILTER (e.day >= d.day - 28), 0)::BIGINT AS prior_minutes
    FROM days d JOIN days e ON e.workspace_id = d.workspace_id AND e.day < d.day
    WHERE d.minutes >= 60 GROUP BY 1, 2, 3
    HAVING min(e.day) <= d.day - 28 AND d.minutes * 28 > 5 * prior_minutes"""

UNBILLED_USAGE = f"""
    SELECT workspace_id, month,
           CASE WHEN billable IS NULL THEN 'no_client' WHEN billable = 0 THEN 'not_billable'
                ELSE 'shared' END AS reason,
           coalesce(billable, 0) AS billable_clients, count(*) AS runs,
           sum(minutes)::BIGINT AS minutes
    FROM {ALL_RUNS}
    LEFT JOIN (SELECT workspace_id, count(*) FILTER {IS_BILLABLE} AS billable
               FROM client_orgs GROUP BY 1) USING (workspace_id)
    WHERE month IS NOT NULL AND billable IS DISTINCT FROM 1 GROUP BY 1, 2, 3, 4"""

USAGE_RECONCILIATION = f"""
    SELECT process_id, month, exported_minutes, metered_minutes,
           coalesce(exported_minutes, 0) - coalesce(metered_minutes, 0) AS difference,
           CASE WHEN metered_minutes IS NULL THEN 'export_only'
                WHEN exported_minutes IS NULL THEN 'runs_only'
                WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS verdict
    FROM (SELECT process_id, period AS month, coalesce(sum(minutes), 0)::BIGINT AS exported_minutes
          FROM {USAGE_LINES} WHERE process_id IS NOT NULL GROUP BY 1, 2)
    FULL JOIN (SELECT process_id, month, sum(minutes)::BIGINT AS metered_minutes FROM {ALL_RUNS}
               WHERE kind = 'unattended' AND process_id IS NOT NULL AND month IS NOT NULL
               GROUP BY 1, 2) USING (process_id, month)"""

ROUNDING_UPLIFT = f"""
    WITH steps AS (
        SELECT process_run_id AS id, (duration::VARCHAR::DECIMAL(18,3) * 1000)::BIGINT AS millis
        FROM {current("step_runs")} WHERE duration > 0)
    SELECT workspace_id, strftime(started_at, '%Y-%m') AS month, count(*) AS runs,
           (sum(total)::DECIMAL(28,0) * 0.001)::DECIMAL(28,3) AS seconds,
           sum(by_step)::BIGINT AS step_minutes,
           sum((total + 59999) // 60000)::BIGINT AS run_minutes,
           step_minutes - run_minutes AS uplift_minutes
    FROM {current("process_runs")}
    JOIN (SELECT id, sum(millis) AS total, sum((millis + 59999) // 60000) AS by_step
          FROM steps GROUP BY 1) USING (id)
    WHERE started_at IS NOT NULL GROUP BY 1, 2"""

PROCESS_ACTIVITY = f"""
    SELECT process_id, any_value(client_number) AS client_number,
           CASE WHEN count(d.process_id) = 0 THEN 'unlisted' WHEN count(kind) = 0 THEN 'never_run'
                WHEN max(started_at) >= '2024-02-01' THEN 'active' ELSE 'idle' END AS activity,
           count(kind) AS runs, coalesce(sum(r.minutes), 0)::BIGINT AS minutes,
           count(*) FILTER (state = 'failed') AS failed_runs,
           coalesce(sum(r.minutes) FILTER (state = 'failed'), 0)::BIGINT AS failed_minutes,
           max(started_at) AS last_started_at
    FROM dim_processes d FULL JOIN {ALL_RUNS} r USING (process_id)
    WHERE process_id IS NOT NULL GROUP BY 1"""

PEAK_CONCURRENCY = f"""
    WITH steps AS (
        SELECT * FROM {current("step_runs")} WHERE started_at IS NOT NULL AND duration > 0),
    swept AS (
        SELECT *, sum(change) OVER (PARTITION BY workspace_id ORDER BY moment) AS busy
        FROM (SELECT workspace_id, started_at AS moment, 1 AS change FROM steps
              UNION ALL
              SELECT workspace_id, started_at + to_seconds(ceil(duration)), -1 FROM steps))
    SELECT workspace_id, count(*) FILTER (change = 1) AS steps, max(busy)::BIGINT AS peak,
           first(moment ORDER BY busy DESC, moment) AS peak_at
    FROM swept GROUP BY 1"""

HEAVY_WORKSPACES = """
    SELECT month, workspace_id, sum(count(*)) OVER (PARTITION BY month)::BIGINT AS month_rows,
           count(*) AS estimated_rows
    FROM (SELECT *, strftime(timezone('UTC', fetched_at), '%Y-%m') AS month FROM step_runs)
    GROUP BY 1, 2 QUALIFY estimated_rows >= month_rows * 0.003::DOUBLE"""

# Exact baselines for evaluating the approximate queries and the forecast.
EXACT_ACTIVE_COUNTS = """
    SELECT level, period, count(*) AS row_count, count(DISTINCT workspace_id) AS workspaces,
           count(DISTINCT process_id) AS processes, count(DISTINCT id) AS runs
    FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
                 unnest([day, day[1:7], '']) AS period
          FROM (SELECT *, timezone('UTC', started_at)::DATE::VARCHAR AS day
                FROM (SELECT id, workspace_id, process.id AS process_id, started_at
                      FROM process_runs
                      UNION ALL
                      SELECT id, workspace_id, assistant.id, started_at FROM assistant_runs)
                WHERE started_at IS NOT NULL))
    GROUP BY 1, 2"""

SORTED_STEP_DURATIONS = f"""
    SELECT workspace_id, strftime(started_at, '%Y-%m') AS month,
           list(duration ORDER BY duration) AS durations
    FROM {current("step_runs")} WHERE started_at IS NOT NULL AND duration >= 0 GROUP BY 1, 2"""

FORECAST_ACTUALS = f"""
    SELECT workspace_id,
           coalesce(sum(minutes) FILTER (month = '2024-01'), 0)::BIGINT AS last_minutes,
           coalesce(sum(minutes) FILTER (month = '2024-02'), 0)::BIGINT AS actual_minutes
    FROM {ALL_RUNS} GROUP BY 1 HAVING min(started_at) < '2024-02-01'"""


def _snapshots_sql(table: str) -> str:
    return f"""(
        SELECT * FROM views JOIN {table} ON is_current OR timezone('UTC', fetched_at) <= closes
        QUALIFY row_number() OVER (
            PARTITION BY month, is_current, id ORDER BY fetched_at DESC) = 1)"""


_START_MONTH = "strftime(timezone('UTC', started_at), '%Y-%m')"
USAGE_RESTATEMENT = f"""
    WITH views AS (
        SELECT month, unnest([false, true]) AS is_current,
               (month || '-04 10:00:00')::TIMESTAMP + INTERVAL 1 MONTH AS closes
        FROM (SELECT {_START_MONTH} AS month FROM process_runs
              UNION SELECT {_START_MONTH} FROM assistant_runs)),
    viewed AS (
        SELECT workspace_id, month, is_current, 'unattended' AS kind, id, coalesce(total, 0) AS used
        FROM {_snapshots_sql("process_runs")}
        LEFT JOIN (SELECT month, is_current, process_run_id AS id, sum({MINUTES}) AS total
                   FROM {_snapshots_sql("step_runs")} GROUP BY 1, 2, 3) USING (month, is_current, id)
        WHERE month = {_START_MONTH}
        UNION ALL
        SELECT workspace_id, month, is_current, 'assistant', id, {MINUTES}
        FROM {_snapshots_sql("assistant_runs")} WHERE month = {_START_MONTH})
    SELECT workspace_id, month, coalesce(sum(was), 0)::BIGINT AS closed_minutes,
           coalesce(sum(now), 0)::BIGINT AS current_minutes,
           current_minutes - closed_minutes AS difference,
           count(*) FILTER (was IS NULL) AS added_runs,
           count(*) FILTER (now IS NULL) AS removed_runs,
           count(*) FILTER (was <> now) AS changed_runs
    FROM (SELECT workspace_id, month, max(used) FILTER (NOT is_current) AS was,
                 max(used) FILTER (is_current) AS now
          FROM viewed GROUP BY workspace_id, month, kind, id)
    GROUP BY 1, 2"""
