"""DuckDB SQL equivalent of the query in :mod:`minutebook.plans.schedule`."""

from minutebook.plans.billing_sql import MONTHLY_INVOICE_RUN
from minutebook.plans.catalogue_sql import SYNC_OUTCOMES
from minutebook.plans.digest_sql import MONTHLY_CHANGE_DIGEST
from minutebook.plans.invoices_sql import DAILY_INVOICE_SEND

JOB_ENTRY_POINT = f"""
    SELECT 'create-invoices' AS action, 0 AS exit_code,
           count(*) FILTER (outcome = 'invoiced') AS done_count,
           count(*) FILTER (outcome <> 'invoiced') AS problem_count
    FROM ({MONTHLY_INVOICE_RUN})
    UNION ALL
    SELECT 'send-invoices', 0, count(*) FILTER (status = 'Sent'),
           count(*) FILTER (status LIKE 'Error: %')
    FROM ({DAILY_INVOICE_SEND})
    UNION ALL
    SELECT 'sync-processes', if(bool_or(outcome <> 'synced'), 1, 0),
           count(*) FILTER (outcome = 'synced'), count(*) FILTER (outcome <> 'synced')
    FROM ({SYNC_OUTCOMES})
    UNION ALL SELECT 'digest', 0, count(*), 0 FROM ({MONTHLY_CHANGE_DIGEST})
    UNION ALL SELECT 'none', 1, 0, 0
    UNION ALL SELECT 'two', 1, 0, 0"""
