"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.billing`."""

from minutebook.plans.accounts_sql import (
    CLIENT_ACCOUNTS,
    CONTRACT_TERMS,
    CUSTOMER_MATCH,
    LAST_FIELDS,
)
from minutebook.plans.reports_sql import FILE_USAGE, OVERAGE_SHEET, REPORT_RUN_DATA
from minutebook.plans.shared_sql import (
    ASSISTANT_RUNS,
    BILLABLE,
    IN_DECEMBER,
    USAGE_LINES,
)


def _overage_charge_sql(minutes_col: str) -> str:
    return f"round(greatest({minutes_col} - included_minutes, 0) * consumption_rate, 2)::DECIMAL(18,2)"


_OVERAGE = f"""
    greatest(total_minutes - included_minutes, 0) AS overage_minutes,
    {_overage_charge_sql("total_minutes")} AS overage_amount"""

CLIENT_SCREENING = """
    SELECT client_number,
           CASE WHEN regexp_full_match(client_number, '[0-9]{1,18}')
                THEN TRY_CAST(client_number AS BIGINT) END AS client_value,
           CASE WHEN client_value IS NULL THEN 'bad_number'
                WHEN client_value < 10000 OR client_value >= 20030 THEN 'out_of_range'
                WHEN client_number = '10000' THEN 'own'
                WHEN NOT has_api_key THEN 'no_api_key' ELSE 'selected' END AS verdict
    FROM client_orgs"""

BILLING_PERIODS = """
    SELECT d AS reference_date, d::TIMESTAMP AS current_start,
           d + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS current_end,
           d - INTERVAL 1 MONTH AS prior_start, d - INTERVAL 1 SECOND AS prior_end,
           (date_trunc('month', d) - INTERVAL 1 MONTH)::DATE AS default_reference,
           year(d) || '-' || (month(d) - 1) AS file_date, year(d) || '-' || month(d) AS report_date,
           strftime(d, '%Y-%m') AS minutes_date, strftime(d, '%B %Y') AS month_label
    FROM (SELECT DISTINCT timezone('UTC', started_at)::DATE AS d FROM process_runs
          WHERE started_at IS NOT NULL)"""

BILLED_MINUTES = f"""
    SELECT client_number, organization_name, unattended_minutes, assistant_minutes,
           unattended_minutes + assistant_minutes AS total_minutes
    FROM {FILE_USAGE}
    JOIN (SELECT client_number,
                 coalesce(sum(minutes) FILTER ({IN_DECEMBER}), 0)::BIGINT AS assistant_minutes
          FROM {BILLABLE} LEFT JOIN {ASSISTANT_RUNS} USING (workspace_id) GROUP BY 1)
    USING (client_number)"""

CLIENT_OVERAGE = f"""
    SELECT client_number, organization_name, total_minutes, included_minutes, consumption_rate,
           {_OVERAGE}, false AS amount_too_large
    FROM ({BILLED_MINUTES}) JOIN ({CONTRACT_TERMS}) USING (client_number)"""

_BILLS = f"""(
    SELECT *, {_OVERAGE},
           CASE WHEN account_id IS NULL THEN 'no_contract' WHEN day_to_bill = 0 THEN 'bad_bill_day'
                WHEN customer_id IS NULL THEN 'no_customer' WHEN email IS NULL THEN 'no_email'
                ELSE 'invoiced' END AS outcome,
           CASE WHEN outcome = 'invoiced' THEN make_date(2024, 2, least(day_to_bill, 29)) END
               AS txn_date,
           CASE WHEN client_number IN ('10001', '10004', '10020')
                THEN (txn_date + INTERVAL 1 MONTH)::DATE ELSE txn_date END AS due_date,
           CASE WHEN outcome = 'invoiced' THEN (monthly_rate + overage_amount)::DECIMAL(18,2) END
               AS total_amount
    FROM ({BILLED_MINUTES}) JOIN ({CONTRACT_TERMS}) USING (client_number)
    JOIN ({CUSTOMER_MATCH}) USING (client_number))"""

_INVOICED = f"(SELECT * FROM {_BILLS} WHERE outcome = 'invoiced')"
_HAS_REPORT = f"client_number IN (SELECT client_number FROM ({REPORT_RUN_DATA}))"

MONTHLY_INVOICE_RUN = f"""
    SELECT client_number, outcome, customer_id, total_minutes, overage_minutes, txn_date, due_date,
           total_amount, {_HAS_REPORT} AS has_report
    FROM {_BILLS}"""

INVOICE_RUN_RESTART = f"""
    SELECT client_number, 1::BIGINT AS invoice_count, total_amount,
           b.lifetime_minutes + total_minutes AS lifetime_minutes
    FROM {_INVOICED} b"""

INVOICE_RUN_BATCHES = f"""
    SELECT client_number, outcome, (outcome = 'invoiced')::BIGINT AS invoice_count,
           if(client_number = '10002', (txn_date + INTERVAL 1 MONTH)::DATE, txn_date) AS due_date,
           total_amount,
           if(account_id IS NULL, NULL, b.lifetime_minutes + total_minutes) AS lifetime_minutes,
           coalesce(runs, 0) AS report_rows
    FROM {_BILLS} b
    LEFT JOIN (SELECT client_number, count(*) AS runs FROM ({REPORT_RUN_DATA}) GROUP BY 1)
    USING (client_number)"""

INVOICE_LINES = f"""
    WITH invoiced AS {_INVOICED}
    SELECT client_number, 1 AS line_no, '11' AS item_id, 'Managed Automation Services' AS item_name,
           coalesce(CASE WHEN service_type = 'Managed Service' THEN 'Managed Automation '
               || CASE client_type WHEN 'Client' THEN 'Services'
                                   WHEN 'Client (Maintenance)' THEN 'Maintenance' END
               || ' for the period from ' || strftime(txn_date, '%B %d, %Y') || ' to '
               || strftime(txn_date + INTERVAL 1 MONTH - INTERVAL 1 DAY, '%B %d, %Y') || '.'
           END, '') AS description,
           NULL::BIGINT AS qty, NULL::DECIMAL(18,4) AS unit_price, monthly_rate AS amount
    FROM invoiced
    UNION ALL
    SELECT client_number, 2, '1010000001', 'Runtime Overage Minutes',
           'Runtime Overage for January 2024', overage_minutes, consumption_rate, overage_amount
    FROM invoiced WHERE overage_minutes > 0"""

# Excludes the raw document text, since its JSON formatting is unspecified.
INVOICE_DOCUMENT_MEMBERS = f"""
    SELECT client_number, txn_date::VARCHAR AS txn_date, due_date::VARCHAR AS due_date, customer_id,
           email AS bill_email, nullif(billing_cc, '') AS bill_email_cc,
           CASE WHEN overage_minutes > 0 THEN 2 ELSE 1 END AS line_count, total_amount
    FROM {_INVOICED}"""

INVOICE_ATTACHMENTS = f"""
    SELECT client_number, 'Invoice' AS entity_type, customer_id, txn_date,
           client_number || '_runtime_report_2024-01' AS report, 'Runtime Detail.xlsx' AS file_name,
           'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' AS content_type,
           true AS include_on_send
    FROM {_INVOICED} WHERE {_HAS_REPORT}"""

INVOICE_RECONCILIATION = f"""
    SELECT *, (booked_amount - expected_amount)::DECIMAL(28,2) AS difference,
           CASE WHEN booked_count = 0 THEN 'not_booked' WHEN booked_count > 1 THEN 'several'
                WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'underbilled'
                ELSE 'overbilled' END AS verdict
    FROM (SELECT client_number, customer_id, b.txn_date, total_amount AS expected_amount,
                 count(i.id) AS booked_count,
                 coalesce(sum(total_amt), 0)::DECIMAL(28,2) AS booked_amount
          FROM {_INVOICED} b LEFT JOIN invoices i
               ON i.customer_ref.value = customer_id AND i.txn_date = b.txn_date
          GROUP BY 1, 2, 3, 4)"""

REPORT_INVOICE_GAP = f"""
    SELECT client_number, month AS report_month, total_minutes AS billed_total,
           value::BIGINT AS reported_total, overage_amount AS billed_charge,
           {_overage_charge_sql("reported_total")} AS reported_charge,
           (reported_charge - billed_charge)::DECIMAL(18,2) AS difference
    FROM {_INVOICED} JOIN ({OVERAGE_SHEET}) USING (client_number) WHERE line_no = 1"""

USAGE_WRITE_BACK = f"""
    SELECT client_number, field.name AS field_name, t.account_id, field.id AS field_id,
           field.value AS old_value,
           (total_minutes + if(field.name = 'Runtime Lifetime', lifetime_minutes, 0))::VARCHAR
               AS new_value
    FROM ({BILLED_MINUTES}) JOIN ({CONTRACT_TERMS}) t USING (client_number)
    JOIN {CLIENT_ACCOUNTS} USING (client_number) JOIN {LAST_FIELDS} USING (list_order)
    WHERE field.name IN ('Runtime Prior Month', 'Runtime Lifetime')"""

BILLING_BACKFILL = f"""
    WITH lines AS {USAGE_LINES}, assisted AS {ASSISTANT_RUNS},
    due AS (SELECT *, unnest((SELECT list(DISTINCT period) FROM lines)) AS period FROM {BILLABLE}),
    metered AS (
        SELECT client_number, period, (
            (SELECT coalesce(sum(minutes), 0) FROM lines l
             WHERE l.organization_id = due.organization_id AND l.period = due.period) +
            (SELECT coalesce(sum(minutes), 0) FROM assisted a
             WHERE a.workspace_id = due.workspace_id AND started_at
                   BETWEEN (due.period || '-01')::DATE - INTERVAL 1 MONTH
                       AND (due.period || '-01')::DATE - INTERVAL 1 SECOND)
        )::BIGINT AS total_minutes FROM due)
    SELECT client_number, period, total_minutes, {_OVERAGE}
    FROM metered JOIN ({CONTRACT_TERMS}) USING (client_number)"""

PERIOD_ALIGNMENT_GAP = f"""
    SELECT client_number, total_minutes AS billed_total,
           unattended_minutes + january AS aligned_total,
           {_overage_charge_sql("billed_total")} AS billed_charge, {_overage_charge_sql("aligned_total")} AS aligned_charge,
           (aligned_charge - billed_charge)::DECIMAL(18,2) AS difference
    FROM ({BILLED_MINUTES}) JOIN ({CONTRACT_TERMS}) USING (client_number)
    JOIN (SELECT client_number,
                 sum(if(strftime(started_at, '%Y-%m') = '2024-01', minutes, 0))::BIGINT
                     AS january
          FROM {BILLABLE} LEFT JOIN {ASSISTANT_RUNS} USING (workspace_id) GROUP BY 1)
    USING (client_number)"""
