"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.invoices`."""

EXCLUDED_NAMES = "('10002 - Quenmoth Tax Partners', '10003 - ostrevane payroll')"

_SALES_LINES = """(
    SELECT id, txn_date, customer_ref.value AS customer_id, line.amount,
           unnest(line.sales_item_line_detail)
    FROM (SELECT *, unnest(line_items) AS line FROM invoices WHERE txn_date IS NOT NULL)
    WHERE line.detail_type = 'SalesItemLineDetail')"""

_LATEST_SEND_RESPONSES = """(
    SELECT scope AS id, arg_max(status, response_id) AS answer FROM api_responses
    WHERE endpoint = 'invoice-send' GROUP BY 1)"""

DAILY_INVOICE_SEND = f"""
    SELECT id, coalesce(doc_number, 'N/A') AS invoice_num,
           coalesce(customer_ref.name, 'Unknown') AS name, txn_date::VARCHAR AS invoice_date,
           coalesce(due_date::VARCHAR, '') AS invoice_due, coalesce(total_amt, 0) AS amount,
           CASE WHEN amount = 0 THEN 'Zero Amount'
                WHEN name IN {EXCLUDED_NAMES} THEN 'Excluded - Do Not Send'
                WHEN answer IS NULL THEN 'Not Sent' WHEN answer = 200 THEN 'Sent'
                ELSE 'Error: ' || answer END AS status
    FROM invoices
    LEFT JOIN {_LATEST_SEND_RESPONSES} USING (id)
    WHERE txn_date = '2024-02-01'"""

DAILY_INVOICE_SUMMARY = """
    SELECT txn_date, count(*) AS invoice_count,
           coalesce(sum(total_amt), 0)::DECIMAL(28,2) AS total_amount,
           if(total_amount < 0, '-', '') || format('{:,}', trunc(abs(total_amount))::BIGINT)
               || right(total_amount::VARCHAR, 3) AS total_text,
           '<p>' || invoice_count || ' invoices, ' || total_text || ' in all.</p>' AS mail_text
    FROM invoices WHERE txn_date IS NOT NULL GROUP BY 1"""

UNSENT_INVOICES = f"""
    SELECT id, coalesce(customer_ref.name, 'Unknown') AS name, txn_date, total_amt AS amount,
           coalesce('Error: ' || answer, 'Not Sent') AS status,
           timezone('UTC', created_at)::DATE > txn_date AS backdated
    FROM invoices LEFT JOIN {_LATEST_SEND_RESPONSES} USING (id)
    WHERE txn_date IS NOT NULL AND total_amt <> 0 AND name NOT IN {EXCLUDED_NAMES}
      AND answer IS DISTINCT FROM 200"""

INVOICE_LINE_AUDIT = f"""
    SELECT id, total_amt, count(l.id)::INT AS sales_lines,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS line_total,
           count(*) FILTER (amount <> round(qty * unit_price, 2))::INT AS mispriced_lines,
           CASE WHEN total_amt IS NULL THEN 'no_total' WHEN sales_lines = 0 THEN 'no_lines'
                WHEN total_amt <> line_total THEN 'total_differs'
                WHEN mispriced_lines > 0 THEN 'mispriced' ELSE 'ok' END AS verdict
    FROM invoices i LEFT JOIN {_SALES_LINES} l USING (id)
    WHERE i.txn_date IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_INVOICES = """
    SELECT id, first(id) OVER (same ORDER BY created_at, id) AS original_id,
           customer_ref.value AS customer_id, txn_date, total_amt, count(*) OVER same AS copies
    FROM invoices
    WHERE customer_ref.value IS NOT NULL AND txn_date IS NOT NULL AND total_amt IS NOT NULL
    WINDOW same AS (PARTITION BY customer_ref.value, txn_date, total_amt, line_items)
    QUALIFY id <> original_id"""

_REVENUE = """
    count(*) AS line_count, count(DISTINCT id) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(qty), 0)::BIGINT AS quantity,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS revenue"""

REVENUE_BY_ITEM = f"""
    WITH lines AS (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM {_SALES_LINES})
    SELECT 'item' AS level, month, coalesce(item_ref.value, '') AS item_id, {_REVENUE}
    FROM lines GROUP BY 2, 3
    UNION ALL SELECT 'month', month, '', {_REVENUE} FROM lines GROUP BY 2
    UNION ALL SELECT 'all', '', '', {_REVENUE} FROM lines"""

CUSTOMER_TREE_REVENUE = """
    WITH RECURSIVE tree(top, id, depth) AS (
        SELECT id, id, 0
        FROM accounting_customers c ANTI JOIN accounting_customers p ON p.id = c.parent_ref.value
        UNION ALL
        SELECT top, c.id, depth + 1 FROM tree JOIN accounting_customers c
        ON c.parent_ref.value = tree.id)
    SELECT top AS customer_id, count(DISTINCT tree.id) AS members, max(depth) AS max_depth,
           count(i.id) AS invoice_count,
           coalesce(sum(total_amt) FILTER (depth = 0), 0)::DECIMAL(28,2) AS own_revenue,
           coalesce(sum(total_amt), 0)::DECIMAL(28,2) AS revenue
    FROM tree LEFT JOIN invoices i ON i.customer_ref.value = tree.id AND txn_date IS NOT NULL
    GROUP BY 1"""

RECURRING_INVOICE_LINES = """
    SELECT id AS template_id, coalesce(place, 0)::INT AS line_no, customer_ref.value AS customer_id,
           recurring_info.name AS template_name, recurring_info.active,
           unnest(recurring_info.schedule_info), line.detail_type, line.amount,
           line.sales_item_line_detail.item_ref.value AS item_id,
           line.sales_item_line_detail.unit_price, line.sales_item_line_detail.qty
    FROM invoices
    LEFT JOIN (SELECT id, unnest(line_items) AS line, generate_subscripts(line_items, 1) AS place
               FROM invoices) USING (id)
    WHERE recurring_info IS NOT NULL"""

RECURRING_SCHEDULE = """
    SELECT id AS template_id, day::DATE AS bill_date, customer_id, amount
    FROM (SELECT id, customer_ref.value AS customer_id, coalesce(total_amt, 0) AS amount,
                 unnest(recurring_info.schedule_info),
                 unnest(generate_series(DATE '2024-03-01', DATE '2025-02-28', INTERVAL 1 DAY))
                     AS day
          FROM invoices WHERE recurring_info.active)
    WHERE day >= start_date AND CASE
        WHEN num_interval < 1 THEN false
        WHEN interval_type IN ('Daily', 'Weekly') THEN date_diff('day', start_date, day)
            % (num_interval::BIGINT * if(interval_type = 'Daily', 1, 7)) = 0
        WHEN interval_type IN ('Monthly', 'Yearly') THEN date_diff('month', start_date, day)
            % (num_interval::BIGINT * if(interval_type = 'Monthly', 1, 12)) = 0
            AND dayofmonth(day) = least(if(day_of_month >= 1, day_of_month, dayofmonth(start_date)),
                                        dayofmonth(last_day(day))) END"""
