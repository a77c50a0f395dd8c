"""DuckDB SQL equivalents of the queries in :mod:`minutebook.plans.accounts`."""

from minutebook.plans.shared_sql import strip_whitespace_sql

FIELDS = """(
    SELECT list_order, id AS account_id, name AS account_name, unnest(custom_fields) AS field,
           generate_subscripts(custom_fields, 1) AS position
    FROM crm_accounts)"""

LAST_FIELDS = f"""(
    SELECT * FROM {FIELDS}
    QUALIFY row_number() OVER (PARTITION BY list_order, field.name ORDER BY position DESC) = 1)"""

CLIENT_ACCOUNTS = f"""(
    SELECT field.value AS client_number, list_order, account_id, account_name FROM {FIELDS}
    WHERE field.name = 'Account #'
    QUALIFY row_number() OVER (PARTITION BY field.value ORDER BY list_order) = 1)"""


def _field_sql(name: str) -> str:
    return f"any_value(field) FILTER (field.name = '{name}')"


def _number_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}.value, '[0-9]{{1,9}}(\.[0-9]{{1,4}})?')
        THEN TRY_CAST({field}.value AS DECIMAL(18,4)) ELSE 0 END"""


def _option_name_sql(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field}.value, '[0-9]+')
        THEN {field}.type_config.options[TRY_CAST({field}.value AS INT)::BIGINT + 1].name END"""


CONTRACT_TERMS = f"""
    SELECT client_number, account_id,
           trunc({_number_sql("fee")})::DECIMAL(18,2) AS monthly_rate,
           trunc({_number_sql("included")})::BIGINT AS included_minutes,
           (CASE WHEN price IS NULL THEN 0.5 ELSE {_number_sql("price")} END)::DECIMAL(18,4)
               AS consumption_rate,
           trunc({_number_sql("bill_day")})::INT AS day_to_bill,
           trunc({_number_sql("lifetime")})::BIGINT AS lifetime_minutes,
           {_option_name_sql("service")} AS service_type, {_option_name_sql("kind")} AS client_type,
           copies.value AS billing_cc
    FROM (SELECT client_number, a.account_id, {_field_sql("Rate")} AS fee,
                 {_field_sql("Included Consumption")} AS included,
                 {_field_sql("Consumption Rate")} AS price, {_field_sql("Day to Bill")} AS bill_day,
                 {_field_sql("Runtime Lifetime")} AS lifetime, {_field_sql("Service Type")} AS service,
                 {_field_sql("Type")} AS kind, {_field_sql("Billing CC")} AS copies
          FROM client_orgs LEFT JOIN {CLIENT_ACCOUNTS} a USING (client_number)
          LEFT JOIN {LAST_FIELDS} USING (list_order)
          GROUP BY 1, 2)"""

CRM_FIELD_OPTIONS = f"""
    WITH defined AS (
        SELECT field.name AS field_name, field.id AS field_id, field.type_config.options AS options,
               list_order, position
        FROM {FIELDS} WHERE field.name IS NOT NULL AND len(field.type_config.options) > 0),
    earliest AS (
        SELECT *, count(DISTINCT options) OVER (PARTITION BY field_name) AS variants FROM defined
        QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY list_order, position) = 1)
    SELECT field_name, (place - 1)::INT AS option_index, field_id, choice.id AS option_id,
           coalesce(choice.name, choice.label) AS option_name, variants
    FROM (SELECT *, unnest(options) AS choice, generate_subscripts(options, 1) AS place
          FROM earliest)"""

BILLING_RECIPIENTS = f"""
    WITH pieces AS (
        SELECT list_order, account_id, unnest(string_split(field.value, ',')) AS piece,
               generate_subscripts(string_split(field.value, ','), 1) AS place
        FROM {LAST_FIELDS} WHERE field.name = 'Billing CC')
    SELECT list_order,
           row_number() OVER (PARTITION BY list_order ORDER BY place)::INT AS recipient_no,
           account_id, address,
           row_number() OVER (PARTITION BY list_order, address ORDER BY place) > 1 AS is_repeat
    FROM (SELECT *, {strip_whitespace_sql("piece")} AS address FROM pieces) WHERE address <> ''"""

CUSTOMER_MATCH = """
    SELECT client_number, count(id) OVER (PARTITION BY client_number) AS match_count,
           id AS customer_id, fully_qualified_name AS customer_name,
           primary_email_addr.address AS email
    FROM client_orgs LEFT JOIN accounting_customers
         ON starts_with(fully_qualified_name, client_number)
    QUALIFY row_number() OVER (PARTITION BY client_number ORDER BY id) = 1"""

CUSTOMER_MATCH_SUGGESTIONS = f"""
    WITH unmatched AS (
        SELECT client_number, lower(regexp_replace(account_name, '[^A-Za-z]', '', 'g')) AS letters
        FROM ({CUSTOMER_MATCH}) JOIN {CLIENT_ACCOUNTS} USING (client_number) WHERE match_count = 0),
    unclaimed AS (
        SELECT id AS customer_id,
               lower(regexp_replace(fully_qualified_name, '[^A-Za-z]', '', 'g')) AS letters
        FROM accounting_customers
        WHERE NOT EXISTS (FROM client_orgs WHERE starts_with(fully_qualified_name, client_number)))
    SELECT *, row_number() OVER (PARTITION BY client_number ORDER BY distance, customer_id)::INT
              AS suggestion_rank
    FROM (SELECT client_number, customer_id, levenshtein(a.letters, b.letters)::INT AS distance
          FROM unmatched a JOIN unclaimed b ON levenshtein(a.letters, b.letters) <= 2
          WHERE length(a.letters) >= 5 AND length(b.letters) >= 5)"""

MASTER_DATA_GAPS = f"""
    WITH numbers AS (
        SELECT DISTINCT list_order, field.value AS client_number FROM {FIELDS}
        WHERE field.name = 'Account #' AND field.value IS NOT NULL)
    SELECT 'client_without_key' AS gap, client_number AS subject, 1::BIGINT AS row_count
    FROM client_orgs WHERE NOT has_api_key
    UNION ALL
    SELECT 'client_without_account', client_number, 1
    FROM client_orgs ANTI JOIN numbers USING (client_number)
    UNION ALL
    SELECT 'client_without_customer', client_number, 1 FROM ({CUSTOMER_MATCH}) WHERE match_count = 0
    UNION ALL
    SELECT 'account_without_client', client_number, count(*)
    FROM numbers ANTI JOIN client_orgs USING (client_number) GROUP BY 2
    UNION ALL
    SELECT 'usage_without_client', organization_id, count(*)
    FROM usage_exports ANTI JOIN client_orgs USING (organization_id)
    WHERE organization_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'invoice_without_customer', i.id, 1
    FROM invoices i ANTI JOIN accounting_customers c ON c.id = i.customer_ref.value"""

LINKED_CLIENT_GROUPS = f"""
    WITH RECURSIVE tied AS (
        SELECT client_number, nullif(organization_id, '') AS organization,
               nullif(workspace_id, '') AS workspace,
               translate(nullif(email, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS mailbox
        FROM client_orgs JOIN ({CUSTOMER_MATCH}) USING (client_number)),
    links AS MATERIALIZED (
        SELECT a.client_number AS here, b.client_number AS there FROM tied a JOIN tied b
        ON a.organization = b.organization OR a.workspace = b.workspace OR a.mailbox = b.mailbox),
    reach(client_number, reached) AS (
        SELECT client_number, client_number FROM client_orgs
        UNION
        SELECT client_number, there FROM reach JOIN links ON here = reached)
    SELECT client_number, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
