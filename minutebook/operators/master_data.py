"""Match clients, CRM accounts and accounting customers, and report unmatched records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, zeroifnull

from minutebook.functions.text import ascii_lower, normalize_name
from minutebook.operators import crm
from minutebook.operators.graphs import smallest_linked
from minutebook.operators.keyed import (
    first_per_key,
    join_skewed_to_aggregate,
    with_row_number,
    union_by_name,
)
from minutebook.operators.prefixes import with_prefixes
from minutebook.operators.spelling import find_fuzzy_matches
from minutebook.sinks.scratch import materialize

_MIN_MATCH_NAME_LENGTH = 5


def _with_client_number_prefixes(
    customers: DataFrame, client_orgs: DataFrame
) -> DataFrame:
    return with_prefixes(
        customers, "fully_qualified_name", client_orgs, "client_number"
    )


def customer_match(client_orgs: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each client to the lowest-ID customer whose name starts with the client number."""
    candidates = _with_client_number_prefixes(customers, client_orgs).select(
        "client_number",
        col("id").alias("customer_id"),
        col("fully_qualified_name").alias("customer_name"),
        col("primary_email_addr.address").alias("email"),
    )
    first_matches = first_per_key(
        candidates, ["client_number"], ["customer_id"], matches=count("*")
    )
    return client_orgs.join(first_matches, "client_number", "left").select(
        "client_number",
        zeroifnull("matches").alias("match_count"),
        "customer_id",
        "customer_name",
        "email",
    )


def suggest_customer_matches(
    client_orgs: DataFrame, crm_accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Suggest ranked fuzzy name matches between unmatched clients and unmatched customers."""
    customer_prefixes = _with_client_number_prefixes(customers, client_orgs)
    distinct_prefixes = customer_prefixes.select("client_number").distinct()
    unmatched_clients = (
        crm.get_first_account_per_client(crm_accounts, "name")
        .join(client_orgs, "client_number", "left_semi")
        .join(distinct_prefixes, "client_number", "left_anti")
    )
    matched_customers = customer_prefixes.join(
        client_orgs, "client_number", "left_semi"
    )
    unmatched_customers = customers.join(
        matched_customers, "id", "left_anti"
    ).withColumnRenamed("id", "customer_id")

    client_names = _normalize_names(unmatched_clients, "client_number", "name")
    customer_names = _normalize_names(
        unmatched_customers, "customer_id", "fully_qualified_name"
    )
    pairs = (
        find_fuzzy_matches(
            client_names.select("letters"), customer_names.select("letters")
        )
        .join(client_names.withColumnRenamed("letters", "word"), "word")
        .join(customer_names.withColumnRenamed("letters", "other"), "other")
        .select("client_number", "customer_id", "distance")
    )
    ranked = with_row_number(
        pairs, ["client_number"], ["distance", "customer_id"], "suggestion_rank"
    )
    return ranked.withColumn("suggestion_rank", col("suggestion_rank").cast("int"))


def _normalize_names(rows: DataFrame, key_col: str, name_col: str) -> DataFrame:
    normalized = rows.select(key_col, normalize_name(name_col).alias("letters"))
    return materialize(normalized.where(length("letters") >= _MIN_MATCH_NAME_LENGTH))


def find_master_data_gaps(
    client_orgs: DataFrame,
    crm_accounts: DataFrame,
    customers: DataFrame,
    usage_exports: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Report missing master data: one row per gap type and ``subject``, with affected row counts."""
    client_col = "client_number"
    org_col = "organization_id"
    accounts = crm.explode_account_numbers(crm_accounts).groupBy(client_col).count()
    unmatched_accounts = accounts.join(client_orgs, client_col, "anti")
    customer_prefixes = (
        _with_client_number_prefixes(customers, client_orgs)
        .select(client_col)
        .distinct()
    )
    usage = usage_exports.dropna(subset=org_col).groupBy(org_col).count()
    unmatched_usage = usage.join(
        client_orgs.select(org_col).distinct(), org_col, "anti"
    )
    customer_ids = customers.select(col("id").alias("customer_id"))
    invoice_customers = invoices.select(
        "id", col("customer_ref.value").alias("customer_id")
    )

    def label_gaps(
        gap_type: str, rows: DataFrame, subject_col: str, has_count: bool = False
    ) -> DataFrame:
        row_count = col("count") if has_count else lit(1).cast("bigint")
        return rows.select(lit(gap_type), subject_col, row_count).toDF(
            "gap", "subject", "row_count"
        )

    return union_by_name(
        label_gaps(
            "client_without_key", client_orgs.where(~col("has_api_key")), client_col
        ),
        label_gaps(
            "client_without_account",
            client_orgs.join(accounts, client_col, "anti"),
            client_col,
        ),
        label_gaps(
            "client_without_customer",
            client_orgs.join(customer_prefixes, client_col, "anti"),
            client_col,
        ),
        label_gaps(
            "account_without_client", unmatched_accounts, client_col, has_count=True
        ),
        label_gaps("usage_without_client", unmatched_usage, org_col, has_count=True),
        label_gaps(
            "invoice_without_customer",
            invoice_customers.join(customer_ids, "customer_id", "anti"),
            "id",
        ),
    )


def group_linked_clients(client_orgs: DataFrame, customers: DataFrame) -> DataFrame:
    """Group clients into connected components by shared organization, workspace or email address.

    Clients that share a value each get an edge to the lowest client number among them rather than
    to one another, so the edge count stays linear in the number of clients.
    """
    emails = customer_match(client_orgs, customers).select(
        "client_number", ascii_lower("email").alias("mailbox")
    )
    attributes = materialize(
        client_orgs.join(emails, "client_number")
        .unpivot(
            "client_number",
            ["organization_id", "workspace_id", "mailbox"],
            "kind",
            "value",
        )
        .where(col("value") != "")
    )
    shared_values = (
        attributes.groupBy("kind", "value")
        .agg(F.min("client_number").alias("smallest"), count("*").alias("clients"))
        .where(col("clients") > 1)
    )
    edges = join_skewed_to_aggregate(
        attributes, shared_values, ["kind", "value"]
    ).select("client_number", "smallest")
    non_root_members = smallest_linked(edges.toDF("a", "b")).toDF(
        "client_number", "group_id"
    )
    non_root_counts = non_root_members.groupBy("group_id").agg(
        count("*").alias("followers")
    )
    members = client_orgs.join(non_root_members, "client_number", "left").select(
        "client_number", coalesce("group_id", "client_number").alias("group_id")
    )
    return join_skewed_to_aggregate(
        members, non_root_counts, "group_id", "left"
    ).select(
        "client_number", "group_id", (zeroifnull("followers") + 1).alias("group_size")
    )
