"""Queries on the master data: the client table, the CRM and the accounting customers."""

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import crm, master_data
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables


def contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's typed contract terms."""
    tables = Tables(spark, data_dir)
    return crm.with_contract_terms(
        tables.client_orgs.select("client_number"), tables.crm_accounts
    )


def crm_field_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options of every drop-down and label field."""
    return crm.get_field_options(Tables(spark, data_dir).crm_accounts)


def billing_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual email addresses copied on each account's invoices."""
    return crm.billing_recipients(Tables(spark, data_dir).crm_accounts)


def customer_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match clients to accounting customers. Unmatched clients are also saved as rejects."""
    tables = Tables(spark, data_dir)
    matches = master_data.customer_match(
        tables.client_orgs, tables.accounting_customers
    )
    return Store(spark, out_dir).save_with_rejects(
        "customer_matches", matches, "match_count = 0"
    )


def customer_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest customers by fuzzy name match for clients with no match on client number."""
    tables = Tables(spark, data_dir)
    return master_data.suggest_customer_matches(
        tables.client_orgs, tables.crm_accounts, tables.accounting_customers
    )


def master_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with no matching record in another system."""
    tables = Tables(spark, data_dir)
    return master_data.find_master_data_gaps(
        tables.client_orgs,
        tables.crm_accounts,
        tables.accounting_customers,
        tables.usage_exports,
        tables.invoices,
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that share an identifier and so might be billed for the same work."""
    tables = Tables(spark, data_dir)
    return master_data.group_linked_clients(
        tables.client_orgs, tables.accounting_customers
    )
