"""Contract terms and usage counters, which the CRM stores as custom fields on each account."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from minutebook.functions.fields import (
    get_selected_option,
    get_last_field,
    filter_records,
    with_field_value,
)
from minutebook.functions.numbers import (
    MONEY,
    RATE,
    number_or_zero,
    whole_number_or_zero,
)
from minutebook.functions.text import comma_list
from minutebook.operators.keyed import first_per_key

# The names of the CRM fields that billing reads and writes.
ACCOUNT_NUMBER_FIELD = "Account #"
PRIOR_MONTH_FIELD = "Runtime Prior Month"
LIFETIME_FIELD = "Runtime Lifetime"
TERM_FIELDS = {
    "monthly_rate": "Rate",
    "included_minutes": "Included Consumption",
    "consumption_rate": "Consumption Rate",
    "day_to_bill": "Day to Bill",
    "lifetime_minutes": LIFETIME_FIELD,
    "service_type": "Service Type",
    "client_type": "Type",
    "billing_cc": "Billing CC",
}
DEFAULT_CONSUMPTION_RATE = Decimal("0.50")


def explode_account_numbers(crm_accounts: DataFrame) -> DataFrame:
    """Return one row per account and ``client_number``, dropping prospects, which have none."""
    account_numbers = filter_records("custom_fields", "name", ACCOUNT_NUMBER_FIELD)[
        "value"
    ]
    return crm_accounts.withColumn(
        "client_number", explode(array_distinct(array_compact(account_numbers)))
    )


def get_first_account_per_client(crm_accounts: DataFrame, *columns) -> DataFrame:
    """Return ``list_order`` and ``columns`` from the first listed account per ``client_number``."""
    client_accounts = explode_account_numbers(crm_accounts).select(
        "client_number", "list_order", *columns
    )
    return first_per_key(client_accounts, ["client_number"], ["list_order"])


def with_contract_terms(clients: DataFrame, crm_accounts: DataFrame) -> DataFrame:
    """Add ``account_id`` and the typed contract terms, joining on ``client_number``.

    Unparseable numbers become 0. The default consumption rate applies only when the field or the
    account is missing: an empty field means that overage minutes are free.
    """
    term_columns = {
        term: get_last_field("custom_fields", name)
        for term, name in TERM_FIELDS.items()
    }
    dropdown_terms = ("service_type", "client_type")
    accounts = get_first_account_per_client(
        crm_accounts.withColumns(term_columns),
        col("id").alias("account_id"),
        col("consumption_rate").isNotNull().alias("has_consumption_rate"),
        *(get_selected_option(col(term)).alias(term) for term in dropdown_terms),
        *(
            col(f"{term}.value").alias(term)
            for term in TERM_FIELDS
            if term not in dropdown_terms
        ),
    )
    consumption_rate = when(
        col("has_consumption_rate"), number_or_zero(col("consumption_rate"))
    ).otherwise(lit(DEFAULT_CONSUMPTION_RATE).cast(RATE))
    return clients.join(accounts, "client_number", "left").select(
        *clients.columns,
        "account_id",
        whole_number_or_zero(col("monthly_rate")).cast(MONEY).alias("monthly_rate"),
        whole_number_or_zero(col("included_minutes")).alias("included_minutes"),
        consumption_rate.alias("consumption_rate"),
        whole_number_or_zero(col("day_to_bill")).cast("int").alias("day_to_bill"),
        whole_number_or_zero(col("lifetime_minutes")).alias("lifetime_minutes"),
        *dropdown_terms,
        "billing_cc",
    )


def usage_counters(
    bills: DataFrame, previous_updates: DataFrame | None = None
) -> DataFrame:
    """Compute both end-of-period counters per client with an account, even if it lacks the fields.

    See :func:`counter_updates` for ``previous_updates``.
    """
    if previous_updates is not None:
        baseline = previous_updates.where(col("field_name") == LIFETIME_FIELD).select(
            "client_number", whole_number_or_zero(col("old_value")).alias("first_found")
        )
        bills = bills.join(baseline, "client_number", "left").withColumn(
            "lifetime_minutes", coalesce("first_found", "lifetime_minutes")
        )
    return bills.where(col("account_id").isNotNull()).select(
        "client_number",
        "account_id",
        col("total_minutes").alias("prior_month_minutes"),
        (col("lifetime_minutes") + col("total_minutes")).alias("lifetime_minutes"),
    )


def counter_updates(
    bills: DataFrame, crm_accounts: DataFrame, previous_updates: DataFrame | None = None
) -> DataFrame:
    """Compute the new value of each usage counter present on a billed client's account.

    ``previous_updates`` comes from an earlier run for the same period and may already be applied.
    To keep reruns idempotent, the lifetime total starts from the value that run read.
    """
    counters = array(
        *(
            get_last_field("custom_fields", name)
            for name in (PRIOR_MONTH_FIELD, LIFETIME_FIELD)
        )
    )
    accounts = get_first_account_per_client(
        crm_accounts,
        col("id").alias("account_id"),
        array_compact(counters).alias("counters"),
    )
    key_columns = ["client_number", "field_name"]
    client_counters = (
        bills.select("client_number", "total_minutes")
        .join(accounts, "client_number")
        .select("*", inline("counters"))
        .withColumnsRenamed(
            {"name": "field_name", "id": "field_id", "value": "old_value"}
        )
    )
    if previous_updates is not None:
        baseline = previous_updates.select(
            *key_columns, struct("old_value").alias("first")
        )
        old_value = when(col("first").isNull(), col("old_value")).otherwise(
            col("first.old_value")
        )
        client_counters = client_counters.join(
            baseline, key_columns, "left"
        ).withColumn("old_value", old_value)
    carryover = when(
        col("field_name") == LIFETIME_FIELD, whole_number_or_zero(col("old_value"))
    )
    new_value = (zeroifnull(carryover) + col("total_minutes")).cast("string")
    return client_counters.select(
        *key_columns,
        "account_id",
        "field_id",
        "old_value",
        new_value.alias("new_value"),
        "list_order",
    )


def with_counters_updated(crm_accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the counter updates to the accounts, leaving all other fields unchanged.

    If an account lists several clients, the highest client number takes precedence.
    """
    new_values = (
        updates.groupBy("list_order")
        .pivot("field_name", [PRIOR_MONTH_FIELD, LIFETIME_FIELD])
        .agg(max_by("new_value", "client_number"))
    )
    updated = crm_accounts.join(new_values, "list_order", "left")
    for name in (PRIOR_MONTH_FIELD, LIFETIME_FIELD):
        fields = with_field_value(col("custom_fields"), name, col(name))
        updated = updated.withColumn("custom_fields", fields)
    return updated.select(crm_accounts.columns)


def get_field_options(crm_accounts: DataFrame) -> DataFrame:
    """Return each drop-down or label field's options, from the first account that defines any.

    ``variants`` above 1 means that an index may map to different options in different accounts.
    """
    fields = (
        crm_accounts.select(
            "list_order", posexplode("custom_fields").alias("position", "field")
        )
        .select(
            col("field.name").alias("field_name"),
            "field.type_config.options",
            col("field.id").alias("field_id"),
            "list_order",
            "position",
        )
        .where(col("field_name").isNotNull() & (size("options") > 0))
    )
    order_by = ["list_order", "position"]
    variants = first_per_key(fields, ["field_name", "options"], order_by)
    definitions = first_per_key(variants, ["field_name"], order_by, variants=count("*"))
    return definitions.select(
        "*", posexplode("options").alias("option_index", "option")
    ).select(
        "field_name",
        "option_index",
        "field_id",
        col("option.id").alias("option_id"),
        coalesce("option.name", "option.label").alias("option_name"),
        "variants",
    )


def billing_recipients(crm_accounts: DataFrame) -> DataFrame:
    """Return one row per address in each account's billing CC list, flagging duplicates."""
    addresses = comma_list(
        get_last_field("custom_fields", TERM_FIELDS["billing_cc"])["value"]
    )
    recipient_no = col("position") + 1
    return (
        crm_accounts.withColumn("addresses", addresses)
        .select("*", posexplode("addresses").alias("position", "address"))
        .select(
            "list_order",
            recipient_no.alias("recipient_no"),
            col("id").alias("account_id"),
            "address",
            (array_position("addresses", col("address")) < recipient_no).alias(
                "is_repeat"
            ),
        )
    )
