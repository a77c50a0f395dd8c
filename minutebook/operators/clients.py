"""Select the clients for a billing run and join workspace results to clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from minutebook.functions.numbers import is_digits
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.settings import ClientRange

SELECTED = "selected"


def screening_status(limits: ClientRange) -> Column:
    """Return ``selected`` or the first exclusion reason. Malformed rows never fail the job."""
    number = col("client_number")
    # Cast to double so that numbers of any length compare correctly against the limits.
    value = number.try_cast("double")
    is_out_of_range = value < limits.lower
    if limits.upper is not None:
        is_out_of_range |= value >= limits.upper
    return (
        when(~is_digits(number, limits.max_digits), "bad_number")
        .when(is_out_of_range, "out_of_range")
        .when(number == limits.own_number, "own")
        .when(~col("has_api_key"), "no_api_key")
        .otherwise(SELECTED)
    )


def screen_clients(client_orgs: DataFrame, limits: ClientRange) -> DataFrame:
    """Return every client with its parsed client number and screening status."""
    number = col("client_number")
    value = when(is_digits(number, limits.max_digits), number.try_cast("bigint"))
    return client_orgs.select(
        number, value.alias("client_value"), screening_status(limits).alias("verdict")
    )


def is_billable(limits: ClientRange) -> Column:
    return screening_status(limits) == SELECTED


def billable(client_orgs: DataFrame, limits: ClientRange = ClientRange()) -> DataFrame:
    return client_orgs.where(is_billable(limits))


def join_to_clients(by_workspace: DataFrame, clients: DataFrame) -> DataFrame:
    """Join each workspace's rows to its clients, replacing ``workspace_id`` with ``client_number``.

    Operators aggregate by workspace and call this last, so a shared workspace is metered only once.
    """
    client_workspaces = clients.select("client_number", "workspace_id")
    return client_workspaces.join(by_workspace, "workspace_id").drop("workspace_id")


def join_totals_to_clients(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Like :func:`join_to_clients`, for use right after grouping or windowing by workspace only."""
    client_workspaces = clients.select("client_number", "workspace_id")
    return join_skewed_to_aggregate(client_workspaces, totals, "workspace_id").drop(
        "workspace_id"
    )
