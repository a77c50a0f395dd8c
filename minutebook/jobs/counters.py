"""Idempotently apply a period's billed minutes to the CRM usage counters."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from minutebook.operators import crm
from minutebook.operators.keyed import union_by_name
from minutebook.periods import BillingPeriod, previous_month
from minutebook.sinks.ranges import ClientRangeOutput
from minutebook.sinks.store import Store

TOTALS = "usage_counters"
UPDATES = "counter_updates"
ACCOUNTS = "crm_accounts"
BASELINES = "counters_first_found"
GAPS = "counter_gaps"

log = logging.getLogger(__name__)


def plan_updates(
    bills: DataFrame, accounts: DataFrame, store: Store, period: str
) -> DataFrame:
    """Compute the period's counter updates from the baseline captured by its first run."""
    return crm.counter_updates(bills, accounts, _read_baseline(store, period))


def totals(bills: DataFrame, store: Store, period: str) -> DataFrame:
    """Return both counters as numbers, including for accounts without counter fields."""
    return crm.usage_counters(bills, _read_baseline(store, period))


def update(
    bills: DataFrame, accounts: DataFrame, store: Store, period: str
) -> DataFrame:
    """Save the period's counter updates and the updated accounts, and return the updates."""
    updates = store.save_period(
        UPDATES, plan_updates(bills, accounts, store, period), period
    )
    store.save_period(ACCOUNTS, crm.with_counters_updated(accounts, updates), period)
    return updates


def add(
    bills: DataFrame,
    accounts: DataFrame,
    store: Store,
    updates: ClientRangeOutput,
    snapshot: ClientRangeOutput,
) -> None:
    """Like :func:`update`, for one client range. ``snapshot`` reflects the updates of all ranges."""
    updates.add(plan_updates(bills, accounts, store, updates.period))
    snapshot.rebuild(
        crm.with_counters_updated(accounts, store.read_period(UPDATES, updates.period))
    )


def withdraw(
    accounts: DataFrame,
    store: Store,
    updates: ClientRangeOutput,
    snapshot: ClientRangeOutput,
) -> None:
    """Roll back a client range's updates, preserving their baseline values."""
    if updates.is_stored_in_part():
        store.save_period(
            BASELINES, _read_baseline(store, updates.period), updates.period
        )
        snapshot.withdraw(crm.with_counters_updated(accounts, updates.read_others()))
        updates.withdraw()


def report_gaps(bills: DataFrame, store: Store, period: BillingPeriod) -> None:
    """Report clients whose lifetime counter differs from the previous month's stored total.

    Each period uses the accounts as its baseline, so their new totals omit that month's minutes.
    """
    previous_period = BillingPeriod(previous_month(period.reference_date)).key
    if not store.has_period(TOTALS, previous_period):
        return
    expected = store.read_period(TOTALS, previous_period).select(
        "client_number", col("lifetime_minutes").alias("expected_minutes")
    )
    actual = bills.select(
        "client_number", col("lifetime_minutes").alias("found_minutes")
    )
    gaps = actual.join(expected, "client_number").where(
        "found_minutes <> expected_minutes"
    )
    if count := store.save_period(GAPS, gaps, period.key).count():
        log.warning(
            "%d accounts lack the counters of %s; see %s",
            count,
            previous_period,
            store.path(GAPS),
        )


def _read_baseline(store: Store, period: str) -> DataFrame | None:
    baselines = [
        store.read_period(name, period).select(
            "client_number", "field_name", "old_value"
        )
        for name in (BASELINES, UPDATES)
        if store.has_period(name, period)
    ]
    return union_by_name(*baselines).distinct() if baselines else None
