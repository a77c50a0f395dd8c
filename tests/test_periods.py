"""Tests for billing periods and the billing calendar."""

from datetime import date, datetime, time, timedelta

from minutebook.operators.metering import build_billing_calendar
from minutebook.periods import BillingPeriod, add_months, previous_month
from tests.support.compare import collect_by_key
from tests.support.files import make_df


def test_add_months_clamps_to_month_end():
    assert add_months(date(2024, 1, 31), 1) == date(2024, 2, 29)
    assert add_months(date(2024, 3, 31), -13) == date(2023, 2, 28)


def test_previous_month_returns_first_day_of_prior_month():
    assert previous_month(date(2024, 1, 31)) == date(2023, 12, 1)


def test_usage_file_names_use_zero_based_months():
    assert BillingPeriod(date(2024, 1, 1)).usage_file == "account-usage-2024-0.csv"
    assert BillingPeriod(date(2023, 12, 1)).usage_file == "account-usage-2023-11.csv"


def test_mid_month_report_spans_three_months():
    assert [m.month for m in BillingPeriod(date(2024, 1, 1)).reported.months] == [12, 1]
    assert [m.month for m in BillingPeriod(date(2024, 1, 15)).reported.months] == [
        12,
        1,
        2,
    ]


def test_billing_calendar_matches_billing_period_for_every_day_of_leap_year(spark):
    def get_bounds(date_range):
        end = datetime.combine(date_range.until, time()) - timedelta(seconds=1)
        return datetime.combine(date_range.first, time()), end

    periods = [
        BillingPeriod(date(2024, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    dates_df = make_df(
        spark, "reference_date date", [(period.reference_date,) for period in periods]
    )
    columns = [
        "current_start",
        "current_end",
        "prior_start",
        "prior_end",
        "minutes_date",
    ]
    assert collect_by_key(
        build_billing_calendar(dates_df), "reference_date", *columns
    ) == {
        period.reference_date: (
            *get_bounds(period.current),
            *get_bounds(period.prior),
            period.key,
        )
        for period in periods
    }
