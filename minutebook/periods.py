"""The billing calendar. Dates are always passed in; only the CLI reads the system clock."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column

USAGE_PREFIX = "account-usage-"


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def previous_month(day: date) -> date:
    """Return the first day of the previous month, the default period for a run on ``day``."""
    return add_months(day.replace(day=1), -1)


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


@dataclass(frozen=True)
class DateRange:
    """A range of UTC dates from ``first`` (inclusive) to ``until`` (exclusive).

    With ``closed_end`` the range ends at 23:59:59.000 on its last day and excludes the rest of
    that second, matching the billing cutoff.
    """

    first: date
    until: date
    closed_end: bool = False

    def holds(self, timestamp: Column) -> Column:
        """Build an in-range predicate with literal bounds, allowing pushdown to the file scan."""
        start = start_of_day_utc(self.first)
        end = start_of_day_utc(self.until)
        if self.closed_end:
            return timestamp.between(start, end - timedelta(seconds=1))
        return (timestamp >= start) & (timestamp < end)

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the range."""
        months = [self.first.replace(day=1)]
        while (next_month := add_months(months[-1], 1)) < self.until:
            months.append(next_month)
        return months


@dataclass(frozen=True)
class BillingPeriod:
    """The billing month that starts on ``reference_date``.

    A bill combines this month's usage file with the previous month's assistant runs, and the
    report shows assistant runs for that earlier month only. ``aligned`` uses the same date range
    for assistant and unattended runs. Disabling ``closed_end`` removes the sub-second gap between
    consecutive periods.
    """

    reference_date: date
    aligned: bool = False
    closed_end: bool = True

    @property
    def key(self) -> str:
        """The period identifier used in stored tables and export files, e.g. ``2024-01``."""
        return self.reference_date.isoformat()[:7]

    @property
    def usage_file(self) -> str:
        """The provider's file name for the period. The provider uses zero-based months."""
        return f"{USAGE_PREFIX}{self.reference_date.year}-{self.reference_date.month - 1}.csv"

    @property
    def current(self) -> DateRange:
        return DateRange(
            self.reference_date, add_months(self.reference_date, 1), self.closed_end
        )

    @property
    def prior(self) -> DateRange:
        return DateRange(
            add_months(self.reference_date, -1), self.reference_date, self.closed_end
        )

    @property
    def reported(self) -> DateRange:
        """The range covering both the prior and the current month."""
        return DateRange(self.prior.first, self.current.until, self.closed_end)

    @property
    def billed_assistants(self) -> DateRange:
        return self.current if self.aligned else self.prior

    @property
    def reported_assistants(self) -> DateRange:
        return self.reported if self.aligned else self.prior
