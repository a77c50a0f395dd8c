"""Job configuration. These settings contain no credentials."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from minutebook.periods import BillingPeriod, DateRange, previous_month


@dataclass(frozen=True)
class ClientRange:
    """The client numbers in a billing run, from ``lower`` (inclusive) to ``upper`` (exclusive).

    Defaults to every number above the firm's own. Numbers longer than ``max_digits`` are invalid.
    """

    lower: int = 10_001
    upper: int | None = None
    own_number: str = "10000"
    max_digits: int | None = None


@dataclass(frozen=True)
class BillingSettings:
    """The metering scope and invoice dates of a billing run.

    ``invoice_month`` is any day of the month in which the invoices are dated. Clients in
    ``net_terms_clients`` get one calendar month to pay; the others pay on receipt. If
    ``name_assistants`` is false, the report's pivot and overage calculation exclude assistant runs.
    """

    period: BillingPeriod
    invoice_month: date
    clients: ClientRange = ClientRange()
    net_terms_clients: tuple[str, ...] = ()
    name_assistants: bool = True

    @classmethod
    def for_run(
        cls,
        run_date: date,
        reference_date: date | None = None,
        aligned: bool = False,
        **kwargs,
    ) -> Self:
        """Create settings to invoice in ``run_date``'s month, by default for the previous month."""
        period = BillingPeriod(reference_date or previous_month(run_date), aligned)
        return cls(period, invoice_month=run_date, **kwargs)

    def for_batch(self, batch: ClientRange) -> Self:
        """Return a copy with the client range narrowed to its intersection with ``batch``."""
        upper_bounds = [
            upper for upper in (self.clients.upper, batch.upper) if upper is not None
        ]
        lower = max(self.clients.lower, batch.lower)
        upper = min(upper_bounds, default=None)
        return replace(self, clients=replace(self.clients, lower=lower, upper=upper))


@dataclass(frozen=True)
class WriteFlags:
    """Flags selecting the outputs a billing run writes. Disable all of them for a dry run."""

    invoices: bool = False
    files: bool = False
    crm: bool = False

    @property
    def any(self) -> bool:
        return self.invoices or self.files or self.crm


@dataclass(frozen=True)
class SendSettings:
    """The invoice date, customer exclusions and notification settings for sending invoices."""

    run_date: date
    sender: str
    bookkeeper: str
    excluded_customers: tuple[str, ...] = ()
    template_path: str | None = None


@dataclass(frozen=True)
class DigestSettings:
    """The branch, reporting month and recipients of the digest."""

    run_date: date
    sender: str
    recipients: tuple[str, ...]
    branch: str = "main"

    @property
    def month(self) -> DateRange:
        """The calendar month before ``run_date``."""
        return DateRange(previous_month(self.run_date), self.run_date.replace(day=1))
