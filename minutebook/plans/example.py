"""Default example settings for the queries: January 2024 usage, billed in February.

All names and addresses are fictional.
"""

from datetime import date, datetime, timezone

from minutebook.functions.text import parse_comma_list
from minutebook.periods import BillingPeriod
from minutebook.settings import (
    BillingSettings,
    ClientRange,
    DigestSettings,
    SendSettings,
    WriteFlags,
)

BILLED_MONTH = date(2024, 1, 1)
RUN_DATE = date(2024, 2, 1)
NEXT_MONTH = date(2024, 3, 1)
SYNCED_AT = datetime(2024, 3, 1, 6, tzinfo=timezone.utc)
UPLOADED_AT = datetime(2024, 3, 1, 6, 5, 9, tzinfo=timezone.utc)
EXPORTED_PERIODS = ("2023-09", "2023-10", "2023-11", "2023-12")

BILLING = BillingSettings(
    BillingPeriod(BILLED_MONTH),
    invoice_month=RUN_DATE,
    net_terms_clients=parse_comma_list("10001,10004,10020"),
)
ALL_WRITES = WriteFlags(invoices=True, files=True, crm=True)
NUMBER_RANGE = ClientRange(lower=10_000, upper=20_030, max_digits=18)
# A single-client trial batch, then all clients in three ranges.
# CORRECTION reruns one range with a different list of net-terms clients.
BATCHES = (
    ClientRange(10_001, 10_002),
    ClientRange(10_000, 10_030),
    ClientRange(10_030, 20_030),
    ClientRange(20_030),
)
CORRECTION = (BATCHES[1], parse_comma_list("10002"))
SENDING = SendSettings(
    RUN_DATE,
    sender="billing@firm.example",
    bookkeeper="books@firm.example",
    excluded_customers=parse_comma_list(
        " 10002 - Quenmoth Tax Partners ,,10003 - ostrevane payroll"
    ),
)
DIGEST = DigestSettings(
    RUN_DATE,
    sender="digest@firm.example",
    recipients=parse_comma_list("developers@firm.example, leads@firm.example"),
)
