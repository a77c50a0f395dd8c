"""Command-line options shared by both commands, and the settings built from them."""

from argparse import ArgumentParser, Namespace
from datetime import date, datetime, timezone

from minutebook.functions.text import parse_comma_list
from minutebook.settings import (
    BillingSettings,
    ClientRange,
    DigestSettings,
    SendSettings,
)


def add_settings_arguments(parser: ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    add_option = parser.add_argument_group("billing").add_argument
    add_option(
        "--run-date",
        type=date.fromisoformat,
        default=now.date(),
        help="default: today, UTC",
    )
    add_option(
        "--reference-date", type=date.fromisoformat, help="default: first of last month"
    )
    add_option(
        "--lower-client",
        type=int,
        default=ClientRange.lower,
        help="lowest client number",
    )
    add_option("--upper-client", type=int, help="first client number that is left out")
    add_option(
        "--net-terms",
        type=parse_comma_list,
        default=(),
        help="clients with a month to pay",
    )
    add_option(
        "--aligned",
        action="store_true",
        help="bill assistant runs of the usage file's month",
    )

    add_option = parser.add_argument_group("sending, sync and digest").add_argument
    add_option("--sender", default="", help="address that mails come from")
    add_option("--bookkeeper", default="", help="address that gets the daily summary")
    add_option(
        "--exclude",
        type=parse_comma_list,
        default=(),
        help="customers that get no invoice",
    )
    add_option("--template", help="text file with the daily summary's template")
    add_option(
        "--synced-at",
        type=_parse_timestamp,
        default=now,
        help="time stamp of the sync; default: now",
    )
    add_option(
        "--recipients",
        type=parse_comma_list,
        default=(),
        help="addresses for the digest",
    )
    add_option(
        "--branch", default=DigestSettings.branch, help="branch that the digest covers"
    )


def build_billing_settings(args: Namespace) -> BillingSettings:
    return BillingSettings.for_run(
        args.run_date,
        args.reference_date,
        args.aligned,
        clients=ClientRange(args.lower_client, args.upper_client),
        net_terms_clients=args.net_terms,
    )


def build_send_settings(args: Namespace) -> SendSettings:
    return SendSettings(
        args.run_date, args.sender, args.bookkeeper, args.exclude, args.template
    )


def build_digest_settings(args: Namespace) -> DigestSettings:
    return DigestSettings(args.run_date, args.sender, args.recipients, args.branch)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
