"""The daily job that sends invoices."""

from pyspark.sql import DataFrame

from minutebook.operators import sending
from minutebook.services import accounting
from minutebook.services.http import Service
from minutebook.session import run_concurrently
from minutebook.settings import SendSettings
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables
from minutebook.sources.template_files import read_template

STATUSES = "invoice_statuses"
REQUESTS = "send_requests"
LISTS = "bookkeeper_lists"
MAILS = "bookkeeper_mails"


def send_invoices(
    tables: Tables, store: Store, settings: SendSettings, service: Service | None = None
) -> DataFrame:
    """Save the day's invoice statuses, send requests and bookkeeper email; return the statuses.

    Statuses are derived from the accounting system's landed responses. If ``service`` is given,
    unsent invoices are sent through it first. A rerun overwrites only that day's outputs.
    """
    if not settings.sender.strip() or not settings.bookkeeper.strip():
        raise ValueError("both the sender's and the bookkeeper's address are needed")
    template = read_template(store.spark, "sent_invoices.html", settings.template_path)
    day = settings.run_date.isoformat()

    def get_statuses(responses: DataFrame) -> DataFrame:
        excluded = settings.excluded_customers
        return sending.get_daily_statuses(
            tables.invoices, responses, settings.run_date, excluded
        )

    responses = sending.get_latest_send_responses(tables.api_responses)
    if service is not None:
        requests = sending.send_requests(get_statuses(responses))
        receipts = accounting.send_invoices(requests, service, store, day)
        responses = sending.merge_receipts(responses, receipts)
    statuses = store.save_period(STATUSES, get_statuses(responses), day)

    def write_report() -> None:
        report_table = store.table(LISTS, "period", "csv")
        report_rows = statuses.orderBy("id").withColumnsRenamed(sending.MAIL_HEADERS)
        report_table.replace_partition(report_rows, day)
        mail = sending.build_summary_mail(
            statuses, template, settings, "".join(report_table.paths(day))
        )
        store.save_period(MAILS, mail, day)

    requests = sending.send_requests(statuses)
    run_concurrently(
        store.spark, lambda: store.save_period(REQUESTS, requests, day), write_report
    )
    return statuses
