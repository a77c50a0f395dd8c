"""Run exactly one of the four scheduled jobs: billing, sending, process sync or the digest."""

import argparse
import json
import logging
import signal
import threading
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from minutebook import options
from minutebook.folders import Folder
from minutebook.jobs import billing, digest, loading, month_end, sending, sync
from minutebook.operators.invoicing import is_invoiced
from minutebook.operators.sending import ERROR, SENT
from minutebook.periods import USAGE_PREFIX
from minutebook.session import build_session
from minutebook.settings import WriteFlags
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sources import usage_files
from minutebook.sources.tables import Tables

RUN_LOG = "job_runs"
RUN_LOG_SCHEMA = """
    name string, status string, exit_code int, done_count bigint, problem_count bigint,
    error_type string, finished_at timestamp_ltz"""

log = logging.getLogger(__name__)
_termination_event = threading.Event()


@dataclass(frozen=True)
class JobResult:
    """Outcome of a job run. Omits arguments and error messages, which could contain secrets."""

    status: str
    done_count: int = 0
    problem_count: int = 0
    error_type: str | None = None

    @property
    def exit_code(self) -> int:
        return 0 if self.status == "succeeded" else 1


def _build_job_result(df: DataFrame, is_done: Column, has_problem: Column) -> JobResult:
    return JobResult(
        "succeeded", *df.agg(count_if(is_done), count_if(has_problem)).first()
    )


def _create_invoices(
    tables: Tables, store: Store, args: argparse.Namespace
) -> JobResult:
    """meter all clients and bill a month"""
    settings = options.build_billing_settings(args)
    if args.load_landed:
        tables = month_end.load_landed(
            tables, store, args.usage_folder, args.usage_prefix
        )
    else:
        tables = loading.with_stored_tables(tables, store)
        if folder := args.usage_folder:
            usage = usage_files.read_folder(
                store.spark, folder, settings.period, args.usage_prefix
            )
            tables = tables.replacing(usage_exports=materialize(usage))
    flags = WriteFlags(args.write_invoices, args.write_files, args.update_crm)
    bills = billing.run_billing(
        tables, store, settings, flags, args.redo, _termination_event.is_set
    )
    return _build_job_result(bills, is_invoiced(), ~is_invoiced())


def _send_invoices(tables: Tables, store: Store, args: argparse.Namespace) -> JobResult:
    """queue the day's invoices and report to the bookkeeper"""
    statuses = sending.send_invoices(tables, store, options.build_send_settings(args))
    return _build_job_result(
        statuses, col("status") == SENT, col("status").startswith(ERROR)
    )


def _sync_processes(
    tables: Tables, store: Store, args: argparse.Namespace
) -> JobResult:
    """upsert processes and assistants into the dimension"""
    sync.sync_processes(tables, store, args.synced_at)
    counts = store.read(sync.COUNTS).first()
    status = "succeeded" if counts.succeeded else "incomplete"
    return JobResult(status, counts.success_count, counts.error_count)


def _run_digest(tables: Tables, store: Store, args: argparse.Namespace) -> JobResult:
    """list last month's merged pull requests and add them to the archive page"""
    settings = options.build_digest_settings(args)
    lines = digest.write_digest(tables, store, settings)
    digest.archive_digest(tables, store, settings, args.app_page)
    return JobResult("succeeded", lines.count())


JOBS = {
    "create-invoices": _create_invoices,
    "send-invoices": _send_invoices,
    "sync-processes": _sync_processes,
    "digest": _run_digest,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="minutebook", description=__doc__)
    parser.set_defaults(actions=[])

    add_arg = parser.add_argument_group("actions (exactly one)").add_argument
    for name, job in JOBS.items():
        add_arg(
            f"--{name}",
            dest="actions",
            action="append_const",
            const=name,
            help=job.__doc__,
        )

    add_arg = parser.add_argument_group("all jobs").add_argument
    add_arg("--data", required=True, help="folder of the input tables")
    add_arg("--out", required=True, help="folder of the stored outputs")
    add_arg("--name", help="name of this call in the run log; default: the action")
    options.add_settings_arguments(parser)

    add_arg = parser.add_argument_group("what the jobs read and store").add_argument
    add_arg(
        "--usage-folder", help="read the provider's CSV files there, not usage_exports"
    )
    add_arg(
        "--usage-prefix",
        default=USAGE_PREFIX,
        help="what their names have before the year",
    )
    add_arg(
        "--load-landed",
        action="store_true",
        help="first store those files and new polls",
    )
    add_arg(
        "--write-invoices",
        action="store_true",
        help="store invoices and attachment links",
    )
    add_arg("--write-files", action="store_true", help="store reports and exports")
    add_arg("--update-crm", action="store_true", help="store the new usage counters")
    add_arg(
        "--client-folders",
        action="store_true",
        help="give each client's files a folder",
    )
    add_arg("--redo", action="store_true", help="replace what the period already has")
    add_arg(
        "--app-page",
        action="store_true",
        help="also keep the digest's full page by app",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Run the requested job and append its result to the run log."""
    actions = sorted(set(args.actions))
    store = Store(spark, args.out, args.client_folders)
    if len(actions) != 1:
        log.error("give exactly one of --%s", ", --".join(JOBS))
        result = JobResult("rejected")
    else:
        try:
            result = JOBS[actions[0]](Tables(spark, args.data), store, args)
        except Exception as error:
            log.exception("%s failed", actions[0])
            result = JobResult("failed", error_type=type(error).__name__)
    entry = asdict(result) | {
        "name": args.name or "+".join(actions),
        "exit_code": result.exit_code,
        "finished_at": datetime.now(timezone.utc).isoformat(),
    }
    Folder(spark, store.path(RUN_LOG)).publish_text(
        f"{uuid.uuid4().hex}.json", json.dumps(entry)
    )
    return result


def read_run_log(store: Store) -> DataFrame:
    return store.spark.read.json(store.path(RUN_LOG), RUN_LOG_SCHEMA)


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args = parse_arguments(argv)
    if args.actions == ["create-invoices"]:
        signal.signal(signal.SIGTERM, lambda *_: _termination_event.set())
    result = run(build_session(), args)
    print(
        f"{result.status}: {result.done_count} done, {result.problem_count} with problems"
    )
    return result.exit_code
