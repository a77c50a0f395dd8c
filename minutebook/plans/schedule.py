"""Health check for the CLI that the scheduler invokes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutebook import cli
from minutebook.plans import example
from minutebook.session import run_concurrently
from minutebook.sinks.store import Store


def job_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoke the CLI once per job, once with no action and once with two; return the run log.

    All invocations write to a scratch directory, and billing is a dry run.
    """
    store = Store(spark)
    options = {
        "data": data_dir,
        "out": store.root,
        "run-date": example.RUN_DATE,
        "reference-date": example.BILLED_MONTH,
        "net-terms": ",".join(example.BILLING.net_terms_clients),
        "sender": example.SENDING.sender,
        "bookkeeper": example.SENDING.bookkeeper,
        "exclude": ",".join(example.SENDING.excluded_customers),
        "synced-at": example.SYNCED_AT,
        "recipients": ",".join(example.DIGEST.recipients),
    }
    actions_by_name = {job: [job] for job in cli.JOBS} | {
        "none": [],
        "two": ["send-invoices", "digest"],
    }

    def invoke_cli(name: str) -> None:
        action_flags = [f"--{action}" for action in actions_by_name[name]]
        common_args = [f"--{option}={value}" for option, value in options.items()]
        cli.run(
            spark, cli.parse_arguments([*action_flags, f"--name={name}", *common_args])
        )

    run_concurrently(spark, *(partial(invoke_cli, name) for name in actions_by_name))
    return cli.read_run_log(store).select(
        col("name").alias("action"), "exit_code", "done_count", "problem_count"
    )
