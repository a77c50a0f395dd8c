"""Usage queries over the full run history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from minutebook.models.usage_forecast import forecast_usage
from minutebook.operators import load, restatement, runs, usage
from minutebook.plans.example import RUN_DATE
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables


def _metered(tables: Tables) -> DataFrame:
    return runs.meter_all_runs(
        tables.process_runs, tables.step_runs, tables.assistant_runs
    )


def process_run_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts and minutes per unattended run, rounding each step up to whole minutes."""
    tables = Tables(spark, data_dir)
    return runs.meter_process_runs(tables.process_runs, tables.step_runs).select(
        "run_id", "workspace_id", "started_at", "step_count", "timed_steps", "minutes"
    )


def lifetime_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly minutes and running total."""
    tables = Tables(spark, data_dir)
    return usage.lifetime_usage(_metered(tables), tables.client_orgs)


def top_processes(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top processes by minutes used for each client and month."""
    tables = Tables(spark, data_dir)
    return usage.rank_top_processes(_metered(tables), tables.client_orgs, places)


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily usage spikes per workspace relative to the preceding four weeks."""
    return usage.detect_usage_spikes(_metered(Tables(spark, data_dir)))


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes that are unbilled or billed to multiple clients."""
    tables = Tables(spark, data_dir)
    return usage.unbilled_usage(_metered(tables), tables.client_orgs)


def usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's monthly minutes per process with those metered from steps."""
    tables = Tables(spark, data_dir)
    unattended_runs = runs.meter_process_runs(tables.process_runs, tables.step_runs)
    return usage.usage_reconciliation(unattended_runs, tables.usage_exports)


def usage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late and corrected records changed monthly workspace usage after billing."""
    tables = Tables(spark, data_dir)
    return restatement.compute_restatement(
        tables.process_runs, tables.step_runs, tables.assistant_runs
    )


def rounding_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra minutes from rounding up per step rather than per run."""
    tables = Tables(spark, data_dir)
    return usage.rounding_uplift(tables.process_runs, tables.step_runs)


def process_activity(
    spark: SparkSession, data_dir: str, active_since: date = RUN_DATE
) -> DataFrame:
    """Classify processes as active, idle, never run or missing from the dimension table."""
    tables = Tables(spark, data_dir)
    return usage.process_activity(_metered(tables), tables.dim_processes, active_since)


def usage_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = RUN_DATE,
) -> DataFrame:
    """Forecast each workspace's minutes for ``month`` from the preceding months."""
    return forecast_usage(
        _metered(Tables(spark, data_dir)), month, Store(spark, out_dir)
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent steps in each workspace."""
    return load.peak_concurrency(Tables(spark, data_dir).step_runs)


def step_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail step durations per workspace and month."""
    return load.step_duration_quantiles(Tables(spark, data_dir).step_runs)


def active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of active workspaces, processes and runs by day, by month and overall."""
    tables = Tables(spark, data_dir)
    return load.active_counts(tables.process_runs, tables.assistant_runs)


def heavy_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workspaces that account for most of each month's fetched steps."""
    return load.heavy_workspaces(Tables(spark, data_dir).step_runs)
