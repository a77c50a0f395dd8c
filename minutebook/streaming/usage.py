"""Streaming aggregation of daily minutes per client, with alerts for exceeded allowances."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.dates import utc_date
from minutebook.operators import crm, runs
from minutebook.operators.clients import join_to_clients
from minutebook.operators.keyed import union_by_name, sum_by_key
from minutebook.sinks.months import UNDATED, MonthPartitionedTable, start_month
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.streaming.batches import (
    aggregate_latest_records,
    start_change_stream,
    create_checkpointed_writer,
)


class _ClientDayAggregator(ABC):
    """Maintains record counts and minutes by client and day, plus a derived monthly table.

    Each batch recomputes the affected months from the stored records, so replays are idempotent.
    """

    def __init__(self, store: Store, name: str, clients: DataFrame):
        self._store = store
        self._name = name
        self._clients = clients
        self._records = MonthPartitionedTable(
            store, f"{name}_records", key=["is_step", "id"]
        )
        self._days = store.table(f"{name}_days", "month")
        self._months = store.table(f"{name}_months", "month")

    def start(
        self,
        step_runs: DataFrame,
        assistant_runs: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        versions = union_by_name(
            _metered(step_runs, is_step=True), _metered(assistant_runs, is_step=False)
        )
        latest_records = aggregate_latest_records(versions, self._records.key)
        return start_change_stream(
            create_checkpointed_writer(
                latest_records, self._store, self._name, trigger_interval
            ),
            self._apply,
        )

    def _apply(self, updates: DataFrame, months: list[str], batch_id: int) -> None:
        self._records.upsert(updates, months)
        dated_partitions = [month for month in months if month != UNDATED]
        workspace_usage = (
            self._records.table.read(dated_partitions)
            .groupBy("workspace_id", "month", "day")
            .agg(
                count("*").alias("records"),
                runs.sum_minutes_where(col("is_step")).alias("step_minutes"),
                runs.sum_minutes_where(~col("is_step")).alias("assistant_minutes"),
            )
        )
        self._days.replace_partitions(
            join_to_clients(workspace_usage, self._clients), dated_partitions
        )
        self._months.replace_partitions(
            self._from_days(self._days.read(dated_partitions)), dated_partitions
        )

    @abstractmethod
    def _from_days(self, daily_usage: DataFrame) -> DataFrame:
        """Derive the monthly rows, including ``month``, from all daily rows of the affected months."""


def _metered(versions: DataFrame, is_step: bool) -> DataFrame:
    return versions.select(
        lit(is_step).alias("is_step"),
        col("id").cast("string"),
        "fetched_at",
        "workspace_id",
        utc_date("started_at").alias("day"),
        runs.record_minutes().alias("minutes"),
        start_month(),
    )


class DailyUsage(_ClientDayAggregator):
    """Maintains daily and monthly record counts and minutes per client.

    Only the latest version of each record is counted.
    """

    def __init__(self, store: Store, client_orgs: DataFrame):
        super().__init__(store, "live_usage", client_orgs)

    def daily(self) -> DataFrame:
        return self._days.read().drop("month")

    def monthly(self) -> DataFrame:
        return self._months.read()

    def _from_days(self, daily_usage: DataFrame) -> DataFrame:
        return sum_by_key(daily_usage.drop("day"), ["client_number", "month"])


class AllowanceAlerts(_ClientDayAggregator):
    """Tracks the first day each month on which a client's cumulative minutes exceed its allowance.

    Late-arriving rows and corrections can move an alert to another day or retract it.
    """

    def __init__(self, store: Store, client_orgs: DataFrame, crm_accounts: DataFrame):
        terms = crm.with_contract_terms(client_orgs, crm_accounts).where(
            col("account_id").isNotNull()
        )
        allowances = materialize(
            terms.select("client_number", "workspace_id", "included_minutes")
        )
        super().__init__(store, "allowance_alerts", allowances)

    def alerts(self) -> DataFrame:
        return self._months.read()

    def _from_days(self, daily_usage: DataFrame) -> DataFrame:
        total_minutes = F.sum(col("step_minutes") + col("assistant_minutes"))
        month_window = Window.partitionBy("client_number", "month")
        return (
            daily_usage.join(self._clients, "client_number")
            .withColumn("so_far", total_minutes.over(month_window.orderBy("day")))
            .withColumn("month_minutes", total_minutes.over(month_window))
            .where(col("so_far") > col("included_minutes"))
            .groupBy("client_number", "month", "included_minutes")
            .agg(
                F.min("day").alias("crossed_on"),
                min_by("so_far", "day").alias("minutes_at_crossing"),
                F.max("month_minutes").alias("month_minutes"),
            )
        )
