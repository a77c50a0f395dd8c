"""Streaming jobs that upsert process runs and aggregate their minutes per process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from minutebook.folders import Folder
from minutebook.functions.text import coalesce_text
from minutebook.operators import runs
from minutebook.operators.history import RUN_COLUMNS
from minutebook.operators.keyed import union_by_name, sum_by_key
from minutebook.sinks.months import UNDATED, MonthPartitionedTable, start_month
from minutebook.sinks.scratch import ZSTD_OPTIONS, materialize
from minutebook.sinks.store import Store
from minutebook.streaming.batches import (
    aggregate_latest_records,
    start_change_stream,
    create_checkpointed_writer,
)

_TOTALS_KEY = ["workspace_id", "process_id", "month"]


class RunUpserter:
    """Upserts the most recently fetched version of each process run, regardless of arrival order."""

    def __init__(self, store: Store):
        self._store = store
        self._runs = MonthPartitionedTable(store, "landed_runs")

    def start(
        self, process_runs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        versions = runs.flatten_process(process_runs).select(
            *RUN_COLUMNS, "fetched_at", start_month()
        )
        writer = create_checkpointed_writer(
            aggregate_latest_records(versions, ["id"]),
            self._store,
            "run_landing",
            trigger_interval,
        )
        return start_change_stream(
            writer, lambda updates, months, _: self._runs.upsert(updates, months)
        )

    def runs(self) -> DataFrame:
        return self._runs.read().select(*RUN_COLUMNS, "fetched_at")


class RunMinutesAggregator:
    """Aggregates runs, steps and minutes by workspace, process and month using two chained streams.

    The first tracks the latest version of each step and writes each batch's per-run deltas to a
    changelog. The second sums the changelog by run, whether or not the run has arrived. When the
    run arrives, or a newer version changes its month, its full total is assigned to that month.

    A third, independent stream records which runs have arrived. Stored runs and steps are
    append-only, and only steps received more than once are looked up.
    """

    def __init__(self, store: Store):
        self._store = store
        self._steps = store.table("run_minutes_steps", "month")
        self._arrived = store.table("run_minutes_arrived")
        self._totals = store.table("run_minutes", "month")
        self._log = Folder(store.spark, store.path("run_minutes_changes"))

    def start(
        self,
        process_runs: DataFrame,
        step_runs: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start all three streams and return the query that updates the totals.

        Without ``trigger_interval``, the other two finish before it starts. With an interval, all
        three keep running, so monitor them with ``spark.streams.awaitAnyTermination``.
        """
        minutes = runs.record_minutes().alias("minutes")
        step_versions = step_runs.select(
            "id", "fetched_at", "process_run_id", minutes, start_month()
        )
        latest_steps = aggregate_latest_records(
            step_versions.withColumn("copies", lit(1)), ["id"], ["copies"]
        )
        steps_writer = create_checkpointed_writer(
            latest_steps, self._store, "step_changes", trigger_interval
        )
        self._run_ahead(
            start_change_stream(steps_writer, self._apply_steps), trigger_interval
        )
        arrivals_writer = create_checkpointed_writer(
            process_runs.select("id"), self._store, "run_arrivals", trigger_interval
        )
        self._run_ahead(
            arrivals_writer.foreachBatch(self._arrived.append).start(), trigger_interval
        )

        process_id = coalesce_text("process.id").alias("process_id")
        run_version = struct(
            "fetched_at", "workspace_id", process_id, start_month()
        ).alias("copy")
        deltas = _compute_total_deltas(
            union_by_name(process_runs.select("id", run_version), self._changes())
        )
        totals_writer = create_checkpointed_writer(
            deltas, self._store, "run_minutes", trigger_interval
        )
        return totals_writer.outputMode("update").foreachBatch(self._apply).start()

    def process_minutes(self) -> DataFrame:
        return self._totals.read()

    def waiting_steps(self) -> DataFrame:
        """Return the steps whose parent run has not arrived yet."""
        run_ids = self._arrived.read().select(col("id").alias("process_run_id"))
        steps = runs.get_latest_records(self._steps.read().drop("month"))
        return steps.join(run_ids, "process_run_id", "left_anti")

    @staticmethod
    def _run_ahead(query: StreamingQuery, trigger_interval: str | None) -> None:
        if not trigger_interval:
            query.awaitTermination()

    def _changes(self) -> DataFrame:
        """Read the changelog as a stream. It may contain duplicates from replayed batches."""
        self._log.create()
        schema = "id string, steps bigint, minutes bigint, batch_id bigint"
        changelog = self._store.spark.readStream.schema(schema).parquet(self._log.path)
        return changelog.select(
            "id", struct("batch_id", "steps", "minutes").alias("change")
        )

    def _apply_steps(
        self, updates: DataFrame, months: list[str], batch_id: int
    ) -> None:
        def to_deltas(df: DataFrame, sign: int) -> DataFrame:
            signed_amounts = df.select(
                "process_run_id", lit(sign), sign * col("minutes")
            )
            return signed_amounts.toDF("id", "steps", "minutes")

        if self._steps.has_batch(batch_id):
            return
        steps = updates.drop("copies")
        self._steps.create_if_absent(steps.schema)
        repeated_ids = materialize(
            updates.where("copies > 1").select("id"), **ZSTD_OPTIONS
        )
        previous_versions = self._steps.read(months).join(
            repeated_ids, "id", "left_semi"
        )
        deltas = union_by_name(
            to_deltas(steps, 1),
            to_deltas(runs.get_latest_records(previous_versions), -1),
        )
        net_deltas = sum_by_key(deltas, ["id"]).where("steps <> 0 OR minutes <> 0")
        # Write the changelog first: once the steps are stored, a replay skips this batch.
        log_entries = net_deltas.withColumn("batch_id", lit(batch_id).cast("bigint"))
        log_entries.write.parquet(self._log.path, mode="append", **ZSTD_OPTIONS)
        self._steps.append(steps, batch_id)

    def _apply(self, deltas: DataFrame, batch_id: int) -> None:
        net_deltas = materialize(sum_by_key(deltas, _TOTALS_KEY), **ZSTD_OPTIONS)
        months = net_deltas.agg(collect_set("month")).first()[0]
        self._totals.create_if_absent(net_deltas.schema)
        totals = sum_by_key(
            union_by_name(self._totals.read(months), net_deltas), _TOTALS_KEY
        )
        self._totals.replace_partitions(totals.where("runs > 0"), months, batch_id)


def _compute_total_deltas(events: DataFrame) -> DataFrame:
    """For each run affected by a batch, emit its current contribution and retract its previous one.

    An event is either a run version (``copy``) or a step delta (``change``). The state holds each
    run's events, one per fetch or batch. New events are identified by their processing timestamp,
    which is constant within a batch.
    """
    event = struct("arrival", "copy", "change")
    histories = (
        events.withColumn("arrival", current_timestamp())
        .groupBy("id")
        .agg(collect_set(event).alias("events"))
        .withColumn("now", current_timestamp())
    )
    previous_events = F.filter("events", lambda e: e["arrival"] != col("now"))
    deltas = histories.select(
        inline(
            array(
                _signed_contribution(col("events"), 1),
                _signed_contribution(previous_events, -1),
            )
        )
    )
    dated_deltas = deltas.where(col("copy.month") != UNDATED)
    return dated_deltas.select(
        *(f"copy.{name}" for name in _TOTALS_KEY), "runs", "steps", "minutes"
    )


def _signed_contribution(events: Column, sign: int) -> Column:
    """Return a run's latest version (``copy``) and signed totals, deduplicating replayed changes."""
    changes = array_distinct(array_compact(events["change"]))
    signed_totals = (
        (
            sign
            * aggregate(changes[name], lit(0).cast("bigint"), lambda acc, x: acc + x)
        ).alias(name)
        for name in ("steps", "minutes")
    )
    return struct(
        array_max(events["copy"]).alias("copy"), lit(sign).alias("runs"), *signed_totals
    )
