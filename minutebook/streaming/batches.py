"""Helpers for streaming queries that update stored tables in micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from minutebook.functions.numbers import sum_or_zero
from minutebook.sinks.scratch import ZSTD_OPTIONS, materialize
from minutebook.sinks.store import Store


def create_checkpointed_writer(
    stream: DataFrame, store: Store, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints next to the store's tables and resumes from there on restart.

    It polls for new files every ``trigger_interval``, such as ``"1 hour"``. Without an interval,
    it processes all available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", store.path(f"_progress/{name}")
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def aggregate_latest_records(
    versions: DataFrame, key_columns: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently fetched version of each key.

    Each row also has running totals of ``sum_columns`` and the ``months`` of all its versions.

    This is a streaming aggregation, so state lives in Spark's state store and a batch looks up only
    its own keys. There is no watermark, because rows and corrections can arrive arbitrarily late.
    """
    # Structs compare field by field, so with fetched_at first, max() picks the latest version.
    version = struct(
        "fetched_at", *versions.drop(*key_columns, "fetched_at", *sum_columns).columns
    )
    grouped = versions.groupBy(*key_columns).agg(
        F.max(version).alias("copy"),
        collect_set("month").alias("months"),
        *(sum_or_zero(column).alias(column) for column in sum_columns),
    )
    return grouped.select(*key_columns, "copy.*", *sum_columns, "months")


def start_change_stream(
    writer: DataStreamWriter, apply_changes: Callable[[DataFrame, list[str], int], None]
) -> StreamingQuery:
    """Start a streaming query over the output of :func:`aggregate_latest_records`.

    Each batch calls ``apply_changes(updates, months, batch_id)``, where ``updates`` are the affected
    records and ``months`` are their current and previous partitions. After a restart, Spark may
    replay the last batch with the same rows and id.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df, **ZSTD_OPTIONS)
        months = updates.select(explode("months").alias("month")).agg(
            collect_set("month")
        )
        apply_changes(updates.drop("months"), months.first()[0], batch_id)

    return writer.outputMode("update").foreachBatch(apply_batch).start()
