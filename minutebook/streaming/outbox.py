"""Streaming outbox that queues invoices for sending as they are booked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.numbers import MONEY
from minutebook.operators.sending import build_outbox_entries
from minutebook.sinks.store import Store
from minutebook.streaming.batches import create_checkpointed_writer

_SCHEMA = f"""
    id string, name string, amount {MONEY}, send_on date, backdated boolean,
    held string, queued boolean"""


class InvoiceOutbox:
    """Queues each invoice exactly once, including backdated ones that the daily job misses.

    Spark reads each input file once and its file sink commits batches atomically, so the query is
    stateless by default. Set ``deduplicate`` if the source can redeliver an invoice; Spark then
    keeps every id in state indefinitely.
    """

    def __init__(
        self,
        store: Store,
        excluded_customers: Sequence[str] = (),
        deduplicate: bool = False,
    ):
        self._store = store
        self._path = store.path("invoice_outbox")
        self._excluded = excluded_customers
        self._ids_may_repeat = deduplicate

    def start(
        self, invoices: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        entries = build_outbox_entries(invoices, self._excluded)
        if self._ids_may_repeat:
            entries = entries.dropDuplicates(["id"])
        flagged = entries.withColumn("queued", entries["held"].isNull())
        writer = create_checkpointed_writer(
            flagged, self._store, "invoice_outbox", trigger_interval
        )
        return writer.partitionBy("queued").start(self._path, "parquet")

    def queued(self) -> DataFrame:
        return self._entries().where("queued").drop("held", "queued")

    def held_back(self) -> DataFrame:
        """Return the invoices that must not be sent, with the reason in ``held``."""
        return self._entries().where("not queued").drop("queued")

    def _entries(self) -> DataFrame:
        return self._store.spark.read.schema(_SCHEMA).parquet(self._path)
