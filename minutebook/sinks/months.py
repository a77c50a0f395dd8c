"""Tables with one row per key, partitioned by month so that updates rewrite few partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set

from minutebook.functions.dates import utc_month
from minutebook.functions.text import coalesce_text
from minutebook.sinks.store import Store

UNDATED = "undated"


def start_month() -> Column:
    """Return the ``month`` partition value for a run or step."""
    return coalesce_text(utc_month("started_at"), UNDATED).alias("month")


class MonthPartitionedTable:
    """A stored table with one row per ``key``, partitioned by ``month``."""

    def __init__(self, store: Store, name: str, key: Sequence[str] = ("id",)):
        self.table = store.table(name, "month")
        self.key = list(key)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def months_touched_by(self, rows: DataFrame) -> list[str]:
        """Return the months in ``rows`` and the partitions that currently contain their keys.

        The collected result is bounded by the number of calendar months.
        """
        matched_rows = self.table.read().join(rows, self.key, "left_semi")
        affected_months = matched_rows.select("month").union(rows.select("month"))
        return affected_months.agg(collect_set("month")).first()[0]

    def replace(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the partitions in ``months`` or ``rows``, rebalancing for even file sizes."""
        self.table.replace_partitions(rows.hint("rebalance", "month"), months)

    def upsert(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Upsert ``rows`` by key, reading only the partitions in ``months``."""
        self.table.create_if_absent(rows.schema)
        unchanged_rows = self.table.read(months).join(rows, self.key, "left_anti")
        self.replace(rows.unionByName(unchanged_rows), months)
