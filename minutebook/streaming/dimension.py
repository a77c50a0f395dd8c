"""Streaming upserts from catalogue pages into the process dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from minutebook.operators import catalogue
from minutebook.operators.keyed import last_per_key, union_by_name
from minutebook.session import run_concurrently
from minutebook.sinks.scratch import materialize
from minutebook.sinks.store import Store
from minutebook.sources import pages
from minutebook.streaming.batches import create_checkpointed_writer


class DimensionUpserter:
    """Upserts the entries of each valid page without waiting for its scan to complete.

    Rows retain their ingestion order, so a late-arriving older page cannot overwrite newer data.
    ``workspace_directory`` is the result of :func:`minutebook.sources.listings.workspaces`.
    """

    def __init__(
        self, store: Store, client_orgs: DataFrame, workspace_directory: DataFrame
    ):
        self._store = store
        self._workspaces = materialize(
            catalogue.get_owned_workspaces(client_orgs, workspace_directory)
        )
        self._quarantine = store.table("live_dimension_quarantine")
        self._rows = store.table("live_dimension")

    def start(
        self,
        responses: DataFrame,
        dim_processes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream.

        The first start seeds the table from ``dim_processes``. Any upsert overrides a seed row.
        """
        if not self._rows.exists():
            null = lit(None)
            null_order_columns = {
                "response_id": null.cast("bigint"),
                "position": null.cast("int"),
            }
            self._rows.replace(dim_processes.withColumns(null_order_columns))
        catalogue_responses = pages.filter_by_endpoint(responses, *catalogue.LISTS)
        writer = create_checkpointed_writer(
            catalogue_responses, self._store, "dimension_upserts", trigger_interval
        )
        return writer.foreachBatch(self._apply).start()

    def dimension(self) -> DataFrame:
        return self._rows.read().select(catalogue.DIMENSION_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def _apply(self, responses: DataFrame, batch_id: int) -> None:
        versions = union_by_name(
            self._rows.read(), catalogue.build_page_upserts(responses, self._workspaces)
        )
        run_concurrently(
            self._store.spark,
            lambda: self._rows.replace(
                last_per_key(versions, ["process_id"], pages.INGESTION_ORDER)
            ),
            lambda: self._quarantine.append(
                pages.get_invalid_responses(responses), batch_id
            ),
        )
