"""Ingest runs, steps and catalogues from the automation provider's API into a landing table.

Each listing is paginated sequentially, but listings are fetched in parallel. A page that fails
permanently is still stored and marks its listing as incomplete. The landing table has the
``run_responses`` schema plus an ``attempts`` count for each page.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from minutebook.operators import catalogue, history
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.periods import DateRange
from minutebook.services.http import Request, Response, Service
from minutebook.sinks.scratch import ZSTD_OPTIONS, materialize
from minutebook.sinks.store import Store
from minutebook.sources import listings, pages
from minutebook.sources.schemas import TABLE_SCHEMAS

PAGE_SIZE = 500
FETCHED_RESPONSES_TABLE = "fetched_responses"
FULLY_FETCHED_RUNS_TABLE = "runs_with_all_steps"

_FETCHED_RESPONSES_SCHEMA = f"{TABLE_SCHEMAS['run_responses']}, attempts int"
_PAGE_SCHEMA = """
    workspace_id string, endpoint string, scope string, page_no int, status int,
    fetched_at timestamp_ltz, body string, attempts int"""
_PAGES_PER_CHUNK = 256


def fetch_catalogues(
    client_orgs: DataFrame, service: Service, store: Store
) -> DataFrame:
    """Ingest the process sync's inputs for every workspace with an API key and return the pages."""
    owners = catalogue.get_workspace_owners(client_orgs)
    return _ingest_listings(
        _build_workspace_listings(owners, catalogue.ENDPOINTS), service, store
    )


def fetch_runs(
    client_orgs: DataFrame,
    service: Service,
    store: Store,
    steps_for: DateRange | None = None,
) -> DataFrame:
    """Ingest runs and steps for every workspace with an API key and return the pages.

    Run pages are ingested first. Step listings, one per run, are then distributed across all tasks
    to avoid skew from large workspaces. A finished run is skipped once all its steps are ingested
    and finished. ``steps_for`` limits step requests to runs that started in that date range.
    """
    owners = catalogue.get_workspace_owners(client_orgs)
    run_listings = _build_workspace_listings(owners, ["process-runs", "assistant-runs"])
    run_pages = _ingest_listings(run_listings, service, store)

    runs = listings.polled(
        run_pages, "process_runs", "workspace_id", "state", "started_at"
    )
    fully_fetched = store.table(FULLY_FETCHED_RUNS_TABLE)
    if steps_for:
        runs = runs.where(steps_for.holds(col("started_at")))
    if fully_fetched.exists():
        runs = runs.join(fully_fetched.read(), "id", "left_anti")
    runs = materialize(runs.select("id", "workspace_id", "state"), **ZSTD_OPTIONS)
    run_ids = runs.select("workspace_id", col("id").alias("scope"))
    step_listings = join_skewed_to_aggregate(run_ids, owners, "workspace_id")
    step_listings = step_listings.withColumn("endpoint", lit("step-runs"))
    step_pages = _ingest_listings(step_listings, service, store, same_scan=True)

    steps = listings.polled(step_pages, "step_runs", "process_run_id", "state")
    plan = history.step_fetch_plan(
        runs, steps, pages.get_latest_listings(step_pages, "step-runs")
    )
    fully_fetched.append(
        plan.where(col("verdict") == history.DONE).select(col("run_id").alias("id"))
    )
    return run_pages.union(step_pages)


def build_fetch_report(responses: DataFrame) -> DataFrame:
    """Count listings, incomplete listings, pages, calls and records per workspace and endpoint."""
    record_count = array_size(
        from_json("body", "data array<struct<id: string>>")["data"]
    )
    return (
        pages.with_page_flags(responses)
        .groupBy("workspace_id", *pages.LISTING_KEY)
        .agg(
            pages.is_complete_listing().alias("complete"),
            count("*").alias("pages"),
            F.sum("attempts").alias("calls"),
            F.sum(zeroifnull(record_count)).alias("records"),
        )
        .groupBy("workspace_id", "endpoint")
        .agg(
            count("*").alias("listings"),
            count_if(~col("complete")).alias("incomplete"),
            *(F.sum(name).alias(name) for name in ("pages", "calls", "records")),
        )
    )


def _build_workspace_listings(owners: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    endpoint = explode(lit(list(endpoints)))
    return owners.withColumn("endpoint", endpoint).withColumn(
        "scope", col("workspace_id")
    )


def _build_listing_path(
    workspace_id: Column, endpoint: Column, scope: Column
) -> Column:
    """Build the URL path of a listing's first page. For step listings, ``scope`` is the run ID."""
    endpoint_path = concat(lit("/"), endpoint, lit(f"?limit={PAGE_SIZE}"))
    run_filter = concat(lit("&process_run_id="), url_encode(scope))
    return concat_ws(
        "",
        lit("/workspaces/"),
        url_encode(workspace_id),
        when(endpoint != "workspace", endpoint_path),
        when(endpoint == "step-runs", run_filter),
    )


def _ingest_listings(
    requests: DataFrame, service: Service, store: Store, same_scan: bool = False
) -> DataFrame:
    """Ingest listings into a new scan (the latest if ``same_scan``) and return the stored pages."""
    landing_table = store.table(FETCHED_RESPONSES_TABLE)
    landing_table.create_if_absent(StructType.fromDDL(_FETCHED_RESPONSES_SCHEMA))
    # Commit metadata stores the scan ID and previous max response ID to avoid reading older pages.
    last_scan_id, previous_max_id = landing_table.note() or (0, 0)
    max_response_id = (
        landing_table.last_written().agg(F.max("response_id")).first()[0]
        or previous_max_id
    )
    scan_id = last_scan_id if same_scan else last_scan_id + 1

    def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listing_rows = (
            listing for batch in batches for listing in batch.to_dict("records")
        )
        fetched_pages = (
            page for listing in listing_rows for page in _paginate(service, **listing)
        )
        while chunk := list(islice(fetched_pages, _PAGES_PER_CHUNK)):
            yield pd.DataFrame(chunk)

    path = _build_listing_path(col("workspace_id"), col("endpoint"), col("scope"))
    landing_table.append(
        requests.repartitionByRange(service.connections, "scope")
        .sortWithinPartitions("scope", "endpoint")
        .withColumn("path", path)
        .mapInPandas(fetch_pages, _PAGE_SCHEMA)
        .withColumn("response_id", monotonically_increasing_id() + max_response_id + 1)
        .withColumn("scan_id", lit(scan_id).cast("bigint")),
        note=(scan_id, max_response_id),
    )
    return landing_table.last_written()


def _paginate(
    service: Service, path: str, client_number: str, **labels: str
) -> Iterator[dict]:
    """Yield a listing's pages, stopping if the next URL repeats or is outside the base URL."""
    url, visited = service.base_url + path, set()
    while url and url.startswith(f"{service.base_url}/") and url not in visited:
        page = service.transport(Request(url, account=client_number))
        page_metadata = {
            "page_no": len(visited),
            "fetched_at": datetime.now(timezone.utc),
        }
        yield labels | page_metadata | vars(page)
        visited.add(url)
        url = _get_next_url(page)


def _get_next_url(page: Response) -> str | None:
    try:
        body = json.loads(page.body or "")
    except ValueError:
        return None
    has_more = (
        page.status == 200 and isinstance(body, dict) and body.get("has_more") is True
    )
    return str(body.get("next")) if has_more else None
