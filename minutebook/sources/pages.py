"""Validate and parse raw HTTP responses, and check paginated listings for completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_if,
    format_string,
    from_json,
    json_array_length,
    lit,
    max_by,
    octet_length,
    posexplode,
    raise_error,
    sha1,
    try_parse_json,
    try_variant_get,
    when,
)

from minutebook.operators.keyed import last_per_key
from minutebook.sources.schemas import BODY_SCHEMAS

INGESTION_ORDER = ["response_id", "position"]
LISTING_KEY = ["scan_id", "scope", "endpoint"]

# Endpoints grouped by pagination style: cursor or next-page link.
_CURSOR_PAGINATED_ENDPOINTS = (
    "processes",
    "assistants",
    "process-runs",
    "assistant-runs",
    "step-runs",
)
_LINK_PAGINATED_ENDPOINTS = ("site-lists", "list-items", "drive-items")
# The JSON field that holds a page's entries; "pulls" pages are top-level arrays.
_ENTRIES_FIELD_BY_ENDPOINT = {
    **dict.fromkeys(_CURSOR_PAGINATED_ENDPOINTS, "data"),
    **dict.fromkeys(_LINK_PAGINATED_ENDPOINTS, "value"),
    "tasks": "tasks",
    "pulls": None,
}
# Spark's JSON parsers may reject larger inputs even when they are valid.
_MAX_SAFE_JSON_BYTES = 16_000_000


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array followed by a sentinel (its own hash, which it cannot contain), which must
    parse as the second element. Oversized text that fails to parse may still be valid, so it
    fails the job.
    """
    sentinel = sha1(text)
    parsed = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    size = octet_length(text)
    error_message = format_string(
        "a body of %d bytes is too large to be read as JSON", size
    )
    return (
        when(try_variant_get(parsed, "$[1]", "string") == sentinel, True)
        .when(size > _MAX_SAFE_JSON_BYTES, raise_error(error_message))
        .otherwise(False)
    )


def is_valid_response() -> Column:
    """Return whether a response has status 200 and a valid JSON body."""
    return (col("status") == 200) & is_valid_json(col("body"))


def parse_body(endpoint: str) -> Column:
    return from_json("body", BODY_SCHEMAS[endpoint])


def filter_by_endpoint(responses: DataFrame, *endpoints: str) -> DataFrame:
    return responses.where(col("endpoint").isin(*endpoints))


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return invalid responses with all their columns plus a ``reason``, for quarantine."""
    reason = (
        when(col("status") != 200, "error_status")
        .when(col("body").isNull(), "no_body")
        .otherwise("invalid_json")
    )
    return responses.where(~is_valid_response()).withColumn("reason", reason)


def explode_page_entries(
    responses: DataFrame, endpoint: str, *extra_endpoints: str
) -> DataFrame:
    """Explode valid pages into one row per ``entry``, with its ``position`` and response metadata.

    ``extra_endpoints`` must have the same page schema as ``endpoint``.
    """
    page = parse_body(endpoint)
    field = _ENTRIES_FIELD_BY_ENDPOINT[endpoint]
    entries = posexplode(page[field] if field else page).alias("position", "entry")
    valid_df = filter_by_endpoint(responses, endpoint, *extra_endpoints).where(
        is_valid_response()
    )
    return valid_df.select("*", entries).drop("status", "body")


def get_latest_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest valid response per scope as ``record``, ignoring later failures."""
    valid_df = filter_by_endpoint(responses, endpoint).where(is_valid_response())
    record = parse_body(endpoint).alias("record")
    records_df = valid_df.select("scope", "response_id", "fetched_at", record)
    return last_per_key(records_df, ["scope"], ["response_id"])


def is_final_page() -> Column:
    """Return whether a valid page is the last one, based on its endpoint's pagination style."""
    endpoint = col("endpoint")
    cursor_page = from_json("body", "has_more boolean")
    tasks_page = from_json("body", "tasks array<struct<id: string>>, last_page boolean")
    linked_page = from_json("body", "`@odata.nextLink` string")
    is_last_tasks_page = (
        tasks_page["last_page"].eqNullSafe(True) | tasks_page["tasks"].isNull()
    )
    return (
        when(
            endpoint.isin(*_CURSOR_PAGINATED_ENDPOINTS),
            ~cursor_page["has_more"].eqNullSafe(True),
        )
        .when(
            endpoint.isin(*_LINK_PAGINATED_ENDPOINTS),
            linked_page["@odata.nextLink"].isNull(),
        )
        .when(endpoint == "tasks", is_last_tasks_page)
        .when(endpoint == "pulls", json_array_length("body").eqNullSafe(0))
        .otherwise(col("page_no") == 0)
    )


def with_page_flags(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {"good": is_valid_response(), "final": is_final_page()}
    )


def is_complete_listing() -> Column:
    """Aggregate one flagged row per page: true if pages 0..n exist, are valid and n is final."""
    is_contiguous = (F.min("page_no") == 0) & (count("*") - 1 == F.max("page_no"))
    return is_contiguous & bool_and("good") & max_by("final", "page_no")


def get_listing_completeness(responses: DataFrame) -> DataFrame:
    """Return page counts and a completeness flag per scan, scope and endpoint.

    Only the latest response for each page is used, so a successful retry supersedes a failure.
    Bodies are reduced to two flags before the shuffle.
    """
    return _aggregate_completeness(_select_page_flags(responses))


def _select_page_flags(responses: DataFrame) -> DataFrame:
    return with_page_flags(responses).select(
        *LISTING_KEY, "page_no", "response_id", "good", "final"
    )


def _aggregate_completeness(flags: DataFrame) -> DataFrame:
    pages_df = flags.groupBy(*LISTING_KEY, "page_no").agg(
        count("*").alias("responses"),
        max_by("good", "response_id").alias("good"),
        max_by("final", "response_id").alias("final"),
    )
    return pages_df.groupBy(*LISTING_KEY).agg(
        F.sum("responses").alias("responses"),
        count("*").alias("pages"),
        count_if("good").alias("good_pages"),
        is_complete_listing().alias("complete"),
    )


def get_latest_listings(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return whether each scope's latest scan is ``complete``, with no fallback to older scans."""
    # Repartition by scope so the page, listing and scope aggregations share one shuffle.
    listings_df = _aggregate_completeness(
        _select_page_flags(filter_by_endpoint(responses, endpoint)).repartition("scope")
    )
    return listings_df.groupBy("scope").agg(
        max_by("complete", "scan_id").alias("complete")
    )
