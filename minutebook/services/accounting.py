"""Idempotent accounting API calls to create invoices, upload attachments and send invoices.

Two mechanisms prevent duplicate side effects. Each request carries a deterministic idempotency key,
so the service can deduplicate retries after a lost response or a task failure. Each response is
also persisted as a receipt, so a rerun retries only the requests that have not succeeded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    format_string,
    get_json_object,
    lit,
    sha1,
    sha2,
    struct,
    to_json,
    url_encode,
    when,
)

from minutebook.operators.keyed import last_per_key
from minutebook.services.http import REQUEST_COLUMNS, Service, post_rows
from minutebook.sinks.store import Store

_JSON = "application/json"


def post_invoices(
    documents: DataFrame, service: Service, store: Store, period: str
) -> DataFrame:
    """Create each client's invoice for a period and return its ``invoice_id`` (null on failure)."""
    requests = documents.select(
        "client_number",
        lit("/invoice").alias("path"),
        to_json("invoice", {"ignoreNullFields": "true"}).cast("binary").alias("body"),
        lit(_JSON).alias("content_type"),
    )
    receipts = _call_idempotently(
        requests, "invoice", "$.Invoice.Id", service, store, period
    )
    return receipts.withColumnRenamed("created_id", "invoice_id")


def attach_files(
    files: DataFrame,
    links: DataFrame,
    posted_invoices: DataFrame,
    service: Service,
    store: Store,
    period: str,
) -> DataFrame:
    """Attach each report file to its client's invoice and return its ``attachment_id``."""
    invoices = posted_invoices.select("client_number", "invoice_id").dropna()
    invoices = invoices.join(links.drop("file_name"), "client_number")
    # The content hash is a safe multipart boundary because a file cannot contain its own hash.
    boundary = sha2("content", 256)
    requests = files.join(invoices, "client_number").select(
        "client_number",
        "file_name",
        lit("/upload").alias("path"),
        _build_multipart_form(boundary).alias("body"),
        concat(lit("multipart/form-data; boundary="), boundary).alias("content_type"),
    )
    id_path = "$.AttachableResponse[0].Attachable.Id"
    receipts = _call_idempotently(
        requests, "attachment", id_path, service, store, period
    )
    return receipts.withColumnRenamed("created_id", "attachment_id")


def send_invoices(
    invoices: DataFrame, service: Service, store: Store, day: str
) -> DataFrame:
    """Email a day's invoices to customers through the service and return each ``status``."""
    requests = invoices.where("not already_sent").select(
        "invoice_id",
        format_string("/invoice/%s/send", url_encode("invoice_id")).alias("path"),
        lit(b"").alias("body"),
        lit("application/octet-stream").alias("content_type"),
    )
    return _call_idempotently(
        requests, "send", "$.Invoice.Id", service, store, day
    ).drop("created_id")


def _build_multipart_form(boundary: Column) -> Column:
    """Build a multipart form body with two parts: attachment metadata and file content."""
    file_name = col("file_name")
    entity = struct(col("entity_type").alias("type"), col("invoice_id").alias("value"))
    link = struct(
        entity.alias("EntityRef"), col("include_on_send").alias("IncludeOnSend")
    )
    metadata = struct(
        array(link).alias("AttachableRef"),
        col("content_type").alias("ContentType"),
        file_name.alias("FileName"),
    )

    def build_part(
        name: str, upload_name: Column, content_type: Column, content: Column
    ) -> Column:
        header = (
            f'--%s\r\nContent-Disposition: form-data; name="{name}"; filename="%s"\r\n'
            "Content-Type: %s\r\n\r\n"
        )
        chunks = (
            format_string(header, boundary, upload_name, content_type),
            content,
            lit("\r\n"),
        )
        return concat(*(chunk.cast("binary") for chunk in chunks))

    return concat(
        build_part(
            "file_metadata_01", lit("metadata.json"), lit(_JSON), to_json(metadata)
        ),
        build_part("file_content_01", file_name, col("content_type"), col("content")),
        format_string("--%s--\r\n", boundary).cast("binary"),
    )


def _call_idempotently(
    requests: DataFrame,
    kind: str,
    id_path: str,
    service: Service,
    store: Store,
    period: str,
) -> DataFrame:
    """Send the requests that have not yet succeeded and return the latest receipt per key.

    All columns other than ``REQUEST_COLUMNS`` form the key. A request has succeeded once a 200
    response contains an ID at the JSON path ``id_path``.
    """
    keys = requests.drop(*REQUEST_COLUMNS).columns
    receipts = store.table(f"{kind}_receipts", "period")
    if receipts.exists():
        requests = requests.join(
            receipts.read([period]).dropna(subset="created_id"), keys, "left_anti"
        )
    idempotency_fields = struct(
        lit(kind).alias("kind"), lit(period).alias("period"), *keys
    )
    path = concat("path", lit("?requestid="), sha1(to_json(idempotency_fields)))
    created_id = when(col("status") == 200, get_json_object("answer", id_path))
    receipts.append(
        post_rows(requests.withColumn("path", path), service).withColumns(
            {
                "created_id": created_id,
                "called_at": current_timestamp(),
                "period": lit(period),
            }
        )
    )
    latest_receipts = last_per_key(receipts.read([period]), keys, ["called_at"])
    return latest_receipts.select(*keys, "status", "attempts", "created_id")
