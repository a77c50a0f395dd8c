"""HTTP transports, retries and per-row requests from Spark tasks.

A transport is any callable that maps a request to a response. It runs on the executors, so it must
be picklable and should resolve credentials there. Never put credentials in a DataFrame.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from http.client import HTTPException
from urllib import error, request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

NO_RESPONSE = 0
# Retry on connection failures, rate limiting and transient server errors.
RETRYABLE_STATUSES = frozenset({NO_RESPONSE, 429, 500, 502, 503, 504})
REQUEST_COLUMNS = ("path", "body", "content_type")


@dataclass(frozen=True)
class Request:
    """An HTTP request: POST if it has a body, otherwise GET. ``account`` selects credentials."""

    url: str
    body: bytes | None = None
    content_type: str = "application/json"
    account: str | None = None


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None = None
    attempts: int = 1


Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """A transport backed by urllib.

    ``credentials`` returns an account's auth headers, which are not forwarded on redirects.
    """

    credentials: Callable[[str | None], dict[str, str]]
    timeout_seconds: float = 30

    def __call__(self, req: Request) -> Response:
        http_request = request.Request(
            req.url, req.body, {"Content-Type": req.content_type}
        )
        for header, value in self.credentials(req.account).items():
            http_request.add_unredirected_header(header, value)
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except error.HTTPError as exc:
            return Response(exc.code, exc.read().decode(errors="replace"))
        except (OSError, HTTPException):
            return Response(NO_RESPONSE)


@dataclass(frozen=True)
class RetryingTransport:
    """A transport wrapper that retries transient failures with exponential backoff."""

    transport: Transport
    retries: int = 3
    first_wait_seconds: float = 1.0

    def __call__(self, req: Request) -> Response:
        attempts = 1
        response = self.transport(req)
        while response.status in RETRYABLE_STATUSES and attempts <= self.retries:
            time.sleep(self.first_wait_seconds * 2 ** (attempts - 1))
            attempts += 1
            response = self.transport(req)
        return replace(response, attempts=attempts)


@dataclass(frozen=True)
class Service:
    """A remote service's base URL, transport and maximum number of concurrent connections."""

    base_url: str
    transport: Transport
    connections: int = 8


def post_rows(requests: DataFrame, service: Service) -> DataFrame:
    """POST each row's binary ``body`` to its ``path``; add ``status``, ``answer`` and ``attempts``.

    Rows also need a ``content_type``. Task retries and every action on the result resend the
    requests, so give each request an idempotency key and write the result to storage.
    """
    passthrough = requests.drop(*REQUEST_COLUMNS).schema
    schema = StructType(
        [*passthrough, *StructType.fromDDL("status int, answer string, attempts int")]
    )

    def post_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                service.transport(
                    Request(service.base_url + path, bytes(body), content_type)
                )
                for path, body, content_type in zip(
                    batch.path, batch.body, batch.content_type
                )
            ]
            yield batch[passthrough.names].assign(
                status=[response.status for response in responses],
                answer=[response.body for response in responses],
                attempts=[response.attempts for response in responses],
            )

    return requests.repartition(service.connections).mapInPandas(post_batches, schema)
