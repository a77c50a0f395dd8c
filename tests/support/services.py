"""Fake remote services that run inside Spark tasks and record their requests to disk."""

import json
import pickle
import uuid
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from minutebook.services.http import (
    Request,
    Response,
    RetryingTransport,
    Service,
    Transport,
)

BASE_URL = "https://service.example"


@dataclass(frozen=True)
class CallLog:
    """Request log that writes one file per call, because tasks run in separate processes."""

    folder: Path

    def service(self, handler: Transport) -> Service:
        def record_and_forward(call: Request) -> Response:
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(vars(call)))
            return handler(call)

        return Service(
            BASE_URL,
            RetryingTransport(record_and_forward, retries=1, first_wait_seconds=0),
            connections=2,
        )

    def calls(self, path_prefix: str = "") -> list[Request]:
        recorded_calls = (
            Request(**pickle.loads(file.read_bytes())) for file in self.folder.iterdir()
        )
        return [
            call
            for call in recorded_calls
            if call.url.startswith(BASE_URL + path_prefix)
        ]


def ok(body: object) -> Response:
    return Response(200, json.dumps(body))


def accounting_system(call: Request) -> Response:
    """Simulate an idempotent accounting API by using the request ID as the new record's ID."""
    record = {"Id": parse_qs(urlsplit(call.url).query)["requestid"][0]}
    return ok({"Invoice": record, "AttachableResponse": [{"Attachable": record}]})
