"""Run HTTP requests as a Spark stage, with one result per input row and bounded concurrency."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylake.operators.staging import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[Request, float], tuple[int, BinaryIO]]

# Transient errors where a retry may succeed.
_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}
_CHUNK_BYTES = 2**20
_RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, http_status int, body string, failure string"
)


class HttpResult(NamedTuple):
    """Result of a request. If no response was received, ``failure`` is set and the status is null."""

    fetched_at: datetime
    http_status: int | None
    body: str | None
    failure: str | None


class RequestExecutor(Protocol):
    """Interface for executing a DataFrame of HTTP requests."""

    def call_each(self, requests: DataFrame) -> DataFrame:
        """Replace each row's ``request_url`` and ``payload`` with the fields of an ``HttpResult``."""


def send_over_network(request: Request, timeout: float) -> tuple[int, BinaryIO]:
    """Send the request and return the status code and unread response body."""
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        return error.code, error
    return response.status, response


def _decode_body(body: BinaryIO) -> str:
    return body.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with retries. ``concurrency`` limits in-flight requests across the cluster."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    concurrency: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0
    transport: Transport = send_over_network

    def call(
        self,
        url: str,
        payload: str | None = None,
        keep: Callable[[BinaryIO], str] = _decode_body,
    ) -> HttpResult:
        """GET ``url``, or POST ``payload`` as JSON, retrying transient failures with exponential backoff.

        ``keep`` converts the response stream into the result's ``body``. By default it decodes it as text.
        """
        request = Request(url, None if payload is None else payload.encode())
        request.add_header("User-Agent", "vacancylake")
        if payload is not None:
            request.add_header("Content-Type", "application/json")
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)

        result = self._attempt(request, keep)
        for retry in range(self.attempts - 1):
            if (
                result.failure is None
                and result.http_status not in _RETRYABLE_STATUS_CODES
            ):
                break
            time.sleep(self.backoff_seconds * 2**retry)
            result = self._attempt(request, keep)
        return result

    def call_each(self, requests: DataFrame) -> DataFrame:
        """Replace each row's ``request_url`` and ``payload`` with the fields of its ``HttpResult``.

        Results are checkpointed, so reusing them does not resend requests. Requests are only
        replayed if a task is lost before it completes.
        """
        passthrough_schema = requests.drop("request_url", "payload").schema
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                result_rows = [
                    row | self.call(row["request_url"], row["payload"])._asdict()
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(result_rows, arrow_schema)

        return materialize(
            requests.repartition(self.concurrency).mapInArrow(fetch_batches, schema)
        )

    def _attempt(self, request: Request, keep: Callable[[BinaryIO], str]) -> HttpResult:
        now = datetime.now(UTC).replace(tzinfo=None)
        try:
            status, body = self.transport(request, self.timeout_seconds)
            with body:
                return HttpResult(now, status, keep(body), None)
        except (OSError, HTTPException) as error:
            return HttpResult(now, None, None, f"{type(error).__name__}: {error}")


def iter_chunks(body: BinaryIO) -> Iterator[bytes]:
    """Yield the body in chunks. Raise ``IncompleteRead`` if it is shorter than its Content-Length."""
    while chunk := body.read(_CHUNK_BYTES):
        yield chunk
    if missing_bytes := getattr(body, "length", None):
        raise IncompleteRead(b"", missing_bytes)
