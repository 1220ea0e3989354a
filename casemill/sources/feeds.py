"""Fetch the JSON feeds listed in a DataFrame on the executors, with retries."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.session import ensure_min_partitions

FETCH_RESULT_SCHEMA = (
    "outcome string, attempts int, backoff_seconds int, last_status int, body string"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Request timeout in seconds, maximum attempts per feed, and linear backoff increment in seconds."""

    timeout: float = 5.0
    attempts: int = 3
    backoff: int = 1

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a feed needs at least one attempt")


class FeedResponse(NamedTuple):
    """The response to one request. ``status`` is None if the request itself failed or timed out."""

    status: int | None = None
    body: str | None = None


class Transport(Protocol):
    """Interface for requesting feeds. ``concurrency`` is the maximum number of concurrent requests per task."""

    concurrency: int

    def call(self, feed: dict, attempt: int, timeout: float) -> FeedResponse:
        """Request the feed described by a row. ``attempt`` is 1-based."""

    def wait(self, seconds: float) -> None:
        """Wait before the next request."""


@dataclass(frozen=True)
class HttpTransport:
    """Requests each feed's ``url`` over HTTP or HTTPS."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    concurrency: int = 16

    def call(self, feed: dict, attempt: int, timeout: float) -> FeedResponse:
        if not feed["url"].lower().startswith(("http://", "https://")):
            return FeedResponse()
        try:
            request = urllib.request.Request(feed["url"], headers=dict(self.headers))
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return FeedResponse(
                    response.status,
                    response.read().decode("utf-8-sig", errors="replace"),
                )
        except urllib.error.HTTPError as error:
            return FeedResponse(error.code)
        except (OSError, ValueError, http.client.HTTPException):
            return FeedResponse()

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


class RecordedTransport:
    """Replays recorded responses offline: attempt n gets the nth of the feed's ``replies`` (status, seconds, body)."""

    concurrency = 1

    def call(self, feed: dict, attempt: int, timeout: float) -> FeedResponse:
        responses = feed["replies"] or []
        response = responses[attempt - 1] if attempt <= len(responses) else None
        if response is None or (response["seconds"] or 0) > timeout:
            return FeedResponse()
        return FeedResponse(response["status"], response["body"])

    def wait(self, seconds: float) -> None:
        """Do nothing, since recorded responses need no backoff."""


def is_json(text: str | None) -> bool:
    """Return whether ``text`` is exactly one JSON value. Rejects ``NaN`` and ``Infinity``, which Python accepts."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant, parse_int=str)
    except (TypeError, ValueError, RecursionError):
        return False
    return True


def _classify_response(response: FeedResponse) -> str | None:
    """Return the terminal outcome for a response, or None if the request is retryable."""
    if response.status is None or response.status >= 500:
        return None
    if response.status >= 400:
        return "client_error"
    return "ok" if is_json(response.body) else None


def _fetch_with_retries(
    feed: dict, transport: Transport, policy: RetryPolicy, fallback_body: str | None
) -> dict:
    total_backoff = 0
    for retry_count in range(policy.attempts):
        transport.wait(retry_count * policy.backoff)
        total_backoff += retry_count * policy.backoff
        response = transport.call(feed, retry_count + 1, policy.timeout)
        if outcome := _classify_response(response):
            break
    return {
        "outcome": outcome or "exhausted",
        "attempts": retry_count + 1,
        "backoff_seconds": total_backoff,
        "last_status": response.status,
        "body": (
            response.body
            if outcome == "ok"
            else fallback_body if is_json(fallback_body) else None
        ),
    }


def fetch_feeds(
    feeds: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    fallback: str | None = None,
) -> DataFrame:
    """Fetch each row's feed and append the ``FETCH_RESULT_SCHEMA`` columns. A failing feed never stops the others.

    ``outcome`` is 'ok' for a valid JSON body, 'client_error' for a 4xx status (not retried), and 'exhausted' when
    every attempt ended in a timeout, a 5xx status or a malformed body. Unless the outcome is 'ok', ``body`` is the
    cached copy in the ``fallback`` column if that is valid JSON, and otherwise null. Every evaluation fetches the
    feeds again, so checkpoint or write out the result before reading it more than once.
    """
    result_schema = StructType.fromDDL(FETCH_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)

    def fetch(feed: dict) -> dict:
        return _fetch_with_retries(
            feed, transport, policy, feed[fallback] if fallback else None
        )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(transport.concurrency) as pool:
            for batch in batches:
                records = list(pool.map(fetch, batch.to_pylist()))
                results = pa.RecordBatch.from_pylist(records, arrow_schema)
                yield pa.record_batch(
                    batch.columns + results.columns,
                    batch.schema.names + results.schema.names,
                )

    return ensure_min_partitions(feeds).mapInArrow(
        fetch_batches, StructType(feeds.schema.fields + result_schema.fields)
    )
