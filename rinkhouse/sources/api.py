"""Transports that execute or replay a DataFrame of API requests.

A transport takes requests (`endpoint`, `url` and any other columns) and the attempt number, and returns the
same rows with `http_status` and `body`. Both are null if no response was received, and a body that isn't valid
UTF-8 is also null. A failed request never raises, so one bad endpoint can't block the others.
"""

from collections.abc import Callable
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, to_date
from pyspark.sql.types import StructType

Transport = Callable[[DataFrame, int], DataFrame]

# The RFC 3986 reserved characters, plus the escape character itself.
_URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

# Response bodies can be large, so each task emits a batch after this many requests.
_MAX_BUFFERED_RESPONSES = 64


def http_transport(
    connections: int = 16, timeout: float = 30.0, open_url: Callable = urlopen
) -> Transport:
    """Return a transport that GETs each URL from the executors, with at most `connections` concurrent requests."""

    def decode_body(body: bytes) -> str | None:
        try:
            return body.decode()
        except UnicodeDecodeError:
            return None

    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            try:
                response = open_url(quote(url, safe=_URL_SAFE_CHARS), timeout=timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status or 200, decode_body(response.read())
        except (OSError, HTTPException, ValueError):
            return None, None

    def fetch_batches(batches):
        chunks = (
            batch.slice(offset, _MAX_BUFFERED_RESPONSES)
            for batch in batches
            for offset in range(0, len(batch), _MAX_BUFFERED_RESPONSES)
        )
        for chunk in chunks:
            responses = [fetch_url(url) for url in chunk["url"].to_pylist()]
            statuses = pa.array([status for status, _ in responses], pa.int32())
            bodies = pa.array([body for _, body in responses], pa.string())
            yield chunk.append_column("http_status", statuses).append_column(
                "body", bodies
            )

    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        response_schema = (
            StructType(list(requests.schema))
            .add("http_status", "integer")
            .add("body", "string")
        )
        return requests.repartition(connections, "url").mapInArrow(
            fetch_batches, response_schema
        )

    return transport


def replay_transport(recorded_responses: DataFrame) -> Transport:
    """Return a transport that replays an endpoint's nth recorded response on attempt n, for offline reruns."""
    transport = _build_replay_transport(
        recorded_responses, ["endpoint"], ["request_id"]
    )
    return lambda requests, attempt: transport(requests, attempt).drop("request_id")


def dated_replay_transport(recorded_responses: DataFrame) -> Transport:
    """Like `replay_transport`, but match on both endpoint and `fetch_date`, and add the response's `request_id`."""
    dated_responses = recorded_responses.withColumn(
        "fetch_date", to_date("requested_at")
    )
    return _build_replay_transport(
        dated_responses, ["endpoint", "fetch_date"], ["requested_at", "request_id"]
    )


def _build_replay_transport(
    recorded_responses: DataFrame, join_keys: list[str], order_by: list[str]
) -> Transport:
    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        # Filtering on the row number lets each task drop all but the first ids per key before the shuffle.
        attempt_ids = (
            recorded_responses.select(*join_keys, *order_by)
            .distinct()
            .withColumn(
                "position",
                row_number().over(Window.partitionBy(*join_keys).orderBy(*order_by)),
            )
            .filter(col("position") == attempt)
        )
        responses = recorded_responses.join(
            attempt_ids.select("request_id"), "request_id", "semi"
        ).dropDuplicates(join_keys)
        return requests.join(
            responses.select(*join_keys, "request_id", "http_status", "body"),
            join_keys,
            "left",
        )

    return transport
