"""Fetch the endpoints listed in a manifest."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rinkhouse.functions.clock import timestamp
from rinkhouse.functions.http import request_url
from rinkhouse.operators.joins import union_all
from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.plans.ingest.ledger import is_usable
from rinkhouse.schema import API_RESPONSES
from rinkhouse.sources.api import Transport, replay_transport
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.scratch import materialize, new_scratch_location
from rinkhouse.sources.tables import read_table

# Placeholder base URL for replayed requests; the domain is reserved and never resolves.
REPLAY_BASE_URL = "https://api.example.invalid/v1"


def fetch(
    manifest: DataFrame,
    base_url: str,
    transport: Transport,
    max_retries: int = 1,
    path: str = "endpoint",
) -> DataFrame:
    """Request `path`, a SQL expression, for each manifest row, retrying requests that return no usable document.

    Adds `url`, `attempts`, and the last attempt's `http_status`, `body` and `ok`. Each attempt's responses are
    materialized before use, since lazy evaluation would otherwise call the API again on every action.
    """
    pending = manifest.withColumn("url", request_url(base_url, expr(path)))
    request_columns = pending.columns
    final_responses = []
    for attempt in range(1, max_retries + 2):
        responses = transport(pending.withColumn("attempts", lit(attempt)), attempt)
        responses = materialize(responses.withColumn("ok", is_usable()))
        final_responses.append(
            responses if attempt > max_retries else responses.filter("ok")
        )
        pending = responses.filter("NOT ok").select(*request_columns)
    return union_all(final_responses)


def to_response_rows(responses: DataFrame) -> DataFrame:
    """Convert newly fetched responses to the `api_responses` schema.

    Request ids increment from the current epoch time in microseconds, so later fetches get higher ids without a lookup.
    """
    now = datetime.now(timezone.utc)
    numbered = with_row_numbers(
        responses, "request_id", ["url"], after=int(now.timestamp() * 1e6)
    )
    return numbered.withColumn("requested_at", timestamp(now)).select(
        *API_RESPONSES.columns
    )


def endpoint_fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every known endpoint from the recorded responses, with one retry, and return the landed responses.

    Returns one row per endpoint, with the status and body of its last attempt. An attempt fails on a missing
    response, an error status or an invalid JSON body.
    """
    recorded_responses = read_table(spark, data_dir, "api_responses")
    responses = fetch(
        recorded_responses.select("endpoint").distinct(),
        REPLAY_BASE_URL,
        replay_transport(recorded_responses),
    )
    landing = LandingZone(
        spark, new_scratch_location(spark, "landing"), responses.schema
    )
    landing.deliver(responses)
    return landing.read()
