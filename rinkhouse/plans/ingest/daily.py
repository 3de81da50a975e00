"""Daily job that ingests one current-standings document per day."""

from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, row_number, to_date

from rinkhouse.operators.joins import get_top_row_per_key
from rinkhouse.plans.ingest.fetch import to_response_rows, fetch
from rinkhouse.plans.ingest.ledger import (
    BatchLoad,
    RunLabels,
    is_usable,
    runs_with_payload_counts,
    with_surrogate_keys,
)
from rinkhouse.sources.api import Transport
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Warehouse

STANDINGS_ENDPOINT = "/standings/now"
SCHEDULE_START = date(2024, 1, 1)
DAILY_LABELS = RunLabels(dag_id="daily_standings")
_BATCH_PREFIX = "daily-"


def first_usable_per_day(
    responses: DataFrame, start_date: date, max_retries: int
) -> DataFrame:
    """Return the earliest usable standings response per `run_date`, among that day's first request and its retries."""
    attempt_window = Window.partitionBy("run_date").orderBy(
        "requested_at", "request_id"
    )
    standings_responses = responses.filter(
        f"endpoint = '{STANDINGS_ENDPOINT}' AND requested_at >= TIMESTAMP_NTZ '{start_date}'"
    )
    candidate_requests = (
        standings_responses.select("request_id", "requested_at")
        .distinct()
        .withColumn("run_date", to_date("requested_at"))
        # Filtering right after row_number enables window group limit pushdown: tasks emit only their top rows per day.
        .withColumn("attempt", row_number().over(attempt_window))
        .filter(f"attempt <= {1 + max_retries}")
    )
    # Safe to broadcast, with only a few ids per day. This avoids shuffling or parsing the other response bodies.
    attempts = materialize(
        standings_responses.join(
            broadcast(candidate_requests.drop("requested_at")), "request_id"
        )
    )
    return get_top_row_per_key(attempts.filter(is_usable()), ["run_date"], ["-attempt"])


def load_daily_standings(
    responses: DataFrame,
    location: str,
    start_date: date = SCHEDULE_START,
    max_retries: int = 1,
    labels: RunLabels = DAILY_LABELS,
    now: datetime | None = None,
) -> DataFrame:
    """Load each day's first usable standings response, within the retry limit, into the warehouse at `location`.

    Days with no usable response get no run, and days for which this job already stored a document are skipped. A
    document whose records can't be counted is stored, but its run stays `running`. Documents are timestamped with
    the load time `now`, which defaults to the current time. Returns the job's stored runs.
    """
    warehouse = Warehouse(responses.sparkSession, location)
    loaded_days = _read_daily_runs(warehouse).filter("payloads > 0")
    new_responses = first_usable_per_day(responses, start_date, max_retries).join(
        loaded_days, "run_date", "anti"
    )
    batch = _BATCH_PREFIX + uuid4().hex
    keyed_responses = with_surrogate_keys(
        warehouse, new_responses, batch, order=["run_date"]
    )
    BatchLoad(warehouse, keyed_responses, batch, labels).run(
        now or datetime.now(timezone.utc), close_failures=False
    )
    return _read_daily_runs(warehouse)


def run_daily_job(
    spark: SparkSession, location: str, base_url: str, transport: Transport
) -> DataFrame:
    """Fetch the current standings with one retry and load them. This is the daily entry point for a scheduler."""
    responses = fetch(
        spark.sql("SELECT :endpoint AS endpoint", {"endpoint": STANDINGS_ENDPOINT}),
        base_url,
        transport,
    )
    if failure := responses.filter("NOT ok").select("url", "http_status").first():
        raise ConnectionError(
            f"no usable document from {failure.url} (status {failure.http_status})"
        )
    return load_daily_standings(to_response_rows(responses), location)


def _read_daily_runs(warehouse: Warehouse) -> DataFrame:
    batches = [
        name
        for name in warehouse.table("ingestion_runs").version().folders
        if name.startswith(_BATCH_PREFIX)
    ]
    return runs_with_payload_counts(warehouse, batches).selectExpr(
        "to_date(started_at) AS run_date",
        "run_id",
        "request_id",
        "endpoint",
        "status",
        "records_fetched",
        "payloads",
    )


def daily_standings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the recorded responses and return one ledger row per loaded day.

    Each day's first two current-standings requests are treated as the initial attempt and its retry. A successful
    run records the size of the document's `standings` field. Run ids are assigned in date order.
    """
    return load_daily_standings(
        read_table(spark, data_dir, "api_responses"), Warehouse.empty(spark).location
    )
