"""Bulk ingestion of responses from all endpoints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, when

from rinkhouse.functions.http import call_succeeded
from rinkhouse.operators.records import (
    HAS_DOCUMENT,
    standings_count,
    with_parsed_document,
)
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.plans.ingest.ledger import (
    BatchLoad,
    RunLabels,
    is_usable,
    filter_unloaded_requests,
    run_outcome,
    runs_with_payload_counts,
    with_surrogate_keys,
    with_request_keys,
)
from rinkhouse.schema import API_RESPONSES
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.scratch import materialize, new_scratch_location
from rinkhouse.sources.tables import repartition_small_scan, read_table
from rinkhouse.warehouse import Warehouse

LEDGER_METRICS = {
    "runs": "count(*)",
    "succeeded": "count_if(status = 'success')",
    "failed": "count_if(status = 'failed')",
    "still_running": "count_if(status = 'running')",
    "payloads": "sum(payloads)",
    "records": "sum(records_fetched)",
}


def append_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    batch: str,
    labels: RunLabels = RunLabels(),
    usable_only: bool = False,
    stored_at: datetime | None = None,
) -> None:
    """Append a run and its document for each request not yet in the ledger, continuing both key sequences.

    With `usable_only`, requests that returned no document get no run. Documents are timestamped with `stored_at`,
    defaulting to the request time, which suits a feed that spans many days.
    """
    requests = (
        materialize(responses.filter(is_usable()).drop("body"))
        if usable_only
        else responses.drop("body")
    )
    # Sort and number the requests without their bodies, which are joined back only for the write.
    new_requests = filter_not_null(
        with_surrogate_keys(
            warehouse, filter_unloaded_requests(warehouse, requests, batch), batch
        ),
        "request_id",
    )
    keys = new_requests.select("request_id", "run_id", "payload_id")
    keyed_responses = responses.dropDuplicates(["request_id"]).join(keys, "request_id")
    BatchLoad(warehouse, keyed_responses, batch, labels, requests=new_requests).run(
        stored_at
    )


def build_daily_batch_load(
    warehouse: Warehouse, responses: DataFrame, labels: RunLabels = RunLabels()
) -> BatchLoad:
    """Build a load with one batch per full day of responses, keyed by request id so that any day can be replayed."""
    return BatchLoad(
        warehouse, with_request_keys(responses), to_date("requested_at"), labels
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Compute the load outcome of each request without writing anything."""
    deduplicated = responses.dropDuplicates(["request_id"]).withColumn(
        "body", when(call_succeeded(), col("body"))
    )
    document_columns = {"stored": expr(HAS_DOCUMENT), "records": standings_count()}
    attempts = with_parsed_document(deduplicated, "body").withColumns(document_columns)
    outcome_columns = run_outcome()
    return attempts.withColumns(outcome_columns).select(
        "request_id", "endpoint", "stored", *outcome_columns
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingestion, reporting whether each response would be stored and what its run outcome would be.

    Returns one row per request. Use it to preview a suspicious delivery before loading it into the ledger.
    """
    return triage_responses(read_table(spark, data_dir, "api_responses"))


def response_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines, ingest them and return one ledger row per request with any failure reason.

    The run id is the request id. A run fails with the first applicable of `transport_error`, `http_error`,
    `invalid_json` and `uncountable`, without aborting the batch. Uncountable documents are still stored.
    """
    landing = LandingZone(
        spark, new_scratch_location(spark, "landing"), API_RESPONSES.ddl, "json"
    )
    landing.deliver(
        repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    )
    warehouse = Warehouse.empty(spark)
    # Reading any column of JSON Lines parses the whole record, so materialize a columnar copy for the load steps.
    BatchLoad(warehouse, with_request_keys(materialize(landing.read())), "landed").run()
    return runs_with_payload_counts(warehouse).drop("dag_id", "source", "request_id")


def raw_payload_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the usable responses to the stored ledger and raw table, and return the raw table.

    New runs and documents get keys in request order, continuing from each table's highest key. Existing rows are
    not rewritten. Identical documents from different requests are not deduplicated, since each records a fetch.
    """
    warehouse = Warehouse.branch(spark, data_dir, "ingestion_runs", "raw_api_payloads")
    append_responses(
        warehouse,
        read_table(spark, data_dir, "api_responses"),
        "appended",
        usable_only=True,
    )
    return warehouse.read("raw_api_payloads")


def ingest_replay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the latest day's runs are closed, then replay the latest and earliest days.

    Returns daily metrics from the stored tables, which must match those of an uninterrupted load.
    """
    responses = read_table(spark, data_dir, "api_responses")
    request_date = to_date("requested_at")
    min_date, max_date = responses.agg(
        F.min(request_date).cast("string"), F.max(request_date).cast("string")
    ).first()
    warehouse = Warehouse.empty(spark)
    build_daily_batch_load(warehouse, responses.filter(request_date < max_date)).run()

    interrupted_load = build_daily_batch_load(
        warehouse, responses.filter(request_date == max_date)
    )
    interrupted_load.open_runs()
    interrupted_load.store_documents()

    build_daily_batch_load(
        warehouse,
        responses.filter((request_date == min_date) | (request_date == max_date)),
    ).run()
    runs = runs_with_payload_counts(warehouse)
    return runs.groupBy(*alias_expressions(batch_date="to_date(started_at)")).agg(
        *alias_expressions(**LEDGER_METRICS)
    )
