"""Backfill the endpoints and dates that have no successful run in the ledger."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from rinkhouse.plans.ingest.daily import SCHEDULE_START
from rinkhouse.plans.ingest.fetch import REPLAY_BASE_URL, fetch
from rinkhouse.plans.ingest.ledger import (
    LEDGER_TABLES,
    BatchLoad,
    RunLabels,
    with_surrogate_keys,
)
from rinkhouse.plans.ingest.manifests import find_missing_loads
from rinkhouse.plans.loads.snapshots import load_snapshots
from rinkhouse.sources.api import Transport, dated_replay_transport
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import PART, Warehouse

BACKFILL_PREFIX = "backfill-"
DATED_PATH = "endpoint || '?date=' || fetch_date"

_GAP_KEY = ["endpoint", "fetch_date"]


def run_backfill(
    spark: SparkSession,
    location: str,
    first_day: date,
    last_day: date,
    base_url: str,
    transport: Transport,
    path: str = DATED_PATH,
) -> DataFrame:
    """Fetch each endpoint and date in the range that has no successful run, and load the response under that date.

    Each usable response produces a run, a raw document and its standings snapshots. Runs are closed last, so an
    interrupted backfill's dates remain gaps and the next backfill overwrites its partial output. Returns every gap
    with its `outcome` and a `still_missing` flag from the recomputed manifest.
    """
    warehouse = Warehouse(spark, location)
    ledger, raw_table = map(warehouse.table, LEDGER_TABLES)
    unfinished_run = (
        ledger.read()
        .filter(f"status = 'running' AND startswith({PART}, '{BACKFILL_PREFIX}')")
        .first()
    )
    batch = unfinished_run[PART] if unfinished_run else BACKFILL_PREFIX + uuid4().hex

    responses = fetch(
        find_missing_loads(ledger.read(), first_day, last_day),
        base_url,
        transport,
        path=path,
    )
    usable_responses = responses.filter("ok").withColumn(
        "requested_at", col("fetch_date").cast("timestamp_ntz")
    )
    load = BatchLoad(
        warehouse,
        with_surrogate_keys(warehouse, usable_responses, batch, _GAP_KEY[::-1]),
        batch,
        RunLabels("backfill"),
    )
    load.open_runs()
    load.store_documents()
    load_snapshots(warehouse, raw_table.read(only=[batch]), last_day, batch=batch)
    load.close_runs()

    runs = ledger.read(only=[batch]).withColumn("fetch_date", to_date("started_at"))
    remaining_gaps = find_missing_loads(ledger.read(), first_day, last_day).selectExpr(
        *_GAP_KEY, "true AS planned_again"
    )
    # Force sort-merge joins: Spark's manifest size estimate ignores the exploded dates and would trigger a broadcast.
    return (
        responses.select(*_GAP_KEY, "attempts")
        .join(runs.hint("merge"), _GAP_KEY, "left")
        .join(remaining_gaps.hint("merge"), _GAP_KEY, "left")
        .selectExpr(
            *_GAP_KEY,
            "attempts",
            "request_id",
            "CASE status WHEN 'success' THEN 'filled' WHEN 'failed' THEN 'uncountable' ELSE 'unavailable' END outcome",
            "coalesce(records_fetched, 0) AS records_fetched",
            "planned_again IS NOT NULL AS still_missing",
        )
    )


def historical_backfill_load(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SCHEDULE_START,
    last_day: date = date(2025, 3, 15),
) -> DataFrame:
    """Run a backfill from the recorded responses and return each gap's outcome and whether it is still missing.

    The outcome is `filled`, `uncountable` (the document was stored but its records can't be counted) or
    `unavailable` (neither the request nor its retry returned a document).
    """
    warehouse = Warehouse.branch(
        spark, data_dir, *LEDGER_TABLES, "teams", "standings_snapshot"
    )
    transport = dated_replay_transport(read_table(spark, data_dir, "api_responses"))
    return run_backfill(
        spark, warehouse.location, first_day, last_day, REPLAY_BASE_URL, transport
    )
