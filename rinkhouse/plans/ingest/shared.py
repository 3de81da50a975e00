"""Run the bulk, daily and streaming loaders sequentially against a shared warehouse."""

import logging
from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import union_all
from rinkhouse.plans.ingest.bulk import append_responses
from rinkhouse.plans.ingest.daily import STANDINGS_ENDPOINT, load_daily_standings
from rinkhouse.plans.ingest.ledger import LEDGER_TABLES
from rinkhouse.sources.tables import read_table
from rinkhouse.streaming.responses import ingest_responses
from rinkhouse.streaming.runner import replay_feeds
from rinkhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_CATALOG_COUNTS_SQL = """
    SELECT (SELECT count(*) FROM {0}.ingestion_runs) AS runs,
           (SELECT count(*) FROM {0}.raw_api_payloads) AS payloads,
           (SELECT max_by(endpoint, id) FROM {0}.raw_api_payloads) AS latest"""


def shared_warehouse_ingest(
    spark: SparkSession,
    data_dir: str,
    stream_from: datetime = datetime(2025, 1, 1),
    day: datetime = datetime(2025, 3, 16),
) -> DataFrame:
    """Run the bulk, daily and streaming loaders and return each new run with its payload id and catalog row counts.

    The daily job loads the current standings. Of the other responses, the bulk job loads those before `stream_from`
    and the stream loads the rest. Load n is timestamped n hours after `day`. All three share one warehouse and its two
    key sequences. `visible_runs` and `visible_payloads` are the catalog row counts right after each load.
    """
    warehouse = Warehouse.branch(spark, data_dir, *LEDGER_TABLES)
    namespace = f"rinkhouse_{uuid4().hex}"
    warehouse.publish(namespace)
    responses = read_table(spark, data_dir, "api_responses")
    other_responses = responses.filter(f"endpoint <> '{STANDINGS_ENDPOINT}'")
    bulk_responses, stream_responses = (
        other_responses.filter(f"requested_at {op} TIMESTAMP_NTZ '{stream_from}'")
        for op in ("<", ">=")
    )
    loaders = [
        lambda now: append_responses(
            warehouse, bulk_responses, f"bulk-{uuid4().hex}", stored_at=now
        ),
        lambda now: load_daily_standings(responses, warehouse.location, now=now),
        lambda now: replay_feeds(
            warehouse, partial(ingest_responses, now=now), stream_responses
        ),
    ]

    ledger, payload_table = map(warehouse.table, LEDGER_TABLES)
    last_payload_id = payload_table.last_key()
    new_runs = []
    for load_no, loader in enumerate(loaders, 1):
        last_run_id = ledger.last_key()
        loader(day + timedelta(hours=load_no))
        stats = spark.sql(_CATALOG_COUNTS_SQL.format(namespace)).first()
        log.info(
            "after load %d, SQL sees %d runs and %d documents, the latest of %s",
            load_no,
            *stats,
        )
        metric_exprs = [
            f"{load_no} AS load_no",
            f"{stats.runs}L AS visible_runs",
            f"{stats.payloads}L AS visible_payloads",
        ]
        new_runs.append(
            ledger.read()
            .filter(f"run_id > {last_run_id}")
            .selectExpr("*", *metric_exprs)
        )

    # Exclude older payloads: an orphaned one may reference a run id that has since been assigned to a new run.
    new_payloads = (
        payload_table.read()
        .filter(f"id > {last_payload_id}")
        .selectExpr("run_id", "id AS payload_id", "fetched_at")
    )
    runs_with_payloads = union_all(new_runs).join(new_payloads, "run_id", "left")
    return runs_with_payloads.select(
        "request_id",
        "load_no",
        "endpoint",
        *new_payloads.columns,
        "visible_runs",
        "visible_payloads",
    )
