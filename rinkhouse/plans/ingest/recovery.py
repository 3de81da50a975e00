"""Recover ingestion runs left in the `running` status by a crash."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from rinkhouse.operators.joins import get_top_row_per_key, filter_by_batch_keys
from rinkhouse.operators.records import standings_count, with_parsed_document
from rinkhouse.plans.ingest.ledger import close_runs_where
from rinkhouse.warehouse import Warehouse

_IS_STUCK = "status = 'running'"


def recover_runs(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Close every `running` run based on its latest stored payload. Call this only when no load is in progress.

    A run succeeds if the payload's records can be counted, and otherwise fails as `uncountable` or `no_payload`.
    Only the ledger batches that contain stuck runs are rewritten.
    """
    ledger = warehouse.table("ingestion_runs")
    stuck_runs = ledger.read().filter(_IS_STUCK)
    payloads = filter_by_batch_keys(
        warehouse.read("raw_api_payloads"), stuck_runs, "run_id"
    ).select("run_id", "id", "payload")
    latest_payloads = with_parsed_document(
        get_top_row_per_key(payloads, ["run_id"], ["id"]), "payload"
    )
    record_counts = latest_payloads.select(
        "run_id", "id", standings_count().alias("records")
    )
    column_updates = {
        "status": expr("IF(records IS NULL, 'failed', 'success')"),
        "records_fetched": coalesce("records", "records_fetched"),
        "error_message": expr(
            "CASE WHEN id IS NULL THEN 'no_payload' WHEN records IS NULL THEN 'uncountable' ELSE error_message END"
        ),
    }
    ledger.merge(
        stuck_runs,
        lambda runs: close_runs_where(
            runs.join(record_counts, "run_id", "left"), _IS_STUCK, column_updates, now
        ),
    )


def stuck_run_recovery(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 3, 16)
) -> DataFrame:
    """Close stuck runs based on their stored payloads and return the full ledger.

    A run that crashed after storing its payload completed its work, so it counts as a success. Runs in any other
    status are unchanged, which makes recovery idempotent.
    """
    warehouse = Warehouse.branch(spark, data_dir, "ingestion_runs", "raw_api_payloads")
    recover_runs(warehouse, now)
    return warehouse.read("ingestion_runs")
