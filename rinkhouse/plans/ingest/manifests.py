"""Build manifests of the requests to fetch."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkhouse.functions.clock import timestamp
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.plans.ingest.daily import SCHEDULE_START
from rinkhouse.session import get_shuffle_partitions
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import save_dataset


def get_latest_due_requests(
    requests: DataFrame, start: datetime, as_of: datetime
) -> DataFrame:
    """Return each endpoint's latest request in [start, as_of) and the number of older ones skipped (no catch-up)."""
    requested_at = col("requested_at")
    return (
        requests.filter(
            (requested_at >= timestamp(start)) & (requested_at < timestamp(as_of))
        )
        .select("endpoint", "requested_at", "request_id")
        .distinct()
        .groupBy("endpoint")
        .agg(
            *alias_expressions(
                newest="max(struct(requested_at, request_id))", skipped="count(*) - 1"
            )
        )
        .select("endpoint", "newest.request_id", "newest.requested_at", "skipped")
    )


def find_missing_loads(runs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """For each endpoint in the ledger, return the dates in the inclusive range that have no successful run."""
    daily_attempts = runs.groupBy(
        "endpoint", *alias_expressions(fetch_date="to_date(started_at)")
    ).agg(*alias_expressions(attempts="count(*)", loaded="bool_or(status = 'success')"))
    date_spine_expr = f"explode(sequence(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY)) AS fetch_date"
    return (
        runs.select("endpoint")
        .distinct()
        # Repartition before exploding the dates, or Spark would coalesce the few endpoint rows into one task.
        .repartition(get_shuffle_partitions(runs.sparkSession))
        .selectExpr("endpoint", date_spine_expr)
        .join(daily_attempts.hint("merge"), ["endpoint", "fetch_date"], "left")
        .filter("loaded IS NOT TRUE")
        .selectExpr(
            "endpoint", "fetch_date", "coalesce(attempts, 0) AS earlier_attempts"
        )
    )


def latest_interval_manifest(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime.combine(SCHEDULE_START, datetime.min.time()),
    as_of: datetime = datetime(2025, 3, 15),
) -> DataFrame:
    """Return the latest due request for each endpoint, without catching up on missed intervals.

    A request is due if it falls in [`start`, `as_of`). The API serves only current data, so older requests would
    return the same response; they are counted in `skipped`.
    """
    return get_latest_due_requests(
        read_table(spark, data_dir, "api_responses"), start, as_of
    )


def historical_backfill_manifest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SCHEDULE_START,
    last_day: date = date(2025, 3, 15),
) -> DataFrame:
    """Write a backfill manifest listing every endpoint and date that has no successful load yet.

    Runs are attributed to their start date. `earlier_attempts` distinguishes dates with unsuccessful attempts from
    dates that were never attempted.
    """
    runs = read_table(spark, data_dir, "ingestion_runs")
    return save_dataset(
        "backfill_manifest", find_missing_loads(runs, first_day, last_day)
    )
