"""Streaming jobs for API responses and their stored payloads."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from rinkhouse.operators.joins import get_top_row_per_key, union_all
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.plans.ingest.bulk import LEDGER_METRICS, append_responses
from rinkhouse.plans.ingest.ledger import (
    LEDGER_TABLES,
    RunLabels,
    runs_with_payload_counts,
)
from rinkhouse.plans.loads.dimensions import ENTRY_PRECEDENCE
from rinkhouse.plans.loads.snapshots import parse_standings_entries
from rinkhouse.schema import TableSpec
from rinkhouse.sources.scratch import cached
from rinkhouse.sources.tables import repartition_small_scan, read_table
from rinkhouse.streaming.repeats import deduplicate_stream
from rinkhouse.streaming.runner import StreamJob, replay_feeds, build_upsert_job
from rinkhouse.warehouse import Warehouse

ERROR_WINDOWS = TableSpec.derived(
    "fetch_error_windows",
    window_start="timestamp_ntz",
    requests="bigint",
    transport_errors="bigint",
    client_errors="bigint",
    server_errors="bigint",
    error_rate="double",
)

CURRENT_STANDINGS = TableSpec.derived(
    "current_standings",
    season="int",
    team_id="bigint",
    wins="int",
    losses="int",
    ot_losses="int",
    points="int",
    payload_id="bigint",
).in_ranges_of("team_id")


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    labels: RunLabels = RunLabels(),
    now: datetime | None = None,
) -> StreamJob:
    """Ingest responses as they arrive, timestamped with `now` or, by default, their batch's write time.

    Requests are deduplicated against the ledger, so each creates one run, whichever job processes it first.
    """

    def load_batch(rows: DataFrame, batch_id: str) -> None:
        append_responses(
            warehouse,
            rows,
            batch_id,
            labels,
            stored_at=now or datetime.now(timezone.utc),
        )

    return StreamJob(
        warehouse,
        "response_ingest",
        responses,
        load_batch,
        appends_to=[*map(warehouse.table, LEDGER_TABLES)],
    )


def monitor_errors(
    warehouse: Warehouse,
    responses: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Maintain API error counts and the error rate per sliding window."""
    error_metrics = (
        deduplicate_stream(
            responses.select("request_id", "requested_at", "http_status"),
            ["request_id"],
        )
        .groupBy(window("requested_at", length, slide))
        .agg(
            *alias_expressions(
                requests="count(*)",
                transport_errors="count_if(http_status IS NULL)",
                client_errors="count_if(http_status BETWEEN 400 AND 499)",
                server_errors="count_if(http_status BETWEEN 500 AND 599)",
            )
        )
        .withColumn("window_start", col("window.start"))
        .selectExpr(
            "*",
            "(transport_errors + client_errors + server_errors) / requests AS error_rate",
        )
    )
    return build_upsert_job(warehouse, ERROR_WINDOWS, error_metrics, ["window_start"])


def track_standings(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Maintain each team's standing from the latest payload that has a valid entry for it."""
    return StreamJob(
        warehouse,
        CURRENT_STANDINGS.name,
        payloads,
        lambda rows, _: _merge_standings(warehouse, rows),
    )


def follow_standings(warehouse: Warehouse) -> StreamJob:
    """Like `track_standings`, but read the payloads that any job commits to the warehouse's raw table."""
    raw_table = warehouse.table("raw_api_payloads")

    def merge_batch(commits: DataFrame, batch_id: str) -> None:
        _merge_standings(warehouse, raw_table.added_by(commits))

    return StreamJob(warehouse, "committed_standings", raw_table.commits(), merge_batch)


def _merge_standings(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Upsert the latest standings. Stale and duplicate payloads have no effect, so no streaming state is needed."""
    merge_keys = ["season", "team_id"]
    valid_entries = filter_not_null(
        parse_standings_entries(payloads).filter("reason IS NULL"), *merge_keys
    )
    with cached(
        get_top_row_per_key(
            valid_entries.select(*CURRENT_STANDINGS.columns, "entry_no"),
            merge_keys,
            ENTRY_PRECEDENCE,
        )
    ) as latest_entries:
        table = warehouse.table(CURRENT_STANDINGS)
        table.merge(
            latest_entries,
            lambda existing: get_top_row_per_key(
                union_all([existing, latest_entries]), merge_keys, ENTRY_PRECEDENCE
            ),
        )


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses as a file stream and aggregate the resulting ledger by endpoint.

    Each request creates one run, even if it arrives late or more than once. The stream is restarted again at the
    end, which writes nothing because there are no new files.
    """
    warehouse = Warehouse.empty(spark)
    job = replay_feeds(
        warehouse, ingest_responses, read_table(spark, data_dir, "api_responses")
    )
    job.catch_up()
    metrics = alias_expressions(
        **LEDGER_METRICS,
        last_stored_request_id="max(IF(payloads > 0, request_id, NULL))"
    )
    return (
        runs_with_payload_counts(warehouse)
        .groupBy("endpoint")
        .agg(*metrics)
        .drop("still_running")
    )


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the API error rate over 24-hour windows that slide every six hours.

    Returns one row per non-empty window, with counts of transport errors (no response), client and server errors.
    """
    warehouse = Warehouse.empty(spark)
    replay_feeds(
        warehouse,
        monitor_errors,
        read_table(spark, data_dir, "api_responses").drop("body"),
    )
    return warehouse.read(ERROR_WINDOWS)


def stream_current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current standing from the raw payload stream.

    Returns one row per season and team. Entries with invalid values are skipped; team references aren't validated.
    """
    warehouse = Warehouse.empty(spark)
    replay_feeds(
        warehouse,
        track_standings,
        repartition_small_scan(read_table(spark, data_dir, "raw_api_payloads")),
    )
    return warehouse.read(CURRENT_STANDINGS)
