"""Reports on the ingestion run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from rinkhouse.functions.clock import seconds_between
from rinkhouse.operators.joins import join_aggregate, filter_by_batch_keys, union_all
from rinkhouse.operators.records import standings_count, with_parsed_document
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import repartition_small_scan, read_table, read_tables


def summarize_daily_health(runs: DataFrame) -> DataFrame:
    """Aggregate run counts by status, records fetched and mean duration per day, source and endpoint."""
    return (
        runs.withColumns(
            {
                "run_date": to_date("started_at"),
                "seconds": seconds_between("started_at", "finished_at"),
            }
        )
        .groupBy("run_date", "source", "endpoint")
        .agg(
            *alias_expressions(
                runs="count(*)",
                succeeded="count_if(status = 'success')",
                failed="count_if(status = 'failed')",
                still_running="count_if(status = 'running')",
                other_status="count(*) - count_if(status IN ('success', 'failed', 'running'))",
                records="coalesce(sum(records_fetched), 0)",
                mean_seconds="avg(IF(seconds >= 0, double(seconds), NULL))",
            )
        )
    )


def look_up_runs(runs: DataFrame, run_ids: int | DataFrame) -> DataFrame:
    """Filter runs by a single id, or by the ids in a DataFrame's `run_id` column."""
    return (
        runs.filter(col("run_id") == run_ids)
        if isinstance(run_ids, int)
        else filter_by_batch_keys(runs, run_ids, "run_id")
    )


def compute_freshness(runs: DataFrame) -> DataFrame:
    """Return each endpoint's latest run, the start time of its last successful run, and the number of runs since."""
    last_successes = (
        runs.filter("status = 'success'")
        .groupBy("endpoint")
        .agg(*alias_expressions(success_id="max(run_id)"))
    )
    endpoint_stats = materialize(
        join_aggregate(runs, last_successes, ["endpoint"])
        .groupBy("endpoint")
        .agg(
            *alias_expressions(
                run_id="max(run_id)",
                last_success_at="max(IF(run_id = success_id, started_at, NULL))",
                runs_since_success="count_if(success_id IS NULL OR run_id > success_id)",
            )
        )
    )
    last_runs = look_up_runs(runs, endpoint_stats).select(
        "run_id", "status", "error_message"
    )
    return endpoint_stats.join(last_runs, "run_id").selectExpr(
        "endpoint",
        "run_id AS last_run_id",
        "status AS last_status",
        "error_message AS last_error",
        "last_success_at",
        "runs_since_success",
    )


def find_lineage_mismatches(runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Reconcile runs with payloads and return one row per discrepancy."""
    run_findings = runs.join(
        payloads.groupBy("run_id").count(), "run_id", "left"
    ).selectExpr(
        """explode(array_compact(array(
            IF(finished_at IS NULL, 'unfinished_run', NULL),
            IF(status = 'success' AND count IS NULL, 'success_without_payload', NULL),
            IF(count > 1, 'several_payloads', NULL)))) AS finding""",
        "run_id",
    )
    payload_findings = (
        with_parsed_document(repartition_small_scan(payloads), "payload")
        .select("id", "run_id", standings_count().alias("records"))
        .join(
            runs.selectExpr("run_id", "status", "records_fetched", "true AS has_run"),
            "run_id",
            "left",
        )
        .selectExpr(
            """CASE
                WHEN has_run IS NULL THEN 'payload_without_run'
                WHEN status = 'success' AND (records = records_fetched) IS NOT TRUE THEN 'count_mismatch'
            END AS finding""",
            "run_id",
            "id AS payload_id",
        )
        .filter("finding IS NOT NULL")
    )
    return union_all([run_findings, payload_findings])


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion health for each source and endpoint.

    Runs are grouped by start date and counted by status. The mean duration excludes runs with a missing timestamp
    or a negative duration.
    """
    return summarize_daily_health(read_table(spark, data_dir, "ingestion_runs"))


def payload_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit for unfinished runs, missing, duplicate or orphaned payloads, and record count mismatches.

    One row per finding. Runs are flagged as `unfinished_run`, `success_without_payload` or `several_payloads`;
    payloads as `payload_without_run`, or `count_mismatch` if the record count differs from their successful run's.
    """
    return find_lineage_mismatches(
        *read_tables(spark, data_dir, "ingestion_runs", "raw_api_payloads")
    )


def endpoint_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each endpoint last loaded successfully and the status of its latest run."""
    return compute_freshness(read_table(spark, data_dir, "ingestion_runs"))
