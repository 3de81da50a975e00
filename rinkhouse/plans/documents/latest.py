"""Look up the latest stored documents. Recency is based on insertion order (`id`), not fetch time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkhouse.operators.joins import filter_by_batch_keys
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.tables import read_table, read_tables


def get_latest_document(payloads: DataFrame) -> DataFrame:
    """Return the document with the highest id. The id is computed first so the reader can skip other payloads."""
    return payloads.filter(col("id") == payloads.agg(F.max("id")).scalar()).select(
        "id", "endpoint", "payload"
    )


def get_latest_document_by_endpoint(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the document with the highest id per endpoint, with its run status. Only ids are aggregated."""
    latest_ids = payloads.groupBy("endpoint").agg(*alias_expressions(id="max(id)"))
    return (
        filter_by_batch_keys(payloads, latest_ids, "id")
        .join(
            runs.select(
                "run_id", "records_fetched", *alias_expressions(run_status="status")
            ),
            "run_id",
            "left",
        )
        .select(
            "endpoint",
            "id",
            "run_id",
            "fetched_at",
            "payload",
            "run_status",
            "records_fetched",
        )
    )


def latest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently stored raw document.

    Useful as a quick check of the latest API response, regardless of endpoint or run status. Returns no rows if the
    table is empty.
    """
    return get_latest_document(read_table(spark, data_dir, "raw_api_payloads"))


def latest_payload_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored document for each endpoint, joined to its ingestion run."""
    return get_latest_document_by_endpoint(
        *read_tables(spark, data_dir, "raw_api_payloads", "ingestion_runs")
    )
