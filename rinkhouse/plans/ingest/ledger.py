"""Load a batch of responses in three steps: open the runs, store the documents and close the runs."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rinkhouse.functions.clock import timestamp
from rinkhouse.functions.documents import is_valid
from rinkhouse.functions.http import call_error, call_succeeded
from rinkhouse.operators.constraints import with_defaults
from rinkhouse.operators.joins import deduplicate_wide_rows
from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.operators.records import (
    HAS_DOCUMENT,
    canonical_text,
    standings_count,
    with_parsed_document,
)
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.schema import INGESTION_RUNS
from rinkhouse.session import get_shuffle_partitions
from rinkhouse.warehouse import PART, Table, Warehouse

LEDGER_TABLES = ("ingestion_runs", "raw_api_payloads")


@dataclass(frozen=True)
class RunLabels:
    """Lineage metadata recorded for each run: the job that created it and the source API."""

    dag_id: str = "response_ingest"
    source: str = "league_api"


def is_usable() -> Column:
    """Return a predicate for responses with a storable document: the request succeeded and the body is valid JSON."""
    return call_succeeded() & is_valid("body")


def with_request_keys(responses: DataFrame) -> DataFrame:
    """Deduplicate by `request_id` and reuse it as `run_id` and `payload_id`. The whole ledger must use this scheme."""
    return deduplicate_wide_rows(responses, "request_id").selectExpr(
        "*", "request_id AS run_id", "request_id AS payload_id"
    )


def with_surrogate_keys(
    warehouse: Warehouse,
    requests: DataFrame,
    batch: str,
    order: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Add `run_id` and `payload_id` to deduplicated requests, continuing each table's sequence in the given order.

    Rerunning the latest load produces the same keys. Otherwise keys are never reused, even after a row is deleted.
    """
    last_run_id, last_payload_id = (
        warehouse.table(name).last_key(batch) for name in LEDGER_TABLES
    )
    key_columns = alias_expressions(
        run_id=f"number + {last_run_id}", payload_id=f"number + {last_payload_id}"
    )
    return with_row_numbers(requests, "number", order).select(
        *requests.columns, *key_columns
    )


def filter_unloaded_requests(
    warehouse: Warehouse, requests: DataFrame, batch: str
) -> DataFrame:
    """Deduplicate requests and drop those that already have a run in another batch."""
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    # The range filter lets the Parquet reader skip the ledger's older files.
    existing_runs = (
        warehouse.table("ingestion_runs")
        .read(without=batch)
        .filter(col("request_id").between(min_id, max_id))
    )
    return requests.dropDuplicates(["request_id"]).join(
        existing_runs, "request_id", "anti"
    )


def run_outcome() -> dict[str, Column]:
    """Return a run's outcome columns, derived from `http_status`, the `stored` flag and the `records` count.

    A successful run reports its record count, and a failed run reports the first applicable error.
    """
    document_error = expr(
        "CASE WHEN NOT stored THEN 'invalid_json' WHEN records IS NULL THEN 'uncountable' END"
    )
    return {
        "status": expr("IF(records IS NULL, 'failed', 'success')"),
        "records_fetched": expr("coalesce(records, 0)"),
        "error_message": coalesce(call_error(), document_error),
    }


def close_runs_where(
    runs: DataFrame,
    condition: str,
    outcome_columns: Mapping[str, Column],
    now: datetime | None,
) -> DataFrame:
    """Set `finished_at` and the outcome columns on runs matching `condition`, leaving other runs unchanged."""
    should_close = expr(condition)
    updates = {**outcome_columns, "finished_at": timestamp(now)}
    return runs.withColumns(
        {
            name: when(should_close, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


class BatchLoad:
    """Load keyed responses as a single named batch, or as multiple batches named by a column.

    Each step is one atomic write that overwrites only these batches' rows, so a load that fails after any step can
    be recovered by rerunning it. Bodies are parsed once, and run outcomes are derived from the stored documents.
    If the same rows are already available without bodies, pass them as `requests` to use when opening the runs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        batch: str | Column,
        labels: RunLabels = RunLabels(),
        requests: DataFrame | None = None,
    ):
        self._runs = warehouse.table("ingestion_runs")
        self._payloads = warehouse.table("raw_api_payloads")
        self._name = batch if isinstance(batch, str) else None
        partition_value = lit(batch).cast("string")
        self._responses = responses.withColumn(PART, partition_value)
        self._requests = (
            responses.drop("body") if requests is None else requests
        ).withColumn(PART, partition_value)
        self._labels = labels
        self._opened: list[str] = []

    def run(self, now: datetime | None = None, close_failures: bool = True) -> None:
        """Run the three steps in order. If given, `now` sets the documents' `fetched_at` and the runs' `finished_at`."""
        self.open_runs()
        self.store_documents(now)
        self.close_runs(now, close_failures)

    def open_runs(self) -> None:
        """Write one `running` row per response, creating both tables if they don't exist."""
        self._runs.create()
        self._payloads.create()
        literal_columns = {
            name: lit(value)
            for name, value in {**asdict(self._labels), "status": "running"}.items()
        }
        runs = self._requests.withColumnRenamed(
            "requested_at", "started_at"
        ).withColumns(literal_columns)
        self._opened = self._write(
            self._runs, with_defaults(self._clustered(runs), INGESTION_RUNS)
        )

    def store_documents(self, stored_at: datetime | None = None) -> None:
        """Append each usable response body as canonical JSON, timestamped with `stored_at` or else the request time."""
        successful_responses = self._clustered(self._responses.filter(call_succeeded()))
        documents = with_parsed_document(successful_responses, "body").filter(
            HAS_DOCUMENT
        )
        payloads = documents.select(
            PART,
            *alias_expressions(id="payload_id", run_id="run_id", endpoint="endpoint"),
            (timestamp(stored_at) if stored_at else col("requested_at")).alias(
                "fetched_at"
            ),
            canonical_text().alias("payload"),
            standings_count().alias("records"),
        )
        self._write(self._payloads, payloads)

    def close_runs(
        self, now: datetime | None = None, close_failures: bool = True
    ) -> None:
        """Update the opened runs with their status, finish time and record count, optionally leaving failures open."""
        runs = self._runs.read(only=self._opened)
        stored_payloads = self._payloads.read(only=self._opened).selectExpr(
            "run_id", "records", "true AS stored"
        )
        attempts = runs.join(stored_payloads, "run_id", "left").fillna(False, "stored")
        updated_runs = close_runs_where(
            attempts,
            "true" if close_failures else "records IS NOT NULL",
            run_outcome(),
            now,
        )
        self._write(self._runs, self._clustered(updated_runs))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition multi-batch loads so each task writes few files. A large batch can span several tasks."""
        if self._name:
            return df
        return df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), PART, "run_id"
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        return table.write(df, self._name or col(PART))


def runs_with_payload_counts(
    warehouse: Warehouse, batches: Collection[str] | None = None
) -> DataFrame:
    """Return the stored runs with their `request_id` and `payloads` count, optionally limited to `batches`."""
    runs = (
        warehouse.table("ingestion_runs")
        .read(only=batches)
        .select(*INGESTION_RUNS.columns, "request_id")
    )
    payload_counts = (
        warehouse.table("raw_api_payloads")
        .read(only=batches)
        .groupBy("run_id")
        .agg(*alias_expressions(payloads="count(*)"))
    )
    return runs.join(payload_counts, "run_id", "left").fillna(0, "payloads")
