"""Runner for streaming jobs that write to the warehouse."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rinkhouse.schema import TableSpec
from rinkhouse.session import (
    run_concurrently,
    configure,
    overriding,
    get_shuffle_partitions,
)
from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.scratch import cached, new_scratch_location
from rinkhouse.warehouse import Table, Warehouse

# State is unbounded without a watermark, so keep it on disk and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Compact this many parts of the same size tier into one, keeping the part count logarithmic in the batch count.
_PARTS_FUSED = 16


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler, checkpointed in the warehouse under the job's name.

    `apply` receives the batch's rows and a batch id that is stable across retries and unique, even after
    restarting with a new checkpoint. `appends_to` lists the tables it appends to under that id; their small
    parts are compacted periodically. `state_partitions` defaults to the session's shuffle partitions, is fixed
    at the first start, and doesn't affect `apply`.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    appends_to: Sequence[Table] = ()
    state_partitions: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.location}/_streams/{self.name}"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` goes to `DataStreamWriter.trigger`, e.g. `processingTime="1 minute"`."""
        spark = self.warehouse.spark
        state_partitions = self.state_partitions or get_shuffle_partitions(spark)
        apply_batch = partial(self._apply_batch, get_shuffle_partitions(spark))
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            apply_batch
        )
        with overriding(
            spark,
            STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(state_partitions)},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_batch(
        self, shuffle_partitions: int, rows: DataFrame, number: int
    ) -> None:
        query_id = json.loads(
            SharedFolder(self.warehouse.spark, self.checkpoint).read_text("metadata")
        )["id"]
        prefix = f"{self.name}-{query_id}-"
        self._fuse_earlier_batches(prefix, number)
        # Evaluating the batch updates the streaming state, so it must happen exactly once, whatever `apply` reads.
        with cached(rows):
            with overriding(
                configure(rows.sparkSession),
                {"spark.sql.shuffle.partitions": str(shuffle_partitions)},
            ):
                self.apply(rows, f"{prefix}{number}")

    def _fuse_earlier_batches(self, prefix: str, number: int) -> None:
        """Compact the previous 16 batches' parts every 16th batch, 256 every 256th, etc. They won't be retried."""
        batch_span = 1
        while number and number % (batch_span * _PARTS_FUSED) == 0:
            batch_span *= _PARTS_FUSED
        for table in self.appends_to if batch_span > 1 else ():
            batch_numbers = sorted(
                int(name.removeprefix(prefix))
                for name in table.version().folders
                if name.startswith(prefix)
            )
            table.fuse(
                [
                    f"{prefix}{batch_number}"
                    for batch_number in batch_numbers
                    if number - batch_span <= batch_number < number
                ]
            )


def build_upsert_job(
    warehouse: Warehouse, spec: TableSpec, aggregate: DataFrame, key: Sequence[str]
) -> StreamJob:
    """Build a job that keeps a table in sync with a streaming aggregate by upserting each batch's changed groups."""
    table = warehouse.table(spec)
    return StreamJob(
        warehouse,
        spec.name,
        aggregate,
        lambda rows, _: table.upsert(rows, key),
        "update",
    )


def replay_feeds(
    warehouse: Warehouse, job_factory: Callable[..., StreamJob], *feeds: DataFrame
) -> StreamJob:
    """Replay recorded feeds through a job as files, in two splits with a restart in between.

    Rows are split by the hash of their first column, so that about half of them arrive late.
    """
    spark = warehouse.spark
    landing_zones = [
        LandingZone(spark, new_scratch_location(spark, "landing"), feed.schema)
        for feed in feeds
    ]
    job = None
    for hash_condition in (">= 0", "< 0"):
        feed_splits = (
            feed.filter(f"xxhash64({feed.columns[0]}) {hash_condition}")
            for feed in feeds
        )
        run_concurrently(
            spark,
            *(
                partial(zone.deliver, rows)
                for zone, rows in zip(landing_zones, feed_splits)
            ),
        )
        job = job or job_factory(warehouse, *(zone.stream() for zone in landing_zones))
        job.catch_up()
    return job
