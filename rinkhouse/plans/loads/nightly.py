"""Nightly refresh: a single restartable entry point that runs every load in dependency order."""

import json
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkhouse.operators.joins import union_all
from rinkhouse.plans.definitions import totals
from rinkhouse.plans.ingest.backfill import BACKFILL_PREFIX
from rinkhouse.plans.ingest.bulk import append_responses
from rinkhouse.plans.ingest.ledger import RunLabels
from rinkhouse.plans.loads.bootstrap import SOURCE_TABLES
from rinkhouse.plans.loads.dimensions import (
    load_games,
    load_players,
    load_seasons,
    load_teams,
    parse_scheduled_games,
)
from rinkhouse.plans.loads.lines import refresh_facts
from rinkhouse.plans.loads.snapshots import load_snapshots
from rinkhouse.schema import TABLES
from rinkhouse.session import run_concurrently
from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.tables import repartition_small_scan, table_reader
from rinkhouse.warehouse import PART, Warehouse

log = logging.getLogger(__name__)


class NightlyRefresh:
    """One night's refresh of a warehouse from the feeds in `feed_dir`.

    Each completed step writes a marker file, and a restart for the same night skips the marked steps. A step that
    failed after writing is also safe to retry, since its writes are merges or overwrite the night's own batch.
    Finish one night before starting the next. Rows from earlier nights that are still in the feeds have no effect,
    and a late-arriving box-score line updates the facts it belongs to.
    """

    def __init__(self, warehouse: Warehouse, feed_dir: str, night: date):
        self.warehouse = warehouse
        self.night = night
        self._feed = table_reader(warehouse.spark, feed_dir)
        self._marks = SharedFolder(warehouse.spark, f"{warehouse.location}/_refreshes")

    def stages(self) -> list[dict[str, Callable[[], object]]]:
        """Return the named steps by stage. Steps in a stage depend only on earlier stages and run concurrently."""
        warehouse = self.warehouse
        read_feed = self._feed
        batch = f"night-{self.night}"
        labels = RunLabels(dag_id="nightly_refresh")
        # Exclude backfill payloads: a backfill loads its own snapshots, and its team data is stale.
        is_current = ~col(PART).startswith(BACKFILL_PREFIX)
        return [
            {
                "responses": lambda: append_responses(
                    warehouse, read_feed("api_responses"), batch, labels
                )
            },
            {"cutoff": self._set_cutoff},
            {
                "teams": lambda: load_teams(
                    warehouse, self._new_documents().filter(is_current), batch
                )
            },
            {
                "players": lambda: load_players(
                    warehouse, read_feed("player_updates"), batch
                ),
                "games": lambda: load_games(warehouse, self._game_news(), batch),
                "snapshots": lambda: load_snapshots(
                    warehouse,
                    self._new_documents().filter(is_current),
                    self.night,
                    batch=batch,
                ),
            },
            {
                "seasons": lambda: load_seasons(warehouse),
                "facts": lambda: refresh_facts(
                    warehouse, read_feed("boxscore_lines"), batch
                ),
            },
        ]

    def run(self) -> None:
        """Run the steps that have not completed yet."""
        for stage in self.stages():
            run_concurrently(
                self.warehouse.spark,
                *(partial(self._once, name, step) for name, step in stage.items()),
            )

    def _once(self, name: str, step: Callable[[], object]) -> None:
        marker = f"{self.night}/{name}"
        if self._marks.has(marker):
            log.info("skipping step %s, which has finished before", marker)
            return
        log.info("starting step %s", marker)
        step()
        self._marks.create_text(marker, "")

    def _game_news(self) -> DataFrame:
        return union_all(
            [self._feed("game_updates"), parse_scheduled_games(self._new_documents())]
        )

    def _set_cutoff(self) -> None:
        """Record this night's high-water mark for payload ids. Later payloads go to the next night, even on a restart."""
        if not self._marks.has(f"{self.night}.cutoff"):
            last_id = (
                self.warehouse.read("raw_api_payloads").agg(F.max("id")).first()[0]
            )
            self._marks.create_text(f"{self.night}.cutoff", json.dumps(last_id))

    def _new_documents(self) -> DataFrame:
        """Return the raw payloads between the previous and current cutoffs, regardless of which job stored them."""
        cutoff_files = [
            name
            for name in self._marks.names("*.cutoff")
            if name <= f"{self.night}.cutoff"
        ]
        *_, previous_cutoff, current_cutoff = [
            None,
            *(json.loads(self._marks.read_text(name)) for name in cutoff_files[-2:]),
        ]
        payloads = (
            self.warehouse.table("raw_api_payloads")
            .read()
            .filter(col("id") <= current_cutoff)
        )
        return repartition_small_scan(
            payloads
            if previous_cutoff is None
            else payloads.filter(col("id") > previous_cutoff)
        )


def nightly_warehouse_refresh(
    spark: SparkSession, data_dir: str, night: date = date(2025, 3, 16)
) -> DataFrame:
    """Refresh the warehouse from all four feeds and return each table's before, after and quarantined row counts.

    Responses load first, then teams, then players, games and snapshots, and finally seasons and facts. This lets a
    row reference another that arrived the same night.
    """
    warehouse = Warehouse.branch(spark, data_dir, *SOURCE_TABLES)

    def count_rows(read: Callable[[str], DataFrame], alias: str) -> list[DataFrame]:
        return [
            read(name).selectExpr(f"'{name}' AS table_name", f"count(*) AS {alias}")
            for name in TABLES
        ]

    before_counts = count_rows(warehouse.read, "rows_before")
    NightlyRefresh(warehouse, data_dir, night).run()
    after_counts = count_rows(warehouse.read, "rows_after")
    quarantined_counts = count_rows(
        lambda name: warehouse.quarantine(name).read(), "rows_quarantined"
    )
    count_aggs = totals("rows_before", "rows_after", "rows_quarantined")
    return (
        union_all(before_counts + after_counts + quarantined_counts)
        .groupBy("table_name")
        .agg(*count_aggs)
    )
