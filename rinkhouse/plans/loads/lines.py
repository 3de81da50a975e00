"""Incrementally refresh both fact tables from box-score lines, handling late-arriving and duplicate lines.

A fact sums lines that can arrive days apart, so it is never final. All lines are therefore kept in a deduplicated
history, and a game's facts are rebuilt from all its lines whenever it gets a new one. Each fact table has a register
that records the id assigned to each of these facts and its rejection reason, if any.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from rinkhouse.functions.clock import timestamp
from rinkhouse.operators.constraints import (
    check_rows,
    check_unique,
    with_foreign_key_violations,
)
from rinkhouse.operators.joins import filter_by_batch_keys, union_all
from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.plans.loads.facts import (
    PLAYER_GRAIN,
    TEAM_GRAIN,
    player_facts,
    team_facts,
)
from rinkhouse.schema import (
    BOXSCORE_LINES,
    PLAYER_GAME_STATS,
    TEAM_GAME_STATS,
    TableSpec,
)
from rinkhouse.session import run_concurrently, overriding, estimate_num_partitions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Table, Warehouse
from rinkhouse.warehouse.table import BASE

LINE_HISTORY = replace(BOXSCORE_LINES, name="boxscore_history").in_ranges_of("game_id")


@dataclass(frozen=True)
class _FactAggregation:
    spec: TableSpec
    grain: Sequence[str]
    of_lines: Callable[..., DataFrame]

    @property
    def register(self) -> TableSpec:
        columns = dict.fromkeys([*self.grain, "id"], "bigint")
        return TableSpec.derived(
            f"{self.spec.name}_register", **columns, reason="string"
        ).in_ranges_of("game_id")


_FACT_AGGREGATIONS = (
    _FactAggregation(PLAYER_GAME_STATS, PLAYER_GRAIN, player_facts),
    _FactAggregation(TEAM_GAME_STATS, TEAM_GRAIN, team_facts),
)


def refresh_facts(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    """Ingest new lines, then insert, update or delete the facts of the affected games.

    A game is also rebuilt once the missing game, player or team of one of its orphaned facts arrives. Facts not
    derived from lines are never changed. New lines stay pending until both tables are updated, so a failed refresh
    is completed by the next one.
    """
    spark = warehouse.spark
    history = warehouse.table(LINE_HISTORY)
    line_counts = materialize(lines.groupBy("game_id").count())
    with overriding(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                estimate_num_partitions(line_counts, "count")
            )
        },
    ):
        pending_lines = history.read(only=history.unsorted_parts())
        changed_games = _ingest_new_lines(history, lines, line_counts)
        resolved_orphans = [
            _find_resolved_orphans(warehouse, roll_up) for roll_up in _FACT_AGGREGATIONS
        ]
        games = materialize(
            union_all(
                df.select("game_id")
                for df in [pending_lines, changed_games, *resolved_orphans]
            ).distinct()
        )
        if games.isEmpty():
            return
        game_lines = _filter_by_games(history.read_around(games), games)
        versioned_batch = f"{batch}-{history.version().number}"
        run_concurrently(
            spark,
            *(
                partial(
                    _rebuild_facts,
                    warehouse,
                    roll_up,
                    games,
                    game_lines,
                    versioned_batch,
                )
                for roll_up in _FACT_AGGREGATIONS
            ),
        )
        history.merge(games.limit(0), lambda existing: existing)


def _ingest_new_lines(history: Table, lines: DataFrame, games: DataFrame) -> DataFrame:
    """Append lines missing from the history as pending, and return the subset of `games` that have new lines.

    For games without new lines, only ids are shuffled.
    """
    existing_line_ids = history.read_around(games).select("line_id")
    if history.exists():
        games = materialize(
            lines.join(existing_line_ids, "line_id", "anti")
            .select("game_id")
            .distinct()
        )
    if not games.isEmpty():
        new_lines = (
            _filter_by_games(lines, games)
            .dropDuplicates(["line_id"])
            .join(existing_line_ids, "line_id", "anti")
        )
        history.write(
            new_lines.sortWithinPartitions(*PLAYER_GRAIN), f"pending-{uuid4().hex}"
        )
    return games


def _find_resolved_orphans(
    warehouse: Warehouse, roll_up: _FactAggregation
) -> DataFrame:
    orphans = warehouse.read(roll_up.register).filter("reason = 'unknown_reference'")
    return with_foreign_key_violations(orphans, roll_up.spec, warehouse.read).filter(
        "size(unknown) = 0"
    )


def _filter_by_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Filter rows to the given games, using a null-safe match on `game_id`."""
    return filter_by_batch_keys(
        _with_composite_key(df, ["game_id"]),
        _with_composite_key(games, ["game_id"]),
        "key",
    ).drop("key")


def _with_composite_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `key` struct of the given columns, for use as a null-safe join key."""
    return df.withColumn("key", struct(*columns))


def _rebuild_facts(
    warehouse: Warehouse,
    roll_up: _FactAggregation,
    games: DataFrame,
    lines: DataFrame,
    batch: str,
) -> None:
    spec, grain = roll_up.spec, roll_up.grain
    table = warehouse.table(spec)
    register = warehouse.table(roll_up.register)
    registered = materialize(
        _filter_by_games(register.read_around(games), games).select(*grain, "id")
    )
    registered_keys = _with_composite_key(registered, grain).select("key", "id")
    registered_ids = registered.select("id").dropna()
    unregistered_facts = _filter_by_games(table.read_around(games), games).join(
        registered_ids, "id", "anti"
    )
    validated = materialize(
        check_rows(roll_up.of_lines(lines, may_repeat=False), spec, warehouse.read)
    )
    validated = (
        _with_composite_key(
            check_unique(validated, unregistered_facts, spec.unique), grain
        )
        .join(registered_keys, "key", "left")
        .drop("key")
    )
    numbered = with_row_numbers(
        validated, "new_id", grain, table.last_key(), "reason IS NULL AND id IS NULL"
    )
    facts = numbered.withColumn("id", coalesce("id", "new_id")).drop("new_id")

    # Order matters: reserve ids so other jobs can't allocate them, then register them, then expose them to readers.
    if (max_new_id := numbered.agg(F.max("new_id")).first()[0]) is not None:
        table.reserve_keys(max_new_id)
    # Lines are never deleted, so the registered facts are exactly the existing rows that the rebuilt facts replace.
    register.merge(
        facts,
        lambda existing: union_all(
            [
                _with_composite_key(existing, grain).join(
                    registered_keys, "key", "anti"
                ),
                facts,
            ]
        ),
    )

    def replace_registered_facts(existing: DataFrame) -> DataFrame:
        return union_all(
            [
                existing.join(registered_ids, "id", "anti"),
                facts.filter("reason IS NULL"),
            ]
        )

    run_concurrently(
        warehouse.spark,
        # Facts derived from lines are only written to key ranges, so an attached base table contains none.
        lambda: table.merge(facts, replace_registered_facts, leaving=[BASE]),
        lambda: warehouse.refuse(spec.name, facts.drop("id"), batch),
    )


def read_refreshed_facts(warehouse: Warehouse) -> DataFrame:
    """Return the rows that `refresh_facts` wrote to both fact tables, each labeled with its `fact_table`.

    Attached base tables contain none of these rows, so they are skipped.
    """
    return union_all(
        warehouse.table(roll_up.spec)
        .read(without=BASE)
        .join(warehouse.read(roll_up.register).select("id").dropna(), "id", "semi")
        .selectExpr(
            f"'{roll_up.spec.name}' AS fact_table",
            *roll_up.grain,
            "id",
            *roll_up.spec.columns[1 + len(roll_up.grain) :],
        )
        for roll_up in _FACT_AGGREGATIONS
    )


def late_line_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 2, 1, 20), datetime(2025, 3, 1, 20)),
) -> DataFrame:
    """Refresh both fact tables over successive nights, and return a snapshot of the line-derived facts after each.

    Each night receives all lines recorded before its cutoff, and the last night receives every line. A fact keeps its
    id when late lines update it. It is deleted if they make a sum overflow 32 bits or list its player for a second team.
    """
    warehouse = Warehouse.branch(
        spark,
        data_dir,
        "teams",
        "players",
        "games",
        "player_game_stats",
        "team_game_stats",
    )
    lines = read_table(spark, data_dir, "boxscore_lines")
    snapshots = []
    batches = [
        *(lines.filter(col("recorded_at") < timestamp(cutoff)) for cutoff in cutoffs),
        lines,
    ]
    for night, batch_lines in enumerate(batches, 1):
        refresh_facts(warehouse, batch_lines, f"night-{night}")
        snapshots.append(
            read_refreshed_facts(warehouse).selectExpr(f"{night} AS night", "*")
        )
    return union_all(snapshots)
