"""Streaming jobs for the box-score feed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, floor

from rinkhouse.functions.clock import seconds_between
from rinkhouse.operators.joins import union_all
from rinkhouse.plans.definitions import alias_expressions, totals, filter_not_null
from rinkhouse.schema import TableSpec
from rinkhouse.sources.tables import read_table, read_tables
from rinkhouse.streaming.repeats import deduplicate_stream
from rinkhouse.streaming.runner import StreamJob, replay_feeds, build_upsert_job
from rinkhouse.warehouse import Warehouse

_SUMMED_MEASURES = ("goals", "assists", "shots", "time_on_ice_seconds")

PLAYER_TOTALS = TableSpec.derived(
    "live_player_totals",
    player_id="bigint",
    line_count="bigint",
    games_played="bigint",
    **dict.fromkeys(_SUMMED_MEASURES, "bigint"),
    last_recorded_at="timestamp_ntz",
).in_ranges_of("player_id")

# Each goal line has one row with a null `update_id`, plus one row per confirming update.
GOAL_EVIDENCE = TableSpec.derived(
    "goal_evidence",
    line_id="bigint",
    update_id="bigint",
    game_id="bigint",
    lag_seconds="bigint",
)


def track_player_totals(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Maintain running totals per player, counting each line once.

    Streaming aggregations don't support distinct counts. To count games played, each line also emits a
    (player, game) appearance row, and lines and appearances are deduplicated in the same step.
    """
    lines = filter_not_null(lines, "player_id")
    appearances = filter_not_null(lines, "game_id").select("player_id", "game_id")
    lines_and_appearances = union_all(
        [
            lines.select("player_id", "line_id", "recorded_at", *_SUMMED_MEASURES),
            appearances,
        ]
    )
    running_totals = (
        deduplicate_stream(lines_and_appearances, ["player_id", "line_id", "game_id"])
        .groupBy("player_id")
        .agg(
            *alias_expressions(
                line_count="count(line_id)",
                games_played="count(game_id)",
                last_recorded_at="max(recorded_at)",
            ),
            *totals(*_SUMMED_MEASURES),
        )
    )
    return build_upsert_job(warehouse, PLAYER_TOTALS, running_totals, ["player_id"])


def _batch_by_key(rows: DataFrame, keys: Sequence[str], bundle_size: int) -> DataFrame:
    """Pack rows with the same `keys` into `bundle` arrays of up to `bundle_size`. Keys must be non-null integers."""
    value_columns = [column for column in rows.columns if column not in keys]

    def bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by([(key, "ascending") for key in keys])
            key_changed = np.any(
                [np.diff(sorted_batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            positions = np.arange(len(sorted_batch))
            positions_in_group = positions - np.maximum.accumulate(
                positions * np.append(True, key_changed)
            )
            offsets = np.flatnonzero(positions_in_group % bundle_size == 0)
            bundles = pa.ListArray.from_arrays(
                [*offsets, len(sorted_batch)],
                sorted_batch.select(value_columns).to_struct_array(),
            )
            yield sorted_batch.select(keys).take(offsets).append_column(
                "bundle", bundles
            )

    column_types = dict(rows.dtypes)
    key_ddl, value_ddl = (
        ", ".join(f"{name} {column_types[name]}" for name in names)
        for names in (keys, value_columns)
    )
    return rows.mapInArrow(bundle_rows, f"{key_ddl}, bundle array<struct<{value_ddl}>>")


def match_goals(
    warehouse: Warehouse,
    lines: DataFrame,
    updates: DataFrame,
    within_seconds: int = 3600,
    bundle_size: int = 32,
) -> StreamJob:
    """Record each goal line, and each earlier update of its game that shows its team with at least that many goals.

    The streams are joined on game and time slot. Each line is replicated to its own slot and the previous one, so it
    is compared only with updates close in time, however many its game has, and the join state holds each update once.
    Spark can't split a skewed stateful join at runtime, so lines are joined in bundles of up to `bundle_size`. The
    (bundle, update) pairs are then repartitioned across all tasks and exploded to compare individual lines.
    """

    def get_time_slot(timestamp_column: str) -> Column:
        return floor(
            seconds_between("TIMESTAMP_NTZ '1970-01-01'", timestamp_column)
            / within_seconds
        ).cast("bigint")

    goal_lines = lines.filter("goals > 0").select(
        "line_id", "recorded_at", "game_id", "team_id", "goals"
    )
    goal_lines = deduplicate_stream(goal_lines, ["line_id"])
    candidate_slots = explode(
        array(get_time_slot("recorded_at"), get_time_slot("recorded_at") - 1)
    )
    goals_by_slot = filter_not_null(
        goal_lines, "recorded_at", "game_id", "team_id"
    ).withColumn("slot", candidate_slots)
    score_updates = updates.filter("home_score > 0 OR away_score > 0").select(
        "update_id",
        "updated_at",
        "game_id",
        "home_team_id",
        "home_score",
        "away_team_id",
        "away_score",
    )
    score_updates = deduplicate_stream(score_updates, ["update_id"]).withColumn(
        "slot", get_time_slot("updated_at")
    )
    matches = (
        _batch_by_key(goals_by_slot, ["game_id", "slot"], bundle_size)
        .join(score_updates, ["game_id", "slot"])
        .repartition("update_id", expr("bundle[0].line_id"))
        .selectExpr("*", "inline(bundle)")
        .filter(
            "team_id = home_team_id AND home_score >= goals OR team_id = away_team_id AND away_score >= goals"
        )
        .withColumn("lag_seconds", seconds_between("updated_at", "recorded_at"))
        .filter(f"lag_seconds BETWEEN 0 AND {within_seconds}")
    )
    table = warehouse.table(GOAL_EVIDENCE)
    evidence = union_all([goal_lines, matches]).select(*table.spec.columns)
    return StreamJob(
        warehouse, table.spec.name, evidence, table.write, appends_to=[table]
    )


def get_goal_confirmations(warehouse: Warehouse) -> DataFrame:
    """Return one row per goal line and confirming update. Lines not yet confirmed appear once, with a null update."""
    evidence = warehouse.read(GOAL_EVIDENCE)
    confirmed = filter_not_null(evidence, "update_id")
    return union_all(
        [
            confirmed,
            evidence.join(confirmed.select("line_id").distinct(), "line_id", "anti"),
        ]
    )


def stream_live_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running player totals from a box-score feed with late and duplicate lines.

    Returns one row per player in the feed, with distinct line and game counts. The name is null for players missing
    from the players table.
    """
    warehouse = Warehouse.empty(spark)
    replay_feeds(
        warehouse, track_player_totals, read_table(spark, data_dir, "boxscore_lines")
    )
    totals_with_names = warehouse.read(PLAYER_TOTALS).join(
        read_table(spark, data_dir, "players"), "player_id", "left"
    )
    return totals_with_names.select(
        "player_id", "full_name", *PLAYER_TOTALS.columns[1:]
    )


def stream_goal_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match goal lines to preceding score updates to identify unconfirmed goals.

    An update confirms a line if it falls within the preceding hour and shows the line's team with at least the line's
    goals. Returns one row per line and confirming update, or one row with a null update for an unconfirmed line.
    """
    warehouse = Warehouse.empty(spark)
    replay_feeds(
        warehouse,
        match_goals,
        *read_tables(spark, data_dir, "boxscore_lines", "game_updates"),
    )
    return get_goal_confirmations(warehouse)
