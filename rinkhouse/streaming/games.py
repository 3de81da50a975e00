"""Streaming jobs for the live game feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from rinkhouse.operators.joins import union_all
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.plans.loads.dimensions import load_games
from rinkhouse.schema import GAMES, TableSpec
from rinkhouse.sources.tables import read_table
from rinkhouse.streaming.repeats import deduplicate_stream
from rinkhouse.streaming.runner import StreamJob, replay_feeds
from rinkhouse.warehouse import Warehouse

FEED_SESSIONS = TableSpec.derived(
    "game_feed_sessions",
    game_id="bigint",
    session_start="timestamp_ntz",
    session_end="timestamp_ntz",
    updates="bigint",
    saw_final="boolean",
).in_ranges_of("game_id")

_SESSION_MERGE_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "updates": "sum(updates)",
    "saw_final": "bool_or(saw_final)",
}


def apply_game_updates(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Upsert score updates into the games table. Stale and duplicate updates have no effect, so no state is needed."""
    quarantine = warehouse.quarantine(GAMES.name)
    return StreamJob(
        warehouse,
        "game_updates",
        updates,
        partial(load_games, warehouse),
        appends_to=[quarantine],
    )


def track_sessions(
    warehouse: Warehouse, updates: DataFrame, gap_minutes: int = 30
) -> StreamJob:
    """Sessionize each game's updates, starting a new session after a gap of more than `gap_minutes`.

    Spark's session windows emit a session only once a watermark closes it. This job also stores open sessions,
    and a late update can extend a session or merge two at any time.
    """
    table = warehouse.table(FEED_SESSIONS)

    def merge_batch(rows: DataFrame, batch_id: str) -> None:
        # Updates in the same gap-sized tumbling window share a session, so pre-aggregate by game and window.
        partial_sessions = (
            rows.selectExpr(
                "game_id",
                "updated_at AS session_start",
                "updated_at AS session_end",
                "1 AS updates",
                "status <=> 'final' AS saw_final",
            )
            .groupBy("game_id", window("session_start", f"{gap_minutes} minutes"))
            .agg(*alias_expressions(**_SESSION_MERGE_AGGREGATES))
        )
        table.merge(
            partial_sessions,
            lambda existing: _merge_adjacent_sessions(
                union_all([existing, partial_sessions]), gap_minutes
            ),
            change_id=batch_id,
        )

    game_updates = filter_not_null(updates, "game_id").select(
        "update_id", "updated_at", "game_id", "status"
    )
    return StreamJob(
        warehouse,
        FEED_SESSIONS.name,
        deduplicate_stream(game_updates, ["update_id"]),
        merge_batch,
    )


def _merge_adjacent_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = "PARTITION BY game_id ORDER BY session_start, session_end"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"session_start - {max_previous_end} > INTERVAL {gap_minutes} MINUTES AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS session_no")
        .groupBy("game_id", "session_no")
        .agg(*alias_expressions(**_SESSION_MERGE_AGGREGATES))
    )


def live_game_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the game feed into the games table and return each game with the timestamp of its applied update.

    The merge rules and the result match `games_upsert`, regardless of arrival order.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams", "games")
    replay_feeds(
        warehouse, apply_game_updates, read_table(spark, data_dir, "game_updates")
    )
    return warehouse.read(GAMES, "updated_at")


def stream_game_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's live feed to identify gaps in coverage.

    Returns one row per session, with its update count and whether any update was final. A gap of more than 30
    minutes starts a new session.
    """
    warehouse = Warehouse.empty(spark)
    replay_feeds(warehouse, track_sessions, read_table(spark, data_dir, "game_updates"))
    return warehouse.read(FEED_SESSIONS)
