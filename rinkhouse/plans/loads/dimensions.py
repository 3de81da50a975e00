"""Upsert the teams, players and games dimensions, and derive the seasons dimension.

For each key, the highest-precedence row among the existing row and the valid updates is kept in full. Stored rows
record their source update, so loads are idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.constraints import check_rows, with_defaults
from rinkhouse.operators.joins import get_top_row_per_key, union_all
from rinkhouse.operators.records import extract_typed_records
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.schema import GAMES, PLAYERS, TEAMS, TableSpec
from rinkhouse.session import run_concurrently
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import repartition_small_scan, read_table
from rinkhouse.warehouse import PART, Warehouse

UPDATE_PRECEDENCE = ("updated_at", "update_id")
ENTRY_PRECEDENCE = ("payload_id", "entry_no")

# A game's status never regresses. On equal status, the live feed takes precedence over a schedule payload.
GAME_STATUS_RANK = "CASE status WHEN 'final' THEN 3 WHEN 'live' THEN 2 WHEN 'scheduled' THEN 1 ELSE 0 END"
GAME_PRECEDENCE = (GAME_STATUS_RANK, *UPDATE_PRECEDENCE, *ENTRY_PRECEDENCE)

TEAM_PATHS = {column: column for column in TEAMS.columns}
SCHEDULE_PATHS = {column: column for column in GAMES.columns} | {
    "home_team_id": "home.team_id",
    "home_score": "home.score",
    "away_team_id": "away.team_id",
    "away_score": "away.score",
}


def resolve_updates(
    existing: DataFrame, validated: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-precedence row per key among the existing rows and the valid updates."""
    columns = [column for column in existing.columns if column != PART]
    return get_top_row_per_key(
        union_all([existing, validated.filter("reason IS NULL")]).select(*columns),
        [key],
        precedence,
    )


def upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    updates: DataFrame,
    precedence: Sequence[str],
    batch: str,
) -> None:
    """Validate the updates, quarantine invalid rows and merge the rest, by key range if the table is range-partitioned."""
    table = warehouse.table(spec)
    # Materialize because updates may come from payloads, which are too expensive to reparse for each step below.
    validated = materialize(
        check_rows(with_defaults(updates, spec), spec, warehouse.read)
    )

    def merge_updates() -> None:
        if spec.range_key:
            changed_keys = (
                validated.filter("reason IS NULL").select(spec.range_key).distinct()
            )
            table.merge(
                changed_keys,
                lambda existing: resolve_updates(
                    existing, validated, spec.key, precedence
                ),
            )
        else:
            table.replace(
                resolve_updates(table.read(), validated, spec.key, precedence)
            )

    run_concurrently(
        warehouse.spark,
        merge_updates,
        lambda: warehouse.refuse(spec.name, validated, batch),
    )


def load_teams(
    warehouse: Warehouse, payloads: DataFrame, batch: str = "documents"
) -> None:
    """Upsert the `teams` arrays from raw payloads into the teams table."""
    upsert(
        warehouse,
        TEAMS,
        extract_typed_records(payloads, "teams", TEAMS, TEAM_PATHS),
        ENTRY_PRECEDENCE,
        batch,
    )


def load_players(warehouse: Warehouse, updates: DataFrame, batch: str = "feed") -> None:
    """Cast the player feed to the table schema and upsert it into the players table."""
    upsert(warehouse, PLAYERS, updates, UPDATE_PRECEDENCE, batch)


def load_games(warehouse: Warehouse, updates: DataFrame, batch: str = "feed") -> None:
    """Upsert rows from the game feed, `parse_scheduled_games`, or both into the games table."""
    upsert(warehouse, GAMES, updates, GAME_PRECEDENCE, batch)


def parse_scheduled_games(payloads: DataFrame) -> DataFrame:
    """Flatten the nested `games` arrays in raw payloads into game rows."""
    return extract_typed_records(payloads, "games", GAMES, SCHEDULE_PATHS)


def load_seasons(warehouse: Warehouse) -> None:
    """Overwrite the seasons table with the calendar years of each season's first and last game."""
    games = filter_not_null(warehouse.read("games"), "season")
    year_aggs = alias_expressions(
        start_year="year(min(game_date))", end_year="year(max(game_date))"
    )
    warehouse.table("seasons").replace(games.groupBy("season").agg(*year_aggs))


def teams_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert teams from the stored payloads and return each team with its source `payload_id`.

    An entry is valid if it has an id and a name and all its fields fit their column types. The last valid entry in
    the latest payload replaces the entire existing row. Teams that appear in no payload are unchanged.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams")
    load_teams(
        warehouse,
        repartition_small_scan(read_table(spark, data_dir, "raw_api_payloads")),
    )
    return warehouse.read("teams", "payload_id")


def players_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the player feed and return each player with its source `update_id`.

    An update is valid if its birth date and flag can be parsed, it has an id and a name, and its team, if any,
    exists. The latest valid update replaces the entire row, including with nulls.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams", "players")
    load_players(warehouse, read_table(spark, data_dir, "player_updates"))
    return warehouse.read("players", "update_id")


def games_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the game feed and return each game with its source `update_id`.

    An update is valid if it has a game id and references no unknown team. Precedence is by status (final, live,
    scheduled, any other) and then by latest update, so a late-arriving live score can't reopen a finished game.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams", "games")
    load_games(warehouse, read_table(spark, data_dir, "game_updates"))
    return warehouse.read("games", "update_id")


def schedule_payload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the games table from the stored schedule payloads only, and return each game with its `payload_id`.

    An entry is rejected if a field doesn't fit its column type, it has no game id, or it references an unknown team.
    Among a game's valid entries, precedence is by most advanced status and then by latest payload.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams")
    payloads = repartition_small_scan(read_table(spark, data_dir, "raw_api_payloads"))
    load_games(warehouse, parse_scheduled_games(payloads), "documents")
    return warehouse.read("games", "payload_id")


def seasons_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seasons dimension from the games table and return it.

    A season's years come from the dates of its games, regardless of status, because leagues number their seasons
    in different ways.
    """
    warehouse = Warehouse.branch(spark, data_dir, "games")
    load_seasons(warehouse)
    return warehouse.read("seasons")
