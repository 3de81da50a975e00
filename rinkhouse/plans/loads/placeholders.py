"""Placeholder rows for late-arriving players, who appear in a box score before their dimension record exists."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.constraints import with_defaults
from rinkhouse.operators.joins import get_top_row_per_key
from rinkhouse.plans.definitions import filter_not_null
from rinkhouse.schema import PLAYERS
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Warehouse


def add_placeholder_players(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert and return a placeholder for each unknown player with a line for an existing team, so their facts can load.

    A placeholder has an empty name, the team from the player's latest such line, and defaults for the other columns.
    The player's first valid update replaces it.
    """
    table = warehouse.table(PLAYERS)
    player_lines = filter_not_null(lines, "player_id").select(
        "player_id", "team_id", "recorded_at", "line_id"
    )
    player_lines = player_lines.join(warehouse.read("teams"), "team_id", "semi")
    unknown_players = get_top_row_per_key(
        player_lines, ["player_id"], ["recorded_at", "line_id"]
    ).join(table.read(), "player_id", "anti")
    placeholders = materialize(
        with_defaults(
            unknown_players.selectExpr("player_id", "'' AS full_name", "team_id"),
            PLAYERS,
        )
    )
    table.write(placeholders, f"placeholders-{table.version().number}")
    return placeholders.select(*PLAYERS.columns)


def placeholder_players_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a placeholder row with column defaults for each player who appears only in the box-score feed."""
    warehouse = Warehouse.branch(spark, data_dir, "teams", "players")
    return add_placeholder_players(
        warehouse, read_table(spark, data_dir, "boxscore_lines")
    )
