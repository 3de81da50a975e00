"""Denormalised player-game table for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.sources.tables import read_tables
from rinkhouse.warehouse import save_dataset


def denormalize_facts(
    facts: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Enrich each fact row with game, player, team and opponent attributes. Unmatched lookups yield nulls."""
    return (
        facts.join(games.withColumnRenamed("status", "game_status"), "game_id", "left")
        .join(players.select("player_id", "full_name", "position"), "player_id", "left")
        .join(teams.selectExpr("team_id", "name AS team_name"), "team_id", "left")
        .selectExpr(
            "*",
            "CASE team_id WHEN home_team_id THEN true WHEN away_team_id THEN false END AS is_home",
            "CASE team_id WHEN home_team_id THEN away_team_id WHEN away_team_id THEN home_team_id END AS opponent_id",
        )
        .join(
            teams.selectExpr("team_id AS opponent_id", "name AS opponent_name"),
            "opponent_id",
            "left",
        )
        .select(
            *facts.columns,
            *("season", "game_date", "game_status", "full_name", "position"),
            *("team_name", "is_home", "opponent_id", "opponent_name"),
        )
    )


def player_game_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide player table and return it.

    One row per fact, regardless of game status. `is_home` and the opponent columns are null if the fact's team is
    neither the home nor the away team.
    """
    tables = read_tables(
        spark, data_dir, "player_game_stats", "games", "players", "teams"
    )
    return save_dataset("player_game_wide", denormalize_facts(*tables))
