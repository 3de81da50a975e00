"""Scoring totals, leaders and rates for final games."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import (
    IS_FINAL,
    POINTS,
    join_final_games,
    alias_expressions,
    totals,
    filter_not_null,
)
from rinkhouse.schema import PLAYER_MEASURES
from rinkhouse.session import estimate_num_partitions
from rinkhouse.sources.tables import read_tables


def compute_season_totals(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's totals and shooting rate per season, across all the teams they played for.

    The distinct game count keeps aggregation state for nearly every fact row. The facts therefore use a shuffle hash
    join to avoid a sort, and are then repartitioned by player and game, with a partition count scaled to their size.
    """
    return (
        join_final_games(
            filter_not_null(facts, "player_id"), games.hint("shuffle_hash"), "season"
        )
        .repartition(estimate_num_partitions(facts), "player_id", "game_id")
        .groupBy("season", "player_id")
        .agg(
            *alias_expressions(games_played="count(DISTINCT game_id)"),
            *totals(*PLAYER_MEASURES),
        )
        .selectExpr(
            "*",
            "goals + assists AS points",
            "try_divide(goals, shots) AS shooting_rate",
        )
    )


def rank_top_scorers(
    facts: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Rank the top scorers per conference and season by points, then goals. Ties share a rank and are all kept."""
    window_spec = "PARTITION BY season, conference ORDER BY points DESC, goals DESC"
    return (
        join_final_games(filter_not_null(facts, "player_id"), games, "season")
        .join(filter_not_null(teams, "conference"), "team_id")
        .groupBy("season", "conference", "player_id")
        .agg(*totals("goals", "assists"))
        .selectExpr("*", "goals + assists AS points")
        # Filter directly after ranking so each task shuffles only its local top N per conference.
        .selectExpr("*", f"rank() OVER ({window_spec}) AS leader_rank")
        .filter(f"leader_rank <= {top_n}")
        .join(players, "player_id", "left")
        .select(
            "season",
            "conference",
            "player_id",
            "full_name",
            "goals",
            "assists",
            "points",
            "leader_rank",
        )
    )


def roll_up_scoring(facts: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up scoring by team, division, conference, season and overall. `depth` is the number of grouping levels.

    A rollup replicates its input for every level and distinct count, so the facts are pre-aggregated to one row per
    team and game, which provides the sums, and one row per team and player.
    """
    levels = ("season", "conference", "division", "team_id")
    measures = ("goals", "assists", "shots")
    by_game = ("season", "team_id", "game_id")
    by_player = ("season", "team_id", "player_id")
    return (
        facts.join(games.filter(IS_FINAL), "game_id")
        .groupingSets([by_game, by_player], *by_game, "player_id")
        .agg(
            *alias_expressions(of_game="grouping(game_id) = 0", appearances="count(*)"),
            *totals(*measures),
        )
        .join(teams, "team_id", "left")
        .rollup(*levels)
        .agg(
            *alias_expressions(
                depth=f"{len(levels)} - bit_count(grouping_id())",
                appearances="sum(IF(of_game, appearances, 0))",
                distinct_games="count(DISTINCT game_id)",
                distinct_players="count(DISTINCT player_id)",
                **{measure: f"sum(IF(of_game, {measure}, 0))" for measure in measures},
            )
        )
        .select(
            "depth",
            *levels,
            "appearances",
            "distinct_games",
            "distinct_players",
            *measures,
        )
    )


def compute_rate_percentiles(
    facts: DataFrame, games: DataFrame, players: DataFrame, min_ice_seconds: int = 3600
) -> DataFrame:
    """Compute each player's points per 60 minutes and its percent rank within the season and position."""
    rates = (
        join_final_games(facts.filter("time_on_ice_seconds > 0"), games, "season")
        .groupBy("season", "player_id")
        .agg(
            *alias_expressions(
                ice_seconds="sum(time_on_ice_seconds)", points=f"sum({POINTS})"
            )
        )
        .filter(f"ice_seconds >= {min_ice_seconds}")
        .join(players, "player_id")
        .select("season", "player_id", "position", "ice_seconds", "points")
        .selectExpr("*", "3600D * points / ice_seconds AS points_per_60")
    )
    return (
        order_within_keys(
            rates,
            ["season", "position"],
            ["points_per_60", "player_id"],
            sized_like=players,
        )
        .rank("place")
        .total(peers="1")
        .rows.selectExpr(
            *rates.columns, "(place - 1) / greatest(peers - 1, 1) AS rate_percentile"
        )
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season totals and shooting rate.

    Only final games count. Points are goals plus assists, null measures count as 0, and the shooting rate is null
    for players with no shots.
    """
    return compute_season_totals(
        *read_tables(spark, data_dir, "player_game_stats", "games")
    )


def scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per conference and season.

    Each fact row is attributed to its team's conference, so a traded player can appear in several conferences. Ties
    can produce more than ten rows per group.
    """
    return rank_top_scorers(
        *read_tables(spark, data_dir, "player_game_stats", "games", "teams", "players")
    )


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring totals and player counts at every level from team to grand total.

    A null conference, division or team forms its own group; `depth` distinguishes it from a subtotal row.
    """
    return roll_up_scoring(
        *read_tables(spark, data_dir, "player_game_stats", "games", "teams")
    )


def player_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying player's scoring rate and its percentile within the position and season.

    Players qualify with at least an hour of ice time in the season's final games. The percentile ranges from 0 for
    the lowest rate to 1 for the highest, and ties share a percentile.
    """
    return compute_rate_percentiles(
        *read_tables(spark, data_dir, "player_game_stats", "games", "players")
    )
