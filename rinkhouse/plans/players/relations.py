"""Player relationships: duplicate records, frequent teammates and movement between teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rinkhouse.functions.names import normalize_name
from rinkhouse.operators.components import connected_components
from rinkhouse.operators.joins import join_aggregate
from rinkhouse.operators.pairs import find_frequent_pairs, find_pairs_within_one_edit
from rinkhouse.plans.definitions import (
    join_final_games,
    alias_expressions,
    filter_not_null,
)
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table, read_tables


def find_duplicate_candidates(players: DataFrame) -> DataFrame:
    """Find player pairs with the same birth date and normalised names within an edit distance of one."""
    valid_players = players.filter("birth_date IS NOT NULL AND trim(full_name) <> ''")
    names = valid_players.select(
        *alias_expressions(id="player_id", block="birth_date"),
        normalize_name("full_name").alias("text"),
    )
    pairs = find_pairs_within_one_edit(names)
    return pairs.toDF("player_id", "other_player_id", "birth_date", "name_distance")


def find_frequent_teammates(
    facts: DataFrame, games: DataFrame, min_games: int = 10
) -> DataFrame:
    """Find pairs who were teammates in at least `min_games` final games, and count games where both had a point."""
    appearances = join_final_games(
        filter_not_null(facts, "player_id", "team_id"), games
    ).selectExpr(
        "team_id",
        "game_id",
        "player_id AS member",
        "(goals > 0 OR assists > 0) IS TRUE AS marked",
    )
    pairs = find_frequent_pairs(appearances, ["team_id", "game_id"], min_games)
    return pairs.toDF("player_a", "player_b", "games_together", "both_scored")


def find_connected_teams(facts: DataFrame, min_games: int = 3) -> DataFrame:
    """Group teams into connected components, linking two teams if a player has at least `min_games` games for each."""
    game_counts = materialize(
        filter_not_null(facts, "team_id")
        .groupBy("team_id", "player_id")
        .agg(*alias_expressions(games="count(DISTINCT game_id)"))
    )
    memberships = game_counts.filter(f"games >= {min_games}")
    # Linking each of a player's teams to one hub team gives the same components as linking every pair.
    hubs = memberships.groupBy("player_id").agg(*alias_expressions(b="min(team_id)"))
    edges = join_aggregate(memberships, hubs, ["player_id"], "inner").selectExpr(
        "team_id AS a", "b"
    )
    teams = materialize(
        game_counts.select("team_id")
        .distinct()
        .join(connected_components(edges), expr("team_id = node"), "left")
        .selectExpr("team_id", "coalesce(component, team_id) AS component")
    )
    pools = teams.groupBy("component").agg(
        *alias_expressions(pool_id="min(team_id)", pool_teams="count(*)")
    )
    return join_aggregate(teams, pools, ["component"]).drop("component")


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of player ids that likely refer to the same person.

    One row per pair, with the lower id first. Names are normalised for case, whitespace and Unicode form, and may
    differ by one insertion, deletion or substitution. Every such pair is returned.
    """
    return find_duplicate_candidates(read_table(spark, data_dir, "players"))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent teammate pairs and the number of games in which both recorded a point.

    One row per pair with at least ten final games as teammates, across all seasons and teams. A point is a goal or
    an assist.
    """
    return find_frequent_teammates(
        *read_tables(spark, data_dir, "player_game_stats", "games")
    )


def player_movement_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to a pool of teams connected by shared players, within which statistics are comparable.

    A pool is identified by its lowest team id. A player links teams only after three games for each, so a single
    bad record cannot merge pools.
    """
    return find_connected_teams(read_table(spark, data_dir, "player_game_stats"))
