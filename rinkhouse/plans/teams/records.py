"""Team totals, records and streaks."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import (
    join_final_games,
    alias_expressions,
    explode_result_sides,
    totals,
    filter_not_null,
)
from rinkhouse.schema import TEAM_MEASURES
from rinkhouse.sources.tables import read_table, read_tables

_WON, _LOST, _TIED = (
    f"count_if(goals_for {comparison} goals_against)" for comparison in "><="
)


def compute_season_totals(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each team's season totals and the fraction of its games with penalties in which it killed them all."""
    return (
        join_final_games(filter_not_null(facts, "team_id"), games, "season")
        .groupBy("season", "team_id")
        .agg(
            *alias_expressions(games_played="count(DISTINCT game_id)"),
            *totals(*TEAM_MEASURES),
            *alias_expressions(penalty_kill_rate="avg(int(penalty_kill_success))"),
        )
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of opponents. `team_a` has the lower id."""
    return (
        explode_result_sides(games)
        .filter("team_id < opponent_id")
        .groupBy(*alias_expressions(team_a="team_id", team_b="opponent_id"))
        .agg(
            *alias_expressions(
                meetings="count(*)",
                a_wins=_WON,
                b_wins=_LOST,
                tied=_TIED,
                a_goals="sum(goals_for)",
                b_goals="sum(goals_against)",
                last_meeting="max(game_date)",
            )
        )
    )


def with_shots(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `home_shots` and `away_shots` from the team facts, or null where missing."""
    shots = facts.groupBy("game_id", "team_id").agg(
        *alias_expressions(shots="sum(shots)")
    )
    for side in ("home", "away"):
        join_keys = ["game_id", f"{side}_team_id"]
        games = games.join(shots.toDF(*join_keys, f"{side}_shots"), join_keys, "left")
    return games


def compute_home_away_splits(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each team's home and away season records. Shot share uses only games with shot counts for both teams."""
    return (
        explode_result_sides(with_shots(games, facts), "season")
        .selectExpr(
            "*",
            "home_shots + away_shots AS all_shots",
            "IF(side = 'home', home_shots, away_shots) AS own_shots",
        )
        .groupBy("season", "team_id", "side")
        .agg(
            *alias_expressions(
                games_played="count(*)", wins=_WON, losses=_LOST, tied=_TIED
            ),
            *totals("goals_for", "goals_against"),
            *alias_expressions(
                shot_share="try_divide(sum(IF(all_shots IS NULL, NULL, own_shots)), sum(all_shots))"
            ),
        )
    )


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest winning streak, longest losing streak and current streak per season."""
    partition_cols = ["season", "team_id"]
    order_cols = ["game_date", "game_id"]
    result_expr = "CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'T' END"
    results = explode_result_sides(games, "season", "game_date").selectExpr(
        *partition_cols, *order_cols, f"{result_expr} AS result"
    )
    return (
        order_within_keys(results, partition_cols, order_cols)
        .runs("streak_no", "result")
        .rows.groupBy(*partition_cols, "streak_no", "result")
        .count()
        .groupBy(*partition_cols)
        .agg(
            *alias_expressions(
                longest_win_streak="max(IF(result = 'W', count, 0))",
                longest_loss_streak="max(IF(result = 'L', count, 0))",
                current_result="max_by(result, streak_no)",
                current_length="max_by(count, streak_no)",
            )
        )
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals and penalty-kill rate.

    Only final games count, and null measures count as 0.
    """
    return compute_season_totals(
        *read_tables(spark, data_dir, "team_game_stats", "games")
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other.

    One row per pair, regardless of home team, with wins, ties, goals and the date of the last meeting.
    """
    return compute_head_to_head(read_table(spark, data_dir, "games"))


def team_home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record, goals and shot share, split by home and away.

    One row per season, team and side. Overtime data isn't available, so results are classified by score alone.
    """
    return compute_home_away_splits(
        *read_tables(spark, data_dir, "games", "team_game_stats")
    )


def team_result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current streaks per season.

    Results are `W`, `L` or `T`, ordered by date. A tie ends a winning or losing streak.
    """
    return compute_streaks(read_table(spark, data_dir, "games"))
