"""Reconciliation checks between tables that should report the same values."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import union_all
from rinkhouse.plans.definitions import (
    IS_FINAL,
    alias_expressions,
    explode_result_sides,
    explode_game_sides,
    filter_not_null,
)
from rinkhouse.sources.tables import read_tables


def find_score_mismatches(
    games: DataFrame, team_facts: DataFrame, player_facts: DataFrame
) -> DataFrame:
    """Return the sides of final games whose goal totals differ between the score, team facts and player facts."""
    join_keys = ["game_id", "team_id"]
    facts = [
        team_facts.selectExpr(*join_keys, "goals AS by_team"),
        player_facts.selectExpr(*join_keys, "goals AS by_player"),
    ]
    goal_totals = (
        union_all(facts)
        .groupBy(*join_keys)
        .agg(
            *alias_expressions(team_goals="sum(by_team)", player_goals="sum(by_player)")
        )
    )
    return (
        explode_game_sides(games.filter(IS_FINAL))
        .join(goal_totals, join_keys, "left")
        .selectExpr(
            "game_id",
            "side",
            "team_id",
            "goals_for AS score",
            "team_goals",
            "player_goals",
        )
        .filter("(score = team_goals AND score = player_goals) IS NOT TRUE")
    )


def compare_standings_to_results(snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each snapshot with the cumulative wins and losses from the season's earlier results."""
    snapshot_keys = ["season", "team_id", "snapshot_date"]
    snapshots = filter_not_null(snapshots, *snapshot_keys)
    results = explode_result_sides(games, "season", "game_date").selectExpr(
        "season", "team_id", "game_date AS snapshot_date", "goals_for", "goals_against"
    )
    # Aggregating to one row per day bounds the window partition size, regardless of a team's game count.
    prior_days_window = """
        PARTITION BY season, team_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    cumulative_results = (
        union_all([results, snapshots.select(*snapshot_keys)])
        .groupBy(*snapshot_keys)
        .agg(
            *alias_expressions(
                won="count_if(goals_for > goals_against)",
                lost="count_if(goals_for < goals_against)",
            )
        )
        .selectExpr(
            *snapshot_keys,
            f"coalesce(sum(won) OVER ({prior_days_window}), 0) AS game_wins",
            f"coalesce(sum(lost) OVER ({prior_days_window}), 0) AS game_losses",
        )
    )
    return snapshots.join(cumulative_results, snapshot_keys).selectExpr(
        "id",
        *snapshot_keys,
        "game_wins",
        "game_losses",
        "wins - game_wins AS wins_gap",
        "bigint(losses) + ot_losses - game_losses AS losses_gap",
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile final scores against the team and player facts.

    Returns one row per mismatched game side, with all three goal totals. A null total counts as a mismatch.
    """
    return find_score_mismatches(
        *read_tables(spark, data_dir, "games", "team_game_stats", "player_game_stats")
    )


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each standings snapshot against the win-loss record derived from game results.

    Only results from the same season and before the snapshot date count. Games have no overtime indicator, so
    regulation and overtime losses are combined, and points are not compared.
    """
    return compare_standings_to_results(
        *read_tables(spark, data_dir, "standings_snapshot", "games")
    )
