"""Elo ratings with monthly rating periods."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import join_edges, checkpoint_iterations, union_all
from rinkhouse.plans.definitions import OUTCOME, alias_expressions, explode_result_sides
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table

INITIAL_RATING = 1500
RATING_SCALE = 400
K_FACTOR = 20
MAX_MONTHLY_K = 700

_MONTHS_PER_QUERY = 6
_EMPTY_HISTORY = "CAST(array() AS array<struct<month_start: date, games_played: bigint, rating: double>>) AS history"


def compute_elo_history(games: DataFrame) -> DataFrame:
    """Compute each team's rating after every month in which it has a result.

    Each month depends on the previous one, so months run sequentially; within a month, teams are rated in parallel.
    """
    matchups = materialize(
        explode_result_sides(games, "game_date")
        .groupBy(
            *alias_expressions(month_start="trunc(game_date, 'month')"),
            "team_id",
            "opponent_id",
        )
        .agg(*alias_expressions(games="count(*)", outcome=f"sum({OUTCOME})"))
        .sortWithinPartitions("month_start")
    )
    teams = materialize(matchups.select("team_id").distinct())
    team_count = teams.count()
    monthly_counts = sorted(matchups.groupBy("month_start").count().collect())
    checkpoints = [
        teams.selectExpr("team_id", f"{INITIAL_RATING}D AS rating", _EMPTY_HISTORY)
    ]
    for batch in batched(monthly_counts, _MONTHS_PER_QUERY):
        ratings = checkpoints[-1].selectExpr("team_id", "rating", _EMPTY_HISTORY)
        for month, matchup_count in batch:
            # Add a null-opponent row per team so its rating carries forward through months with no games.
            edges = union_all([matchups.filter(f"month_start = DATE '{month}'"), teams])
            ratings = _update_monthly_ratings(
                join_edges(ratings, edges, "team_id", matchup_count + team_count), month
            )
        checkpoints.append(
            checkpoint_iterations(
                ratings, max(count for _, count in batch) + team_count
            )
        )
    return union_all(checkpoints).selectExpr("team_id", "inline(history)")


def _update_monthly_ratings(matchups: DataFrame, month: date) -> DataFrame:
    """Update each team's `rating` and append to its `history`, given a month's matchups joined to current ratings.

    A matchup has one row per team, holding that team's rating, so a window over both rows gives the rating
    difference. Joining the ratings a second time instead would double the query plan size every month.
    """
    pair_window = (
        "PARTITION BY least(team_id, opponent_id), greatest(team_id, opponent_id)"
    )
    sign = "IF(team_id < opponent_id, 1, -1)"
    rating_diff = f"{sign} * sum({sign} * rating) OVER ({pair_window})"
    effective_k = f"least({K_FACTOR}, {MAX_MONTHLY_K} / sum(games))"
    entry = f"struct(DATE '{month}' AS month_start, games_played, rating)"
    return (
        matchups.selectExpr(
            "*",
            f"outcome - games / (1 + pow(10, -{rating_diff} / {RATING_SCALE})) AS surprise",
        )
        .groupBy("team_id", "rating", "history")
        .agg(
            *alias_expressions(
                games_played="sum(games)", gain=f"{effective_k} * sum(surprise)"
            )
        )
        .selectExpr(
            "team_id", "rating + coalesce(gain, 0) AS rating", "history", "games_played"
        )
        .selectExpr(
            "team_id",
            "rating",
            f"IF(games_played IS NULL, history, history || array({entry})) AS history",
        )
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating history.

    Teams start at 1500. Expected scores use the ratings at the start of the month. Each game changes a rating by up
    to 20 points, or less for a team with more than 35 games in the month.
    """
    return compute_elo_history(read_table(spark, data_dir, "games"))
