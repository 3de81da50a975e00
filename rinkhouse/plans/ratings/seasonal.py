"""Per-season team ratings. All seasons are computed together from results aggregated by team and opponent."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import join_aggregate
from rinkhouse.operators.linear import solve_fixed_point
from rinkhouse.plans.definitions import (
    OUTCOME,
    alias_expressions,
    explode_result_sides,
    totals,
)
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table


def aggregate_season_matchups(games: DataFrame) -> DataFrame:
    """Aggregate results by `team` and `opponent`, both structs of `season` and `team_id`."""
    return (
        explode_result_sides(games, "season")
        .groupBy(
            *alias_expressions(
                team="struct(season, team_id)",
                opponent="struct(season, opponent_id AS team_id)",
            )
        )
        .agg(
            *alias_expressions(
                games="count(*)",
                wins="count_if(goals_for > goals_against)",
                losses="count_if(goals_for < goals_against)",
                outcome=f"sum({OUTCOME})",
                goal_margin="sum(goals_for) - sum(goals_against)",
            )
        )
    )


def compute_schedule_strength(games: DataFrame) -> DataFrame:
    """Compute the win share of each team, its opponents (excluding games against it) and its opponents' opponents."""

    def game_weighted_mean(expr: str) -> str:
        return f"sum(games * {expr}) / sum(IF({expr} IS NULL, NULL, games))"

    matchups = materialize(aggregate_season_matchups(games))
    team_totals = matchups.groupBy("team").agg(
        *alias_expressions(all_games="sum(games)", all_outcome="sum(outcome)")
    )
    # Matchups are symmetric, so grouping by `opponent` aggregates the statistics of each team's opponents.
    opponent_shares = (
        join_aggregate(matchups, team_totals, ["team"])
        .groupBy(*alias_expressions(team="opponent"))
        .agg(
            *alias_expressions(
                opponent_share=game_weighted_mean(
                    "try_divide(all_outcome - outcome, all_games - games)"
                )
            )
        )
    )
    return (
        join_aggregate(matchups, opponent_shares, ["team"])
        .groupBy(*alias_expressions(team="opponent"))
        .agg(
            *alias_expressions(
                games_played="sum(games)",
                win_share="sum(games - outcome) / sum(games)",
                second_order_share=game_weighted_mean("opponent_share"),
            )
        )
        .join(opponent_shares, "team")
        .select(
            "team.*",
            "games_played",
            "win_share",
            "opponent_share",
            "second_order_share",
        )
    )


def compute_margin_ratings(
    games: DataFrame, base_rating: float = 100.0, pseudo_games: int = 2
) -> DataFrame:
    """Compute each team's rating, in goals, as its mean goal margin plus the mean rating of its opponents.

    Ratings are regularised with `pseudo_games` ties against a team rated `base_rating`, so the solution is unique.
    """
    matchups = materialize(aggregate_season_matchups(games))
    teams = matchups.groupBy("team").agg(
        *alias_expressions(games_played="sum(games)"), *totals("goal_margin")
    )
    adjusted_games = f"(games_played + {pseudo_games})"
    rating_offsets = solve_fixed_point(
        teams.selectExpr("team AS node", f"goal_margin / {adjusted_games} AS constant"),
        join_aggregate(matchups, teams.drop("goal_margin"), ["team"]).selectExpr(
            "opponent AS source",
            "team AS target",
            f"games / {adjusted_games} AS weight",
        ),
    )
    return teams.join(rating_offsets.toDF("team", "value"), "team").selectExpr(
        "team.*", "games_played", "goal_margin", f"{base_rating} + value AS rating"
    )


def compute_win_pagerank(games: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the graph of loser-to-winner edges. Scores sum to 1 within each season.

    Unbeaten teams are dangling nodes whose rank is redistributed uniformly, like the random jump. This only scales
    the scores, so it is handled by normalising each season's scores at the end.
    """
    matchups = materialize(aggregate_season_matchups(games).filter("wins + losses > 0"))
    teams = matchups.groupBy("team").agg(*totals("wins", "losses"))
    loss_edges = matchups.filter("losses > 0").selectExpr(
        "team", "opponent", "losses AS defeats"
    )
    raw_scores = solve_fixed_point(
        teams.selectExpr("team AS node", "1 AS constant"),
        join_aggregate(loss_edges, teams, ["team"]).selectExpr(
            "team AS source",
            "opponent AS target",
            f"{damping}D * defeats / losses AS weight",
        ),
    ).select("node.*", "value")
    season_sums = raw_scores.groupBy("season").agg(
        *alias_expressions(season_sum="sum(value)")
    )
    return (
        join_aggregate(raw_scores, season_sums, ["season"])
        .join(teams.select("team.*", "wins", "losses"), ["season", "team_id"])
        .selectExpr(
            "season", "team_id", "wins", "losses", "value / season_sum AS network_score"
        )
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's strength of schedule, based on its opponents and its opponents' opponents.

    A tie counts as half a win, and opponents are weighted by games played against them. An opponent's games against
    the team itself are excluded, so beating an opponent doesn't lower that opponent's measured strength.
    """
    return compute_schedule_strength(read_table(spark, data_dir, "games"))


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by goal margin, adjusted for opponent strength.

    One row per season and team. An average team is rated 100, and the difference between two ratings is the expected
    goal margin between those teams.
    """
    return compute_margin_ratings(read_table(spark, data_dir, "games"))


def team_win_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams across leagues with PageRank, giving more weight to wins over strong teams.

    One row per season and team with at least one win or loss. Ties are ignored.
    """
    return compute_win_pagerank(read_table(spark, data_dir, "games"))
