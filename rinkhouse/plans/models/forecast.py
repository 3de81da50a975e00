"""Forecast players' points per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rinkhouse.operators.joins import join_aggregate
from rinkhouse.plans.definitions import (
    IS_FINAL,
    POINTS,
    alias_expressions,
    totals,
    filter_not_null,
)
from rinkhouse.plans.models.training import fit_regression, with_prediction
from rinkhouse.sources.scratch import materialize, new_scratch_location
from rinkhouse.sources.tables import read_tables

# Shrinkage prior: a player's history is blended with this many games at their position's average rate.
_PRIOR_GAMES = 8
_PEAK_AGE = 27
_FEATURES = [
    "baseline",
    "baseline - position_rate",
    "extra_shots",
    "baseline * past_peak",
    "baseline * past_peak * past_peak",
]


def forecast_points(
    facts: DataFrame,
    games: DataFrame,
    players: DataFrame,
    model_location: str,
    min_games: int = 10,
) -> DataFrame:
    """Forecast points per game in the latest season for players with at least `min_games` in earlier seasons.

    The baseline is the player's historical rate, shrunk towards their position's average. A regression adjusts it
    for shot volume and age, and is trained to predict the second-latest season from the seasons before it.
    """
    player_seasons = materialize(
        filter_not_null(facts, "player_id")
        .join(filter_not_null(games.filter(IS_FINAL), "season"), "game_id")
        .groupBy("player_id", "season")
        .agg(
            *alias_expressions(
                games="count(*)", points=f"sum({POINTS})", last_game="max(game_date)"
            ),
            *totals("shots"),
        )
        .join(
            players.selectExpr("player_id", "position", "birth_date"),
            "player_id",
            "left",
        )
        .fillna("", "position")
    )
    latest_seasons = [
        season
        for (season,) in player_seasons.select("season")
        .distinct()
        .orderBy(desc("season"))
        .take(2)
    ]
    target_season, train_season = (*latest_seasons, *latest_seasons, 0, 0)[:2]
    train_df = _build_season_features(player_seasons, train_season).filter(
        "target_games > 0"
    )
    fit_regression(
        train_df,
        _FEATURES,
        "actual_points_per_game - baseline",
        model_location,
        prior=0,
        weight="target_games",
    )
    eligible_players = _build_season_features(player_seasons, target_season).filter(
        f"games >= {min_games}"
    )
    return with_prediction(
        eligible_players, _FEATURES, model_location, "correction"
    ).selectExpr(
        "player_id",
        "target_games",
        "actual_points_per_game",
        "greatest(baseline + correction, 0) AS forecast_points_per_game",
    )


def _build_season_features(player_seasons: DataFrame, season: int) -> DataFrame:
    """Build each player's features from the seasons before `season` and join their actual results in it."""
    history = player_seasons.filter(f"season < {season}")
    position_rates = history.groupBy("position").agg(
        *alias_expressions(
            position_rate="sum(points) / sum(games)",
            position_shots="sum(shots) / sum(games)",
        )
    )
    career_totals = history.groupBy("player_id", "position", "birth_date").agg(
        *totals("games", "points", "shots"),
        *alias_expressions(last_game="max(last_game)"),
    )
    actuals = player_seasons.filter(f"season = {season}").selectExpr(
        "player_id", "games AS target_games", "points / games AS actual_points_per_game"
    )
    years_past_peak = (
        f"coalesce(datediff(last_game, birth_date) / 365.25D - {_PEAK_AGE}, 0)"
    )
    return (
        join_aggregate(career_totals, position_rates, ["position"])
        .join(actuals, "player_id", "left")
        .fillna(0, "target_games")
        .selectExpr(
            "*",
            f"(points + {_PRIOR_GAMES} * position_rate) / (games + {_PRIOR_GAMES}) AS baseline",
            f"(shots - games * position_shots) / (games + {_PRIOR_GAMES}) AS extra_shots",
            f"greatest(least({years_past_peak}, 15), -15) AS past_peak",
        )
    )


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual points per game in the latest season for each player with enough history.

    The actual value is null for players with no games in that season. No data from it leaks into the forecast.
    """
    tables = read_tables(spark, data_dir, "player_game_stats", "games", "players")
    return forecast_points(*tables, new_scratch_location(spark, "model"))
