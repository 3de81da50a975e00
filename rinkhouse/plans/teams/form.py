"""Point-in-time pregame features for each team."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.plans.definitions import (
    IS_RESULT,
    alias_expressions,
    explode_game_sides,
    filter_not_null,
)
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import save_dataset

_TEAM_DAY = ["team_id", "game_date"]


def lookback_window(days: int | None = None) -> str:
    """Return a per-team OVER clause covering the `days` days before the game date, or all earlier days if None."""
    lower_bound = "UNBOUNDED" if days is None else days
    return f"OVER (PARTITION BY team_id ORDER BY unix_date(game_date) RANGE BETWEEN {lower_bound} PRECEDING AND 1 PRECEDING)"


def with_rolling_features(
    game_sides: DataFrame, daily_aggs: Mapping[str, str], features: Mapping[str, str]
) -> DataFrame:
    """Add `features` to `game_sides`, defined as window expressions (see `lookback_window`) over `daily_aggs`.

    Games are pre-aggregated by team and day, so window size stays bounded even for teams with very many games.
    """
    daily_stats = game_sides.groupBy(*_TEAM_DAY).agg(*alias_expressions(**daily_aggs))
    return game_sides.join(
        daily_stats.select(*_TEAM_DAY, *alias_expressions(**features)), _TEAM_DAY
    )


def compute_recent_form(games: DataFrame, days: int = 60) -> DataFrame:
    """Compute each side's rest days and form over the previous `days` days, using only data before the game date."""
    game_sides = filter_not_null(
        explode_game_sides(games.selectExpr("*", f"{IS_RESULT} AS is_result")),
        *_TEAM_DAY,
    )
    daily_aggs = {
        "results": "count_if(is_result)",
        "won": "count_if(is_result AND goals_for > goals_against)",
        "scored": "sum(IF(is_result, goals_for, 0))",
        "conceded": "sum(IF(is_result, goals_against, 0))",
    }
    recent_games = f"sum(results) {lookback_window(days)}"
    features = {
        "recent_games": f"coalesce({recent_games}, 0)",
        "win_rate": f"try_divide(sum(won) {lookback_window(days)}, {recent_games})",
        "mean_goals_for": f"try_divide(sum(scored) {lookback_window(days)}, {recent_games})",
        "mean_goals_against": f"try_divide(sum(conceded) {lookback_window(days)}, {recent_games})",
        "rest_days": f"datediff(game_date, max(IF(results > 0, game_date, NULL)) {lookback_window()})",
    }
    return with_rolling_features(game_sides, daily_aggs, features).select(
        "game_id", "side", *_TEAM_DAY, *features
    )


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time form features for every played or upcoming game.

    One row per game and side, with the result count, win rate and mean goals over the previous 60 days, and the days
    since the last result. The features can be used for training without target leakage.
    """
    return save_dataset(
        "pregame_features", compute_recent_form(read_table(spark, data_dir, "games"))
    )
