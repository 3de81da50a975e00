"""Pre-game models that predict the winner and each side's goals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkhouse.plans.definitions import (
    IS_RESULT,
    alias_expressions,
    explode_game_sides,
    filter_not_null,
)
from rinkhouse.plans.models.training import (
    fit_classifier,
    fit_regression,
    with_prediction,
    with_probability,
)
from rinkhouse.plans.teams.form import lookback_window, with_rolling_features
from rinkhouse.plans.teams.records import with_shots
from rinkhouse.sources.scratch import materialize, new_scratch_location
from rinkhouse.sources.tables import read_table, read_tables

# Typical per-game values for one team. Inputs are clipped at four times these, so data entry errors can't skew a model.
BASELINE_AVERAGES = {
    "goals_for": 3,
    "goals_against": 3,
    "shots_for": 30,
    "shots_against": 30,
}

# A team's rolling averages are smoothed with a prior of this many baseline games, and look back this many days.
_PRIOR_GAMES = 10
_LOOKBACK_DAYS = 730

_MIN_EXPECTED_GOALS = 0.1
_WINNER_FEATURES = [
    f"own.{measure}_for - own.{measure}_against - other.{measure}_for + other.{measure}_against"
    for measure in ("goals", "shots")
]
_GOAL_FEATURES = [
    "IF(side = 'home', 1, -1)",
    *(
        f"{team}.{measure}"
        for team in ("own", "other")
        for measure in BASELINE_AVERAGES
    ),
]


def build_matchup_features(
    games: DataFrame, team_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return features for earlier seasons' completed games, and for the latest season's completed and scheduled games.

    The `home` and `away` structs hold each side's rolling deviation from the baseline in goals and shots, for and
    against, using only games before the game date.
    """
    valid_games = filter_not_null(games, "season", "game_date").filter(
        "home_team_id <> away_team_id"
    )
    latest_season = valid_games.agg(F.max("season")).first()[0]
    game_sides = explode_game_sides(
        with_shots(
            valid_games.filter(f"({IS_RESULT}) OR status = 'scheduled'"), team_facts
        )
    ).selectExpr(
        "*",
        "IF(side = 'home', home_shots, away_shots) AS shots_for",
        "IF(side = 'home', away_shots, home_shots) AS shots_against",
    )
    daily_aggs = {}
    window = lookback_window(_LOOKBACK_DAYS)
    for measure, baseline in BASELINE_AVERAGES.items():
        is_observed = f"status = 'final' AND {measure} IS NOT NULL"
        daily_aggs[f"{measure}_games"] = f"count_if({is_observed})"
        daily_aggs[f"{measure}_excess"] = (
            f"sum(IF({is_observed}, least(greatest({measure}, 0), {4 * baseline}) - {baseline}, 0))"
        )
    average_exprs = (
        f"sum({name}_excess) {window} / ({_PRIOR_GAMES} + sum({name}_games) {window}) AS {name}"
        for name in BASELINE_AVERAGES
    )
    matchups = materialize(
        with_rolling_features(
            game_sides, daily_aggs, {"form": f"struct({', '.join(average_exprs)})"}
        )
        .groupBy("game_id", "season", "status", "home_score", "away_score")
        .agg(
            *alias_expressions(
                home="max(IF(side = 'home', form, NULL))",
                away="max(IF(side = 'away', form, NULL))",
            )
        )
    )
    season = col("season")
    return matchups.filter(season < latest_season).filter(
        "status = 'final'"
    ), matchups.filter(season == latest_season)


def predict_winners(
    games: DataFrame, team_facts: DataFrame, model_location: str
) -> DataFrame:
    """Train the winner classifier on earlier seasons, save it, and score the latest season. Ties are excluded."""
    train_df, scoring_df = (
        df.filter("status = 'scheduled' OR home_score <> away_score").selectExpr(
            "game_id",
            "home AS own",
            "away AS other",
            "IF(status = 'final', home_score > away_score, NULL) AS home_won",
        )
        for df in build_matchup_features(games, team_facts)
    )
    fit_classifier(train_df, _WINNER_FEATURES, "home_won", model_location)
    return with_probability(
        scoring_df, _WINNER_FEATURES, model_location, "home_win_probability"
    ).drop("own", "other")


def predict_goals(
    games: DataFrame, team_facts: DataFrame, model_location: str
) -> DataFrame:
    """Train a regression for each side's goals on earlier seasons, save it, and score the latest season."""
    unpivot_expr = "stack(2, 'home', home, away, home_score, 'away', away, home, away_score) AS (side, own, other, goals)"
    train_df, scoring_df = (
        df.selectExpr("*", unpivot_expr)
        for df in build_matchup_features(games, team_facts)
    )
    baseline = BASELINE_AVERAGES["goals_for"]
    fit_regression(
        train_df,
        _GOAL_FEATURES,
        f"least(greatest(goals, 0), {4 * baseline})",
        model_location,
        prior=baseline,
    )
    expected_goals_aggs = {
        f"expected_{side}_goals": f"greatest(max(IF(side = '{side}', estimate, NULL)), {_MIN_EXPECTED_GOALS}D)"
        for side in ("home", "away")
    }
    predictions = with_prediction(
        scoring_df, _GOAL_FEATURES, model_location, "estimate"
    )
    return predictions.groupBy("game_id", "home_score", "away_score").agg(
        *alias_expressions(**expected_goals_aggs)
    )


def project_wins(games: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each team's wins to date and the mean and standard deviation of its final win total.

    Scheduled games are assumed to be independent.
    """
    return (
        explode_game_sides(games.join(predictions, "game_id"))
        .selectExpr(
            "season",
            "team_id",
            "home_won = (side = 'home') AS won",
            "IF(side = 'home', home_win_probability, 1 - home_win_probability) AS chance",
        )
        .groupBy("season", "team_id")
        .agg(
            *alias_expressions(
                wins="count_if(won)",
                games_left="count_if(won IS NULL)",
                projected_wins="sum(coalesce(double(won), chance))",
                deviation="sqrt(sum(IF(won IS NULL, chance * (1 - chance), 0)))",
            )
        )
    )


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Bin decided games by predicted probability and compare predicted and observed home win rates per `band`."""
    return (
        filter_not_null(predictions, "home_won")
        .groupBy(
            *alias_expressions(band=f"int(floor({num_bins} * home_win_probability))")
        )
        .agg(
            *alias_expressions(
                games_played="count(*)",
                home_wins="count_if(home_won)",
                predicted_share="avg(home_win_probability)",
                observed_share="count_if(home_won) / count(*)",
                gap="count_if(home_won) / count(*) - avg(home_win_probability)",
                log_loss="-avg(ln(IF(home_won, home_win_probability, 1 - home_win_probability)))",
            )
        )
    )


def game_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each decided or scheduled game of the latest season.

    Uses a logistic regression on both teams' goal and shot differentials before the game date. `home_won` is the
    actual outcome, null for a scheduled game.
    """
    return predict_winners(
        *read_tables(spark, data_dir, "games", "team_game_stats"),
        new_scratch_location(spark, "model"),
    )


def game_winner_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the winner model's calibration: predicted versus observed home win rates in ten equal-width bins.

    One row per bin that contains a decided game of the latest season. A positive `gap` means that the home side won
    more often than predicted.
    """
    return compute_calibration(game_winner_model(spark, data_dir))


def game_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's expected goals for each completed or scheduled game of the latest season.

    Uses a ridge regression on a home/away indicator and both teams' goals and shots, for and against, before the
    game date. Teams without history default to the baseline averages.
    """
    return predict_goals(
        *read_tables(spark, data_dir, "games", "team_game_stats"),
        new_scratch_location(spark, "model"),
    )


def season_win_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's final win total for the latest season, with its standard deviation.

    The projection is wins to date plus the winner model's win probabilities for the team's scheduled games.
    """
    return project_wins(
        read_table(spark, data_dir, "games"), game_winner_model(spark, data_dir)
    )
