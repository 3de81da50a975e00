"""In-game win probability model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkhouse.functions.clock import seconds_between, timestamp
from rinkhouse.operators.joins import join_aggregate
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.plans.models.training import fit_classifier, with_probability
from rinkhouse.plans.teams.comebacks import build_score_history
from rinkhouse.sources.scratch import materialize, new_scratch_location
from rinkhouse.sources.tables import read_table

# The feed has no game clock, so progress is elapsed time as a fraction of this typical game duration.
_GAME_SECONDS = 9000

# A longer gap between updates starts a new session: either the game was resumed or the earlier rows were spurious.
_SESSION_GAP = "3 HOURS"

_FEATURES = ["margin", "margin * progress", "margin / sqrt(1.1 - progress)"]


def predict_live(
    updates: DataFrame, train_before: datetime, model_location: str
) -> DataFrame:
    """Train on games decided before `train_before`, save the model, and score the live updates of later games."""
    game_states = materialize(
        _with_session_start(build_score_history(updates).filter("status = 'live'"))
        .withColumn("elapsed", seconds_between("playing_since", "updated_at"))
        .selectExpr(
            "update_id",
            "game_id",
            "deciding.home_score > deciding.away_score AS home_won",
            "deciding.updated_at AS decided_at",
            "greatest(least(lead, 6), -6) AS margin",
            f"least(double(elapsed) / {_GAME_SECONDS}, 1) AS progress",
        )
    )
    is_training = col("decided_at") < timestamp(train_before)
    fit_classifier(
        game_states.filter(is_training), _FEATURES, "home_won", model_location
    )
    predictions = with_probability(
        game_states.filter(~is_training),
        _FEATURES,
        model_location,
        "home_win_probability",
    )
    return predictions.select(
        "update_id", "game_id", "home_won", "home_win_probability"
    )


def _with_session_start(live_updates: DataFrame) -> DataFrame:
    """Sessionize each game's updates and add `playing_since`, the timestamp of the session's first update.

    Updates are pre-aggregated, so each game's window partition has one row per time bucket.
    """
    live_updates = materialize(
        live_updates.withColumn("slot", F.window("updated_at", _SESSION_GAP).start)
    )
    window = "OVER (PARTITION BY game_id ORDER BY slot)"
    session_starts = (
        live_updates.groupBy("game_id", "slot")
        .agg(*alias_expressions(earliest="min(updated_at)", latest="max(updated_at)"))
        .selectExpr(
            "*",
            f"earliest - lag(latest) {window} <= INTERVAL {_SESSION_GAP} AS continues",
        )
        .selectExpr(
            "game_id",
            "slot",
            f"max(IF(continues, NULL, earliest)) {window} AS playing_since",
        )
    )
    return join_aggregate(live_updates, session_starts, ["game_id", "slot"], "inner")


def live_win_probability(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Predict the home win probability at each live score update of the held-out games.

    Uses a logistic regression on the score margin and game progress. `home_won` is the actual outcome; unfinished
    and tied games are excluded.
    """
    return predict_live(
        read_table(spark, data_dir, "game_updates"),
        train_before,
        new_scratch_location(spark, "model"),
    )
