"""Comeback detection from the live score history."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import join_aggregate
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.sources.tables import read_table

_UPDATE_SORT_KEY = "struct(updated_at, update_id)"


def build_score_history(updates: DataFrame) -> DataFrame:
    """Return deduplicated live and final score updates for games whose latest final update has a winner.

    Each row includes the home team's `lead` and the game's `first_final` and `deciding` (latest final) updates.
    """
    scores = (
        filter_not_null(updates, "game_id", "home_score", "away_score")
        .filter("status IN ('live', 'final')")
        .selectExpr(
            "game_id", "updated_at", "update_id", "status", "home_score", "away_score"
        )
    )
    final_updates = scores.groupBy("game_id").agg(
        *alias_expressions(
            first_final=f"min(IF(status = 'final', {_UPDATE_SORT_KEY}, NULL))",
            deciding="max(IF(status = 'final', struct(updated_at, update_id, home_score, away_score), NULL))",
        )
    )
    decided_games = final_updates.filter("deciding.home_score <> deciding.away_score")
    history = join_aggregate(scores.distinct(), decided_games, ["game_id"], "inner")
    return history.selectExpr("*", "bigint(home_score) - away_score AS lead")


def find_comebacks(updates: DataFrame) -> DataFrame:
    """Find games where the winner trailed in a live update before the first final update."""
    timeline = (
        build_score_history(updates)
        .filter(
            f"lead <> 0 AND ({_UPDATE_SORT_KEY} < first_final OR update_id = deciding.update_id)"
        )
        .select(
            "game_id",
            "updated_at",
            "update_id",
            "lead",
            "deciding.home_score",
            "deciding.away_score",
        )
        .selectExpr("*", "IF(home_score > away_score, 'home', 'away') AS winner")
    )
    agg_exprs = alias_expressions(
        max_deficit="max(IF(winner = 'home', -lead, lead))",
        lead_changes="count_if(led <> sign(lead))",
    )
    return (
        order_within_keys(
            timeline, ["game_id"], ["updated_at", "update_id"], sized_like=updates
        )
        .previous(led="sign(lead)")
        .rows.groupBy("game_id", "winner", "home_score", "away_score")
        .agg(*agg_exprs)
        .filter("max_deficit >= 1")
    )


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comeback wins with the largest deficit overcome and the number of lead changes.

    A game's timeline is its live scores before the first final update, followed by its latest final update, which
    determines the winner. Tied scores don't count as lead changes, and games that end in a tie are excluded.
    """
    return find_comebacks(read_table(spark, data_dir, "game_updates"))
