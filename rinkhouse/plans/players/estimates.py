"""Approximate aggregates from mergeable sketches, computed in one pass with bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.plans.definitions import (
    join_final_games,
    alias_expressions,
    filter_not_null,
)
from rinkhouse.sources.tables import read_tables

ICE_TIME_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_players(
    facts: DataFrame, games: DataFrame, teams: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct players per conference and month; a null `month_start` marks the rollup over all months.

    The HyperLogLog sketches have 2 ** `precision` registers, which by default gives a standard error of 0.8%.
    """
    return (
        filter_not_null(facts, "player_id")
        .join(filter_not_null(games, "game_date"), "game_id")
        .join(teams, "team_id", "left")
        .groupBy("conference", *alias_expressions(month="trunc(game_date, 'month')"))
        .agg(
            *alias_expressions(
                appearances="count(*)", sketch=f"hll_sketch_agg(player_id, {precision})"
            )
        )
        .selectExpr("*", "explode(array(month, NULL)) AS month_start")
        .groupBy("conference", "month_start")
        .agg(
            *alias_expressions(
                appearances="sum(appearances)",
                distinct_players="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def estimate_ice_time_quantiles(
    facts: DataFrame, games: DataFrame, players: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate ice time quantiles per season and position, with a relative rank error of at most 1 / `accuracy`."""
    probabilities = ", ".join(map(str, ICE_TIME_QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(time_on_ice_seconds, array({probabilities}), {accuracy})"
    )
    return (
        join_final_games(filter_not_null(facts, "time_on_ice_seconds"), games, "season")
        .join(players, "player_id", "left")
        .groupBy("season", "position")
        .agg(*alias_expressions(appearances="count(*)", found=quantiles_expr))
        .selectExpr(
            "*",
            *(
                f"found[{index}] AS {name}"
                for index, name in enumerate(ICE_TIME_QUANTILES)
            ),
        )
        .drop("found")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct player counts per conference, by month and over all time."""
    return distinct_players(
        *read_tables(spark, data_dir, "player_game_stats", "games", "teams")
    )


def approx_ice_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of ice time per game for each season and position."""
    return estimate_ice_time_quantiles(
        *read_tables(spark, data_dir, "player_game_stats", "games", "players")
    )
