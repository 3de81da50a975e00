"""Player career datasets: rolling form, team stints, registration history and age curves."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import get_top_row_per_key
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import (
    POINTS,
    join_final_games,
    alias_expressions,
    totals,
    filter_not_null,
)
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table, read_tables
from rinkhouse.warehouse import save_dataset

_PLAYER_KEY = ["player_id"]
_GAME_ORDER = ["game_date", "game_id", "id"]


def compute_rolling_form(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's rolling ten-game stats, career points and point streak after every completed game."""
    facts = filter_not_null(facts, "player_id")
    appearances = join_final_games(facts, games, "game_date").selectExpr(
        "player_id", *_GAME_ORDER, f"{POINTS} AS points", "time_on_ice_seconds AS ice"
    )
    return (
        order_within_keys(appearances, _PLAYER_KEY, _GAME_ORDER, sized_like=facts)
        .running_sum(career_points="points", games_with_points="int(points > 0)")
        .running_max(before_streak="IF(points > 0, 0, games_with_points)")
        .trailing_sum(
            10,
            last10_points="points",
            last10_ice="ice",
            last10_timed="int(ice IS NOT NULL)",
        )
        .rows.selectExpr(
            "id",
            "player_id",
            "game_date",
            "points",
            "last10_points",
            "try_divide(last10_ice, last10_timed) AS last10_mean_ice",
            "career_points",
            "games_with_points - before_streak AS point_streak",
        )
    )


def compute_stints(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Group each player's consecutive games with the same team into stints, which can span seasons."""
    facts = filter_not_null(facts, "player_id", "team_id")
    appearances = facts.join(filter_not_null(games, "game_date"), "game_id")
    appearances = appearances.selectExpr(
        "player_id", *_GAME_ORDER, "team_id", f"{POINTS} AS points"
    )
    return (
        order_within_keys(appearances, _PLAYER_KEY, _GAME_ORDER, sized_like=facts)
        .previous(last_team_id="team_id")
        .running_sum(stint_no="int(NOT team_id <=> last_team_id)")
        .rows.groupBy(
            "player_id", *alias_expressions(stint_no="int(stint_no)"), "team_id"
        )
        .agg(
            *alias_expressions(
                previous_team_id="max(nullif(last_team_id, team_id))",
                first_date="min(game_date)",
                last_date="max(game_date)",
                appearances="count(*)",
                points="sum(points)",
            )
        )
    )


def build_registration_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team and position.

    Validity intervals are contiguous, even if updates arrive out of order.
    """
    updates = filter_not_null(updates, "player_id").select(
        "player_id", "updated_at", "update_id", "team_id", "position"
    )
    deduplicated = get_top_row_per_key(
        updates, ["player_id", "updated_at"], ["update_id"]
    )
    return (
        order_within_keys(deduplicated, _PLAYER_KEY, ["updated_at"], sized_like=updates)
        .following(next_at="updated_at")
        .runs("version_no", "team_id", "position")
        .rows.groupBy(
            "player_id",
            *alias_expressions(version_no="int(version_no)"),
            "team_id",
            "position",
        )
        .agg(
            *alias_expressions(
                valid_from="min(updated_at)", valid_to="max_by(next_at, updated_at)"
            )
        )
    )


def compute_age_curve(
    facts: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute scoring and median ice time by position and age in completed years.

    The median is exact. It is computed from a histogram of ice times to avoid shuffling all of an age group's facts
    to a single task.
    """
    is_before_birthday = "month(game_date) * 100 + day(game_date) < month(birth_date) * 100 + day(birth_date)"
    facts_with_age = (
        join_final_games(facts, games, "game_date")
        .join(players, "player_id")
        .filter("birth_date <= game_date")
        .selectExpr(
            "position",
            f"year(game_date) - year(birth_date) - int({is_before_birthday}) AS age",
            "player_id",
            "time_on_ice_seconds AS ice",
            f"{POINTS} AS points",
        )
    )
    group_cols = ("position", "age")
    aggregates = materialize(
        facts_with_age.groupingSets(
            [(*group_cols, "player_id"), (*group_cols, "ice")],
            *group_cols,
            "player_id",
            "ice",
        ).agg(*alias_expressions(appearances="count(*)", points="sum(points)"))
    )
    scoring = (
        filter_not_null(aggregates, "player_id")
        .groupBy(*alias_expressions(cohort="struct(position, age)"))
        .agg(
            *totals("appearances", "points"),
            *alias_expressions(distinct_players="count(*)"),
        )
        .selectExpr(
            "cohort",
            "appearances",
            "distinct_players",
            "points / appearances AS points_per_game",
        )
    )
    histogram = filter_not_null(aggregates, "ice").selectExpr(
        "struct(position, age) AS cohort", "ice", "appearances"
    )
    medians = (
        order_within_keys(histogram, ["cohort"], ["ice"])
        .running_sum(up_to="appearances")
        .total(timed="appearances")
        .rows.filter("timed / 2 BETWEEN up_to - appearances AND up_to")
        .groupBy("cohort")
        .agg(*alias_expressions(median_ice_seconds="avg(ice)"))
    )
    return scoring.join(medians, "cohort", "left").select(
        "cohort.*", *scoring.columns[1:], "median_ice_seconds"
    )


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rolling ten-game stats, point streak and cumulative career points after every game.

    One row per fact of a completed game with a known date. Windows span seasons and teams, and the mean ice time
    ignores nulls.
    """
    return compute_rolling_form(
        *read_tables(spark, data_dir, "player_game_stats", "games")
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints, from which trades can be inferred.

    One row per stint, with the previous team, date range, appearances and points. Returning to a team starts a new
    stint.
    """
    return compute_stints(*read_tables(spark, data_dir, "player_game_stats", "games"))


def player_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's team and position history (SCD Type 2) from the player feed, and return it.

    One row per version, valid from its first update until the next version begins; `valid_to` is null for the
    current version. Updates with the same timestamp are deduplicated, keeping the highest `update_id`.
    """
    return save_dataset(
        "player_history",
        build_registration_history(read_table(spark, data_dir, "player_updates")),
    )


def player_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring and ice time by age and position.

    Age is calculated as of each completed game's date. In non-leap years, a 29 February birthday falls on 1 March.
    """
    return compute_age_curve(
        *read_tables(spark, data_dir, "player_game_stats", "games", "players")
    )
