"""Shared report definitions and helpers for game results, home and away sides, and points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

IS_FINAL = "status = 'final'"
IS_RESULT = f"{IS_FINAL} AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id"
POINTS = "coalesce(bigint(goals), 0) + coalesce(assists, 0)"
OUTCOME = "CASE WHEN goals_for > goals_against THEN 1D WHEN goals_for = goals_against THEN 0.5D ELSE 0D END"


def explode_game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per `side`, with `team_id`, `opponent_id`, `goals_for` and `goals_against`."""
    return games.selectExpr(
        "*",
        """stack(2,
            'home', home_team_id, away_team_id, home_score, away_score,
            'away', away_team_id, home_team_id, away_score, home_score
        ) AS (side, team_id, opponent_id, goals_for, goals_against)""",
    )


def explode_result_sides(games: DataFrame, *required_columns: str) -> DataFrame:
    """Return one row per side of each result (final, scored, distinct teams) with non-null `required_columns`."""
    return explode_game_sides(
        filter_not_null(games.filter(IS_RESULT), *required_columns)
    )


def join_final_games(
    facts: DataFrame, games: DataFrame, *required_columns: str
) -> DataFrame:
    """Inner join facts to final games with non-null `required_columns`, adding those columns."""
    return facts.join(
        filter_not_null(games.filter(IS_FINAL), *required_columns).select(
            "game_id", *required_columns
        ),
        "game_id",
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet reader."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


def totals(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name and defaulting to 0 if null."""
    return [expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures]


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `agg` and `select`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
