"""Validate box scores against point-in-time player registrations."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import union_all
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import filter_not_null
from rinkhouse.sources.tables import read_tables


def join_roster_as_of(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each box-score line to its player's latest update at or before the line's timestamp.

    This as-of join avoids a range join by unioning both inputs into one timeline per player and forward-filling
    the latest update. Updates sort before lines with the same timestamp.
    """
    timeline = union_all(
        [
            filter_not_null(updates, "player_id").selectExpr(
                "player_id",
                "updated_at AS moment",
                "false AS is_line",
                "update_id AS id",
                "team_id",
            ),
            lines.selectExpr(
                "player_id",
                "recorded_at AS moment",
                "true AS is_line",
                "line_id AS id",
                "team_id",
            ),
        ]
    )
    return (
        order_within_keys(
            timeline.distinct(),
            ["player_id"],
            ["moment", "is_line", "id"],
            sized_like=timeline,
        )
        .running_max(roster="IF(is_line, NULL, struct(moment, id, team_id))")
        .rows.filter("is_line")
        .selectExpr(
            "id AS line_id",
            "player_id",
            "team_id",
            "roster.id AS update_id",
            "roster.team_id AS roster_team_id",
            "team_id = roster.team_id AS on_roster",
        )
    )


def line_roster_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each box-score line's team matches the player's registered team when the line was recorded.

    Returns one row per line, with the effective update and its team. `on_roster` is null if either team is unknown.
    Updates are included even if they would fail load validation.
    """
    return join_roster_as_of(
        *read_tables(spark, data_dir, "boxscore_lines", "player_updates")
    )
