"""Standings history. Snapshots are deduplicated by team and date, keeping the most recently loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import get_top_row_per_key
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import filter_not_null
from rinkhouse.schema import RECORD_MEASURES
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table, read_tables

_TEAM_DAY = ["season", "team_id", "snapshot_date"]


def compute_monthly_standings(
    snapshots: DataFrame, teams: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Rank teams within their division by their latest snapshot as of the first day of each month in the range.

    Snapshots are bucketed by the first as-of date on or after their own date, and each bucket's latest snapshot is
    forward-filled until the next bucket. This avoids a range join and yields at most one row per season, team and month.
    """
    start_date, end_date = (
        f"DATE '{month.replace(day=1)}'" for month in (first_month, last_month)
    )
    bucketed = (
        filter_not_null(snapshots, *_TEAM_DAY)
        .filter(f"snapshot_date <= {end_date}")
        .selectExpr(
            "*", f"last_day(greatest(snapshot_date, {start_date}) - 1) + 1 AS seen_from"
        )
    )
    valid_to = f"coalesce(lead(seen_from) OVER (PARTITION BY season, team_id ORDER BY seen_from) - 1, {end_date})"
    columns = [
        "as_of_date",
        "season",
        "team_id",
        "division",
        "snapshot_date",
        *RECORD_MEASURES,
    ]
    standings = materialize(
        get_top_row_per_key(
            bucketed, ["season", "team_id", "seen_from"], ["snapshot_date", "id"]
        )
        .selectExpr("*", f"{valid_to} AS seen_until")
        .join(teams, "team_id", "left")
        .selectExpr(
            "*",
            "explode(sequence(seen_from, seen_until, INTERVAL 1 MONTH)) AS as_of_date",
        )
        .selectExpr(
            *columns,
            "struct(points IS NULL, -bigint(points), wins IS NULL, -bigint(wins)) AS best_first",
        )
    )
    ranked = order_within_keys(
        standings, ["as_of_date", "season", "division"], ["best_first", "team_id"]
    ).rank("place")
    return ranked.rows.selectExpr(*columns, "int(place) AS division_rank")


def compute_standings_changes(snapshots: DataFrame) -> DataFrame:
    """Compute deltas between each team's consecutive snapshots, after deduplicating to one row per day."""

    def delta(expr: str) -> str:
        return f"{expr} - lag({expr}) OVER (PARTITION BY season, team_id ORDER BY snapshot_date)"

    return (
        get_top_row_per_key(filter_not_null(snapshots, *_TEAM_DAY), _TEAM_DAY, ["id"])
        .selectExpr(
            *_TEAM_DAY,
            "points",
            f"{delta('unix_date(snapshot_date)')} AS days_since",
            f"{delta('bigint(points)')} AS points_change",
            f"{delta('bigint(wins) + losses + ot_losses')} AS games_change",
        )
        .selectExpr(
            "*", "(points_change < 0 OR games_change < 0) IS TRUE AS went_backwards"
        )
    )


def standings_as_of(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 11, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Return the division standings as of the first day of each month.

    One row per date, season and team with a snapshot on or before that date, including completed seasons. Teams are
    ranked by points, then wins, with nulls last. Ties share a rank.
    """
    return compute_monthly_standings(
        *read_tables(spark, data_dir, "standings_snapshot", "teams"),
        first_month,
        last_month,
    )


def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated time series of each team's standings changes, flagging negative deltas.

    One row per season, team and date, with the days, points and games since the previous snapshot. A decrease in
    points or games indicates a stale or corrected snapshot.
    """
    return compute_standings_changes(read_table(spark, data_dir, "standings_snapshot"))
