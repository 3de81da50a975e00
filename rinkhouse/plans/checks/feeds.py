"""Pre-load checks that report the constraint violations the feeds would cause if inserted unchanged."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.constraints import (
    find_missing_values,
    primary_key_violations,
    unique_key_violations,
    with_declared_types,
    with_foreign_key_violations,
)
from rinkhouse.operators.joins import filter_by_batch_keys, union_all
from rinkhouse.plans.loads.facts import PLAYER_GRAIN, TEAM_GRAIN
from rinkhouse.schema import FEEDS, GAMES, PLAYER_GAME_STATS, PLAYERS, TEAM_GAME_STATS
from rinkhouse.sources.tables import read_table, table_reader

DIMENSION_FEEDS = {"player_updates": PLAYERS, "game_updates": GAMES}


def type_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string fields of player updates to their declared types and report cast failures.

    Returns one row per update. Leading and trailing spaces are ignored, and nulls are always valid. Invalid values
    are returned unchanged so they can be reported to the feed provider.
    """
    updates = (
        read_table(spark, data_dir, "player_updates")
        .select("update_id", "birth_date", "active")
        .distinct()
    )
    typed_df = with_declared_types(updates, PLAYERS)
    return typed_df.selectExpr(
        "*", "bad_birth_date IS NULL AND bad_active IS NULL AS conforms"
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns of the player and game feeds.

    Returns one row per update and column. Empty strings are not treated as missing.
    """
    return union_all(
        find_missing_values(
            read_table(spark, data_dir, feed), target.required
        ).selectExpr(f"'{feed}' AS feed", "update_id", "column_name")
        for feed, target in DIMENSION_FEEDS.items()
    ).distinct()


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary keys in the player and game feeds that are null, duplicated or already stored.

    Every feed row is counted, including duplicates, as in a plain insert. Returns one row per table and key, with
    null keys grouped together.
    """
    read = table_reader(spark, data_dir)
    return union_all(
        primary_key_violations(read(feed), read(target.name), target.key).selectExpr(
            f"'{target.name}' AS target_table",
            f"{target.key} AS key_value",
            "batch_rows",
            "stored_rows > 0 AS already_stored",
        )
        for feed, target in DIMENSION_FEEDS.items()
    )


def composite_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts in the box-score feed that would duplicate a (game, player) or (game, team) key.

    Returns one row per table, game and player or team, with its batch and stored row counts. A player listed
    for both teams counts as a duplicate within the batch.
    """
    read = table_reader(spark, data_dir)
    boxscore_lines = read("boxscore_lines")
    return union_all(
        unique_key_violations(
            boxscore_lines.select(*grain).distinct(),
            filter_by_batch_keys(read(target.name), boxscore_lines, "game_id"),
            target.unique,
        ).selectExpr(
            f"'{target.name}' AS target_table",
            "game_id",
            f"{target.unique[1]} AS member_id",
            "batch_rows",
            "stored_rows",
        )
        for target, grain in (
            (PLAYER_GAME_STATS, PLAYER_GRAIN),
            (TEAM_GAME_STATS, TEAM_GRAIN),
        )
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the feeds that reference a missing team, player or game.

    Returns one row per feed row and column. Null foreign keys and references to inactive parents are valid.
    """
    read = table_reader(spark, data_dir)
    return union_all(
        with_foreign_key_violations(read(name), feed, read).selectExpr(
            f"'{name}' AS feed", f"{feed.key} AS row_id", "inline(unknown)"
        )
        for name, feed in FEEDS.items()
        if feed.parents
    ).distinct()
