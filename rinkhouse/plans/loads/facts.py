"""Aggregate box-score lines into player and team facts and append them to the fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from rinkhouse.operators.constraints import check_rows, check_unique, reject_where
from rinkhouse.operators.joins import filter_by_batch_keys
from rinkhouse.operators.keys import get_max_key, with_row_numbers
from rinkhouse.plans.definitions import alias_expressions, filter_not_null
from rinkhouse.schema import (
    PLAYER_GAME_STATS,
    PLAYER_MEASURES,
    TEAM_GAME_STATS,
    TEAM_MEASURES,
    TableSpec,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.scratch import cached, materialize
from rinkhouse.sources.tables import read_table, read_tables
from rinkhouse.warehouse import Warehouse

PLAYER_GRAIN = ("game_id", "player_id", "team_id")
TEAM_GRAIN = ("game_id", "team_id")


def sum_measures(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression per measure, aliased to the measure name. A sum is null if all its inputs are null."""
    return alias_expressions(**{measure: f"sum({measure})" for measure in measures})


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select `line_id` and the given columns, dropping duplicate deliveries of a line."""
    return lines.select("line_id", *columns).distinct()


def player_facts(lines: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Sum the player measures by game, player and team."""
    if may_repeat:
        lines = deduplicate_lines(lines, *PLAYER_GRAIN, *PLAYER_MEASURES)
    return lines.groupBy(*PLAYER_GRAIN).agg(*sum_measures(PLAYER_MEASURES))


def team_facts(lines: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Sum the team measures by game and team. `penalty_kill_success` is true if every penalty was killed."""
    if may_repeat:
        lines = deduplicate_lines(lines, *TEAM_GRAIN, *TEAM_MEASURES, "penalty_killed")
    return lines.groupBy(*TEAM_GRAIN).agg(
        *sum_measures(TEAM_MEASURES),
        *alias_expressions(penalty_kill_success="bool_and(penalty_killed)"),
    )


def append_or_quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    validated: DataFrame,
    order_by: Sequence[str],
    batch: str,
    in_ranges: bool = False,
) -> DataFrame:
    """Append the rows without a rejection `reason` using the table's next ids, and quarantine the rest.

    Returns all rows with `id` and `outcome`. Reloading the same `batch` overwrites the previous attempt.
    """
    table = warehouse.table(spec)
    numbered = with_row_numbers(
        validated,
        spec.key,
        order_by,
        table.last_key(batch),
        "reason IS NULL",
        in_ranges,
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.write(numbered.filter("reason IS NULL"), batch),
        lambda: warehouse.refuse(spec.name, numbered.drop(spec.key), batch),
    )
    return numbered.withColumn("outcome", expr("coalesce(reason, 'loaded')"))


def _load_facts(
    warehouse: Warehouse,
    spec: TableSpec,
    facts: DataFrame,
    grain: Sequence[str],
    batch: str,
) -> DataFrame:
    validated = materialize(check_rows(facts, spec, warehouse.read))
    validated = check_unique(
        validated, warehouse.table(spec).read(without=batch), spec.unique
    )
    outcomes = append_or_quarantine(warehouse, spec, validated, grain, batch)
    # Report the original value of any sum that overflows its column type.
    measure_exprs = [
        (
            f"coalesce(bad_{column}, {column}) AS {column}"
            if f"bad_{column}" in outcomes.columns
            else column
        )
        for column in facts.columns[len(grain) :]
    ]
    return outcomes.selectExpr(*grain, "id", *measure_exprs, "outcome")


def load_player_facts(warehouse: Warehouse, lines: DataFrame, batch: str) -> DataFrame:
    """Append the player facts that satisfy the table's constraints, and return every fact with its `outcome`."""
    return _load_facts(
        warehouse, PLAYER_GAME_STATS, player_facts(lines), PLAYER_GRAIN, batch
    )


def load_team_facts(warehouse: Warehouse, lines: DataFrame, batch: str) -> DataFrame:
    """Append the team facts that satisfy the table's constraints, and return every fact with its `outcome`."""
    return _load_facts(warehouse, TEAM_GAME_STATS, team_facts(lines), TEAM_GRAIN, batch)


def load_games_atomically(
    warehouse: Warehouse, lines: DataFrame, batch: str
) -> DataFrame:
    """Append player facts atomically per game: any constraint violation rejects the whole game.

    Returns one row per game with its `candidates`, `violations` and `rows_written`, the last read back from the table.
    """
    spec = PLAYER_GAME_STATS
    table = warehouse.table(PLAYER_GAME_STATS)
    facts = check_unique(
        materialize(player_facts(lines)), table.read(without=batch), spec.unique
    )
    with cached(check_rows(facts, spec, warehouse.read)) as validated:
        # Lines with a null game_id form their own group, so use a struct as a null-safe join key.
        validated = validated.withColumn("game", struct("game_id"))
        validation_counts = materialize(
            validated.groupBy("game").agg(
                *alias_expressions(candidates="count(*)", violations="count(reason)")
            )
        )
        flagged = reject_where(
            validated.join(validation_counts, "game"), "violations > 0", "game_refused"
        )
        append_or_quarantine(
            warehouse,
            spec,
            flagged.drop(*validation_counts.columns),
            PLAYER_GRAIN,
            batch,
        )
    written_counts = (
        table.read(only=[batch])
        .groupBy(*alias_expressions(game="struct(game_id)"))
        .count()
    )
    return validation_counts.join(written_counts, "game", "left").selectExpr(
        "game.game_id", "candidates", "violations", "coalesce(count, 0) AS rows_written"
    )


def assign_fact_keys(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign a surrogate `id` to each (game, player) pair: its existing id, or the next one in arrival order."""
    natural_key = list(PLAYER_GAME_STATS.unique)
    incoming_pairs = (
        filter_not_null(lines, *natural_key)
        .groupBy(*natural_key)
        .agg(*alias_expressions(first_line="min(line_id)"))
    )
    existing_ids = (
        filter_by_batch_keys(existing, lines, "game_id")
        .groupBy(*natural_key)
        .agg(*alias_expressions(stored_id="min(id)"))
    )
    pairs = incoming_pairs.join(existing_ids, natural_key, "left")
    numbered = with_row_numbers(
        pairs,
        "new_id",
        ["first_line"],
        after=get_max_key(existing, "id"),
        where="stored_id IS NULL",
    )
    return numbered.selectExpr(
        *natural_key, "coalesce(stored_id, new_id) AS id", "stored_id IS NULL AS is_new"
    )


def player_game_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box-score feed into the player fact table and return each fact's outcome.

    Returns one row per game, player and team, with the sums of its deduplicated lines. The outcome is the first that
    applies of `bad_type` (a sum overflows 32 bits), `unknown_reference`, `duplicate_in_batch` (the player is listed
    for two teams) and `already_stored`, and otherwise `loaded`. Only loaded rows get an id.
    """
    warehouse = Warehouse.branch(
        spark, data_dir, "teams", "players", "games", "player_game_stats"
    )
    return load_player_facts(
        warehouse, read_table(spark, data_dir, "boxscore_lines"), "feed"
    )


def team_game_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box-score feed into the team fact table and return each fact's outcome.

    Returns one row per game and team, with the sums of its deduplicated lines. The outcome is the first that applies
    of `bad_type`, `unknown_reference` and `already_stored`, and otherwise `loaded`. Only loaded rows get an id.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams", "games", "team_game_stats")
    return load_team_facts(
        warehouse, read_table(spark, data_dir, "boxscore_lines"), "feed"
    )


def atomic_boxscore_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box-score feed into the player fact table, atomically per game.

    A partially loaded box score would produce incorrect game totals that look complete. Returns one row per game
    with its counts of candidate facts, facts that violate a constraint, and rows written.
    """
    warehouse = Warehouse.branch(
        spark, data_dir, "teams", "players", "games", "player_game_stats"
    )
    return load_games_atomically(
        warehouse, read_table(spark, data_dir, "boxscore_lines"), "feed"
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of every (game, player) pair in the box-score feed. New keys are consecutive.

    An existing pair keeps its lowest id. New pairs are numbered in order of their first line, so the assignment is
    deterministic for a given feed.
    """
    return assign_fact_keys(
        *read_tables(spark, data_dir, "boxscore_lines", "player_game_stats")
    )
