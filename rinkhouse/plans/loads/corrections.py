"""Merge new and corrected box scores into the player fact table."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.constraints import reject_where, with_foreign_key_violations
from rinkhouse.operators.joins import filter_by_batch_keys, union_all
from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.plans.loads.facts import PLAYER_GRAIN, deduplicate_lines, sum_measures
from rinkhouse.schema import BOXSCORE_LINES, PLAYER_GAME_STATS, PLAYER_MEASURES
from rinkhouse.session import run_concurrently
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Warehouse

_PLAYER_GAME_KEY = list(PLAYER_GAME_STATS.unique)


def merge_box_scores(warehouse: Warehouse, lines: DataFrame, batch: str) -> DataFrame:
    """Update, insert and delete facts so that every game in `lines` matches its incoming box score.

    Updated facts keep their id. Only the key ranges that contain those games are rewritten, and the change is
    atomic for readers. Returns the resulting table with each row's `stored_id` and `merge_action`.
    """
    table = warehouse.table(PLAYER_GAME_STATS)
    validated = _validate_lines(warehouse, lines)
    valid_lines = deduplicate_lines(
        validated.filter("reason IS NULL"), *PLAYER_GRAIN, *PLAYER_MEASURES
    )
    facts = valid_lines.groupBy(*_PLAYER_GAME_KEY).agg(
        *alias_expressions(team_id="max_by(team_id, line_id)"),
        *sum_measures(PLAYER_MEASURES),
    )
    overflow_condition = " OR ".join(
        f"{measure} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        for measure in PLAYER_MEASURES
    )
    incoming = materialize(reject_where(facts, overflow_condition, "bad_type"))
    accepted = incoming.filter("reason IS NULL").drop("reason")
    rejected = materialize(incoming.filter("reason IS NOT NULL"))
    incoming_games = materialize(incoming.select("game_id").distinct())
    last_id = table.last_key()

    def replace_game_facts(existing: DataFrame) -> DataFrame:
        previous_facts = materialize(
            filter_by_batch_keys(existing, incoming_games, "game_id")
        )
        inserts = with_row_numbers(
            accepted.join(
                previous_facts.select(*_PLAYER_GAME_KEY).distinct(),
                _PLAYER_GAME_KEY,
                "anti",
            ),
            "id",
            _PLAYER_GAME_KEY,
            after=last_id,
        )
        unchanged = [
            existing.join(incoming_games, "game_id", "anti"),
            previous_facts.join(rejected, _PLAYER_GAME_KEY, "semi"),
        ]
        return union_all(
            [
                *unchanged,
                previous_facts.select("id", *_PLAYER_GAME_KEY).join(
                    accepted, _PLAYER_GAME_KEY
                ),
                inserts,
            ]
        )

    run_concurrently(
        warehouse.spark,
        lambda: table.merge(incoming, replace_game_facts),
        lambda: warehouse.refuse(
            table.spec.name, union_all([validated, rejected]), batch
        ),
    )
    # Any existing fact left in an incoming game was either updated or had its update rejected, so no join to `accepted` is needed.
    merged = (
        warehouse.read(PLAYER_GAME_STATS)
        .join(incoming_games.selectExpr("game_id", "true AS sent"), "game_id", "left")
        .join(rejected.select(*_PLAYER_GAME_KEY, "reason"), _PLAYER_GAME_KEY, "left")
    )
    return merged.selectExpr(
        f"IF(id > {last_id}, NULL, id) AS stored_id",
        *accepted.columns,
        f"IF(id > {last_id}, 'inserted', IF(sent AND reason IS NULL, 'updated', 'kept')) AS merge_action",
    )


def _validate_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    validated = with_foreign_key_violations(lines, BOXSCORE_LINES, warehouse.read)
    validated = reject_where(
        validated,
        "game_id IS NULL OR player_id IS NULL OR team_id IS NULL",
        "missing_value",
    )
    return reject_where(validated, "size(unknown) > 0", "unknown_reference").drop(
        "unknown"
    )


def boxscore_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the box-score feed and return the player facts, each with its merge action.

    A game with any valid line is treated as a complete box score: its players are `updated` or `inserted`, and those
    no longer listed are deleted. Facts for other games are `kept`. Lines without a known game, player or team are
    quarantined. So is a player fact with a sum that overflows 32 bits, in which case the existing fact is `kept`.
    """
    warehouse = Warehouse.branch(
        spark, data_dir, "teams", "players", "games", "player_game_stats"
    )
    return merge_box_scores(
        warehouse, read_table(spark, data_dir, "boxscore_lines"), "feed"
    )
