"""Reprocess quarantined facts."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rinkhouse.operators.constraints import (
    check_unique,
    reject_where,
    with_foreign_key_violations,
)
from rinkhouse.operators.joins import union_all
from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.plans.definitions import filter_not_null
from rinkhouse.schema import (
    FACT_QUARANTINES,
    PLAYER_GAME_STATS,
    QUARANTINED_PLAYER_FACTS,
    QUARANTINED_TEAM_FACTS,
    TEAM_GAME_STATS,
    TableSpec,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.scratch import materialize
from rinkhouse.warehouse import Warehouse

_QUARANTINES = (
    (PLAYER_GAME_STATS, QUARANTINED_PLAYER_FACTS),
    (TEAM_GAME_STATS, QUARANTINED_TEAM_FACTS),
)
_VALIDATION_COLUMNS = ("missing_parents", "outcome")


def reprocess_quarantined_facts(warehouse: Warehouse) -> DataFrame:
    """Revalidate every quarantined fact against the current tables, and move the valid ones into their fact tables.

    A fact is written with its `quarantine_id` before it is removed from quarantine, so a failure in between loses no
    data and the next run creates no duplicates. Returns all quarantined rows with `id` and `outcome`.
    """
    outcomes = union_all(
        run_concurrently(
            warehouse.spark,
            *(
                partial(_reprocess_quarantine, warehouse, *specs)
                for specs in _QUARANTINES
            ),
        )
    )
    return outcomes.select(
        *outcomes.drop(*_VALIDATION_COLUMNS).columns, *_VALIDATION_COLUMNS
    )


def _reprocess_quarantine(
    warehouse: Warehouse, spec: TableSpec, quarantine: TableSpec
) -> DataFrame:
    table = warehouse.table(spec)
    already_loaded = filter_not_null(table.read(), "quarantine_id").selectExpr(
        "quarantine_id", "id AS earlier_id"
    )
    overflow_conditions = [
        f"{field.name} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        for field in spec.fields
        if field.type == "int"
    ]

    quarantined = warehouse.read(quarantine).join(
        already_loaded, "quarantine_id", "left"
    )
    validated = reject_where(
        with_foreign_key_violations(quarantined, spec, warehouse.read),
        "earlier_id IS NOT NULL",
        "loaded",
    )
    validated = reject_where(validated, " OR ".join(overflow_conditions), "bad_type")
    validated = materialize(
        reject_where(validated, "size(unknown) > 0", "unknown_reference")
    )
    validated = check_unique(validated, table.read_around(validated), spec.unique)
    numbered = with_row_numbers(
        validated, "id", ["quarantine_id"], table.last_key(), where="reason IS NULL"
    )
    outcomes = numbered.withColumn("outcome", expr("coalesce(reason, 'loaded')"))

    table.write(outcomes.filter("reason IS NULL"), f"readmitted-{uuid4().hex}")
    warehouse.table(quarantine).replace(outcomes.filter("outcome <> 'loaded'"))
    return outcomes.selectExpr(
        f"'{spec.name}' AS fact_table",
        "quarantine_id",
        "coalesce(id, earlier_id) AS id",
        *spec.columns[1:],
        "nullif(array_join(unknown.parent_table, ','), '') AS missing_parents",
        "outcome",
    )


def quarantine_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarantined facts whose missing game, player or team has arrived, and report those still rejected.

    Returns one row per quarantined fact. The outcome is the first that applies of `bad_type` (a measure overflows
    32 bits), `unknown_reference`, `duplicate_in_batch` and `already_stored`, and otherwise `loaded`.
    """
    tables = (
        "teams",
        "players",
        "games",
        "player_game_stats",
        "team_game_stats",
        *FACT_QUARANTINES,
    )
    return reprocess_quarantined_facts(Warehouse.branch(spark, data_dir, *tables))
