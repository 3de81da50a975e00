"""Load standings payloads into dated snapshot rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, to_date

from rinkhouse.operators.constraints import (
    reject_where,
    with_defaults,
    with_foreign_key_violations,
)
from rinkhouse.operators.joins import MAX_BROADCAST_ROWS
from rinkhouse.operators.records import extract_typed_records
from rinkhouse.plans.loads.facts import append_or_quarantine
from rinkhouse.schema import RECORD_MEASURES, STANDINGS_SNAPSHOT
from rinkhouse.session import get_shuffle_partitions
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Warehouse

STANDINGS_PATHS = {column: column for column in ("season", "team_id", *RECORD_MEASURES)}


def parse_standings_entries(
    payloads: DataFrame, field_paths: Mapping[str, str] = STANDINGS_PATHS
) -> DataFrame:
    """Parse each payload's `standings` array into typed rows; `field_paths` maps columns to JSON fields."""
    return extract_typed_records(payloads, "standings", STANDINGS_SNAPSHOT, field_paths)


def load_snapshots(
    warehouse: Warehouse,
    payloads: DataFrame,
    load_date: date,
    field_paths: Mapping[str, str] = STANDINGS_PATHS,
    batch: str | None = None,
) -> DataFrame:
    """Append each valid standings entry as a snapshot for its fetch date, falling back to `load_date`.

    Snapshots have no natural key, so they are not deduplicated. Returns all entries with their `outcome`.
    """
    spec = STANDINGS_SNAPSHOT
    order_cols = ["payload_id", "entry_no"]
    snapshot_date = coalesce(to_date("fetched_at"), lit(load_date))
    # Repartition before exploding, as there are far fewer payloads than entries. Entries keep the payload order
    # unless the join with teams requires a shuffle.
    payloads = payloads.repartitionByRange(
        get_shuffle_partitions(warehouse.spark), "id"
    )
    teams = warehouse.read("teams")
    can_broadcast = teams.count() <= MAX_BROADCAST_ROWS
    entries = with_defaults(
        parse_standings_entries(payloads, field_paths).withColumn(
            "snapshot_date", snapshot_date
        ),
        spec,
    )
    entries = with_foreign_key_violations(
        entries, spec, lambda _: broadcast(teams) if can_broadcast else teams
    )
    validated = reject_where(entries, "size(unknown) > 0", "unknown_team").drop(
        "unknown"
    )
    outcomes = append_or_quarantine(
        warehouse,
        spec,
        validated,
        order_cols,
        batch or str(load_date),
        in_ranges=can_broadcast,
    )
    return outcomes.select(*order_cols, *spec.columns, "outcome")


def standings_snapshot_load(
    spark: SparkSession, data_dir: str, load_date: date = date(2025, 3, 16)
) -> DataFrame:
    """Load the stored standings payloads into the snapshot table and return each entry's outcome.

    One row per element of a `standings` array. Its outcome is `not_object`, `bad_type`, `unknown_team` or `loaded`.
    Only loaded rows get an id, assigned in payload order and continuing from the existing ids.
    """
    warehouse = Warehouse.branch(spark, data_dir, "teams", "standings_snapshot")
    return load_snapshots(
        warehouse, read_table(spark, data_dir, "raw_api_payloads"), load_date
    )
