"""Delete dimension rows while preserving referential integrity."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.constraints import reference_counts
from rinkhouse.operators.joins import union_all
from rinkhouse.plans.loads.bootstrap import SOURCE_TABLES
from rinkhouse.schema import TABLES
from rinkhouse.session import run_concurrently
from rinkhouse.sources.scratch import materialize
from rinkhouse.warehouse import Warehouse


def delete_unreferenced_rows(
    warehouse: Warehouse, conditions: Mapping[str, str]
) -> DataFrame:
    """Delete the rows that match each table's SQL condition and are not referenced by any stored row.

    References are counted before any delete runs, and deletes do not cascade. Returns all candidates with a `deleted` flag.
    """

    def find_delete_candidates(name: str) -> DataFrame:
        return (
            warehouse.read(name)
            .filter(conditions[name])
            .selectExpr(f"{TABLES[name].key} AS parent_id")
            .join(reference_counts(name, warehouse.read), "parent_id", "left")
            .fillna(0, "reference_count")
            .selectExpr(
                f"'{name}' AS parent_table", "*", "reference_count = 0 AS deleted"
            )
        )

    def delete_rows(name: str) -> None:
        table = warehouse.table(name)
        keys_to_delete = candidates.filter(
            f"deleted AND parent_table = '{name}'"
        ).selectExpr(f"parent_id AS {table.spec.key}")
        table.replace(table.read().join(keys_to_delete, table.spec.key, "anti"))

    candidates = materialize(union_all(map(find_delete_candidates, conditions)))
    run_concurrently(
        warehouse.spark, *(partial(delete_rows, name) for name in conditions)
    )
    return candidates


def restricted_parent_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced inactive teams and players, and report those that are still referenced.

    Returns one row per candidate with its reference count. A row is deleted only if that count is zero, so no fact
    is orphaned. A null `active` flag is not treated as inactive.
    """
    warehouse = Warehouse.branch(spark, data_dir, *SOURCE_TABLES)
    return delete_unreferenced_rows(
        warehouse, {"teams": "NOT active", "players": "NOT active"}
    )
