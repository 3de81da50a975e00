"""Create and seed a warehouse."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.schema import TABLES
from rinkhouse.session import run_concurrently
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import Warehouse, catalog
from rinkhouse.warehouse.table import TableVersion

# Seasons are derived from games, so they have no source table to load.
SOURCE_TABLES = [name for name in TABLES if name != "seasons"]


def bootstrap_warehouse(
    spark: SparkSession, namespace: str, location: str, data_dir: str | None = None
) -> Warehouse:
    """Create the namespace and its tables if missing, and seed any never-written tables from `data_dir`."""
    warehouse = Warehouse(spark, location)

    def initialize_table(name: str) -> None:
        table = warehouse.table(name)
        if (
            data_dir
            and name in SOURCE_TABLES
            and table.version() in (TableVersion(), TableVersion(number=1))
        ):
            table.replace(read_table(spark, data_dir, name))
        table.create()

    run_concurrently(spark, *(partial(initialize_table, name) for name in TABLES))
    warehouse.publish(namespace)
    return warehouse


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the source tables, twice to demonstrate idempotency, and describe its columns.

    Returns one row per column of the nine tables: whether it is required, which table it references, and its row and
    null counts as queried through the catalog.
    """
    namespace = f"rinkhouse_{uuid4().hex}"
    location = Warehouse.empty(spark).location
    bootstrap_warehouse(spark, namespace, location, data_dir)
    bootstrap_warehouse(spark, namespace, location, data_dir)
    return catalog.describe_catalog(spark, namespace)
