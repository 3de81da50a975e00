"""Registration of warehouse tables in the Spark catalog for SQL access.

The catalog changes a table's partitions one statement at a time, so readers could see a mix of versions. Each
table's folders are therefore registered in a separate storage namespace, and readers query a view over the current
ones. A single statement switches that view atomically to the next version.
"""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import union_all
from rinkhouse.schema import TABLES
from rinkhouse.warehouse.table import Table, TableVersion


def publish(table: Table, namespace: str) -> None:
    """Publish the table's current version to the catalog, creating the namespace and catalog entry if needed."""
    spark = table.spark
    spec = table.spec
    version = table.version()
    view_name = _name(namespace, spec.name)
    storage_table = _name(_storage_namespace(namespace), spec.name)
    if spark.catalog.tableExists(view_name):
        registered_digests = {
            row[0].removeprefix("folder=")
            for row in spark.sql(f"SHOW PARTITIONS {storage_table}").collect()
        }
        view_ddl = f"ALTER VIEW {view_name}"
    else:
        _create_storage(table, namespace)
        constraints = {"required": ",".join(spec.required)} | {
            f"parent.{foreign_key}": parent
            for foreign_key, parent in spec.parents.items()
        }
        properties = ", ".join(
            f"'rinkhouse.{constraint}' = '{value}'"
            for constraint, value in constraints.items()
        )
        registered_digests, view_ddl = (
            set(),
            f"CREATE VIEW {view_name} TBLPROPERTIES ({properties})",
        )

    current_folders = _folders_by_digest(version)
    if new_partitions := [
        f"{_partition_clauses([digest])} LOCATION {_sql_string_literal(current_folders[digest])}"
        for digest in current_folders.keys() - registered_digests
    ]:
        spark.sql(
            f"ALTER TABLE {storage_table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
        )
    partition_filter = (
        f"folder IN ({', '.join(map(_sql_string_literal, current_folders))})"
        if current_folders
        else "false"
    )
    spark.sql(
        f"{view_ddl} AS SELECT {', '.join(spec.columns)} FROM {storage_table} WHERE {partition_filter}"
    )
    # Retain the previous version for in-flight queries. Dropping a partition doesn't delete its files.
    if (
        stale_digests := registered_digests
        - current_folders.keys()
        - _folders_by_digest(table.version(max(version.number - 1, 0))).keys()
    ):
        spark.sql(
            f"ALTER TABLE {storage_table} DROP IF EXISTS {_partition_clauses(stale_digests)}"
        )


def _create_storage(table: Table, namespace: str) -> None:
    root = table.location.rpartition("/")[0]
    for name in (namespace, _storage_namespace(namespace)):
        table.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_name(name)} LOCATION {_sql_string_literal(root)}"
        )
    table.spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {_name(_storage_namespace(namespace), table.spec.name)} ({table.spec.ddl}, folder string)
        USING parquet PARTITIONED BY (folder) LOCATION {_sql_string_literal(table.location)}"""
    )


def _storage_namespace(namespace: str) -> str:
    return f"{namespace}_folders"


def _folders_by_digest(version: TableVersion) -> dict[str, str]:
    return {
        sha256(folder.encode()).hexdigest()[:24]: folder
        for folder in version.folders.values()
    }


def _partition_clauses(digests: Iterable[str]) -> str:
    return ", ".join(f"PARTITION (folder = '{digest}')" for digest in digests)


def describe_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of each catalog table, with its recorded constraints, row count and null count."""
    return union_all(
        _describe_table(spark, namespace, table_name) for table_name in TABLES
    )


def _describe_table(spark: SparkSession, namespace: str, table_name: str) -> DataFrame:
    rows = spark.table(_name(namespace, table_name))
    constraints = _read_constraints(spark, _name(namespace, table_name))
    column_structs = [
        f"""struct(
            '{table_name}' AS table_name,
            '{column}' AS column_name,
            {ordinal} AS ordinal,
            {column in constraints["required"].split(",")} AS required,
            nullif('{constraints.get(f"parent.{column}", "")}', '') AS parent_table,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count)"""
        for ordinal, column in enumerate(rows.columns, 1)
    ]
    return rows.selectExpr(f"inline(array({', '.join(column_structs)}))")


def _read_constraints(spark: SparkSession, table_name: str) -> dict[str, str]:
    properties = spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
    return {key.removeprefix("rinkhouse."): value for key, value in properties}


def _name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
