"""Readers for a job's input tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.schema import FACT_QUARANTINES, FEEDS, TABLES
from rinkhouse.session import configure
from rinkhouse.warehouse.table import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed from the warehouse at `data_dir`, falling back to `<data_dir>/<name>.parquet`."""
    configure(spark)
    spec = (TABLES | FEEDS | FACT_QUARANTINES)[name]
    table = Table(spark, spec, f"{data_dir}/{name}")
    if table.exists():
        return table.read().select(*spec.columns)
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables or feeds, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads a table or feed by name."""
    return partial(read_table, spark, data_dir)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )
