"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by a single team, game or player, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Sorting or aggregating this many narrow rows takes a few tens of megabytes.
_ROWS_PER_TASK = 400_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session. Called automatically whenever a table is read."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # A table may have thousands of folders; one task per core lists them much faster than one per folder.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. If `master` is omitted, use the one the application was submitted with."""
    builder = SparkSession.builder.appName("rinkhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, count_column: str | None = None) -> int:
    """Estimate a partition count from the row count, with the session's shuffle partitions as the minimum.

    For pre-aggregated input, `count_column` names the column that holds each group's row count.
    """
    row_count = (
        (rows.groupBy().sum(count_column).first()[0] or 0)
        if count_column
        else rows.count()
    )
    return max(
        get_shuffle_partitions(rows.sparkSession), row_count // _ROWS_PER_TASK + 1
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
