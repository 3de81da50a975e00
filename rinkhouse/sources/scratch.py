"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.sources.files import SharedFolder

# The folder that `materialize` writes to while `materialize_with_cleanup` is building a result.
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="rinkhouse-"))
    return spark_context.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique location under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


@cache
def _temporary_folder(spark: SparkSession, root: str) -> str:
    return SharedFolder(spark, root).make_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back.

    This truncates the lineage, fixes partition-dependent values, and gives the optimizer accurate size statistics
    for join planning. The files are kept until the application or an enclosing `materialize_with_cleanup` exits.
    """
    spark = rows.sparkSession
    location = f"{_workspace.get() or _temporary_folder(spark, get_shared_root(spark))}/{uuid4().hex}"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate materializations, even on failure.

    Calls may be nested: the outer call cleans up an inner call's result like any other intermediate.
    """
    with SharedFolder(spark, get_shared_root(spark)).temporary_folder() as workspace:
        token = _workspace.set(workspace)
        try:
            rows = build()
        finally:
            _workspace.reset(token)
        return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a deterministic DataFrame for reuse across the actions in a `with` block."""
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
