"""Helpers for running vectorised Python functions over a corpus in bounded-size batches."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.scratch import get_shared_root

# Small enough that the arrays built from each chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18

Columns = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`, which yields a list of columns per output batch."""
    to_batch = _make_batch_converter(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, func(batches))
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure group sizes are bounded."""
    to_batch = _make_batch_converter(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(func(group))]), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array, list[bytes]], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the first column and UTF-8 `text` in chunks of about `chunk_bytes`, never splitting a text."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk, size = [], 0
            for end, text in enumerate(batch.column(1), 1):
                chunk.append(text.as_py() or b"")
                size += len(chunk[-1])
                if size >= chunk_bytes or end == batch.num_rows:
                    yield func(batch.column(0)[end - len(chunk) : end], chunk)
                    chunk, size = [], 0

    return map_batches(
        df.select(df.columns[0], col("text").cast("binary")), process_chunks, schema
    )


@lru_cache(maxsize=1)
def kept_by_worker[Tool](make: Callable[..., Tool], *arguments: Hashable) -> Tool:
    """Build and cache an expensive, stateful object for reuse across tasks. Each worker caches only the latest one."""
    return make(*arguments)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows))


def _make_batch_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(spark.sparkContext, get_shared_root(spark))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        typed_columns = zip(
            columns or [[]] * len(arrow_schema), arrow_schema.types, strict=True
        )
        return pa.record_batch(
            [pa.array(column, dtype) for column, dtype in typed_columns],
            schema=arrow_schema,
        )

    return to_batch


@cache
def _ship_library(context: SparkContext, root: str) -> None:
    """Make the library importable on executors where it isn't installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which Spark already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = SharedFolder(spark, SharedFolder(spark, root).make_temporary_folder())
    archive_name = f"{package_dir.name}-{folder.location.rpartition('-')[2]}.zip"
    folder.create(archive_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.absolute()}/{archive_name}")
