"""Weighted rendezvous hashing of records to shards, using built-in Spark functions."""

import math
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    expr,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from rinkhouse.llm.corpus import get_document_texts, read_corpus
from rinkhouse.operators.joins import MAX_BROADCAST_ROWS

_MIN_RANGE_BITS = 8


def uniform_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for a key. Each shard receives keys in proportion to its weight.

    The score is `weight / -ln(u)`, where `u` is a uniform hash of the key and the shard number (Schindelhauer and
    Schomaker, 2005). Scores are independent of the other shards, so adding or removing a shard only moves records
    to or from that shard. Keys are hashed as strings, so widening the key type doesn't change assignments. Null is
    treated as a regular key, and ties go to the higher shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    entries = ", ".join(
        f"named_struct('number', {int(n)}, 'weight', {float(w)!r}D)"
        for n, w in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard.number), 12) + 0.5
        ) / 2.0**52
        return struct(
            (shard.weight / -ln(uniform)).alias("bid"), shard.number.alias("number")
        )

    return array_max(transform(expr(f"array({entries})"), score_shard)).number


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Mapping[int, float],
    id_cols: Sequence[str] = (),
    range_rows: int = 100_000,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position in the shard in a deterministic pseudo-random order.

    Rows are ordered by a hash of the key and `id_cols`, which distinguish rows that share a key. Each shard is split
    into hash ranges of about `range_rows` rows. Rows are numbered within their range and offset by the cumulative
    size of the preceding ranges, so no shard has to be processed by a single task.

    All rows are kept: null keys share a shard, and duplicate rows get consecutive slots. Existing `shard` and
    `slot` columns are overwritten, other columns pass through, and empty input gives empty output.
    """
    max_shard_rows = (
        df.count() * max(weights.values(), default=0) / (sum(weights.values()) or 1)
    )
    range_bits = max(
        _MIN_RANGE_BITS, math.ceil(math.log2(max_shard_rows / range_rows + 1))
    )
    shard_col, order_col, range_col, offset_col = (
        f"{name}_{uuid4().hex}" for name in ("shard", "order", "range", "before")
    )
    sharded = df.withColumns(
        {
            shard_col: rendezvous_shard(col(key), weights),
            order_col: xxhash64(key, *id_cols),
        }
    )
    sharded = sharded.withColumn(range_col, shiftright(order_col, 64 - range_bits))

    range_size = count("*")
    range_offset = (
        F.sum(range_size).over(Window.partitionBy(shard_col).orderBy(range_col))
        - range_size
    )
    ranges = sharded.groupBy(shard_col, range_col).agg(range_offset.alias(offset_col))
    if len(weights) << range_bits <= MAX_BROADCAST_ROWS:
        ranges = broadcast(ranges)
    position = (
        row_number().over(
            Window.partitionBy(shard_col, range_col).orderBy(order_col, key, *id_cols)
        )
        - 1
    )
    return (
        sharded.join(ranges, [shard_col, range_col])
        .withColumns({"shard": col(shard_col), "slot": col(offset_col) + position})
        .drop(shard_col, order_col, range_col, offset_col)
    )


def find_moved_keys(
    df: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return the keys reassigned by a change of shards or weights, with their `old_shard` and `new_shard`."""
    assignments = df.select(
        key,
        rendezvous_shard(col(key), old_weights).alias("old_shard"),
        rendezvous_shard(col(key), new_weights).alias("new_shard"),
    )
    return assignments.filter("old_shard <> new_shard")


def write_shards(assigned: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with a contiguous slot range per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    doc_metadata = get_document_texts(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(CAST(text AS binary)) AS text_crc32",
        "'key' AS law",
    )
    assigned = assign_shards(doc_metadata, "doc_id", uniform_weights(num_shards))
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), uniform_weights(num_shards + 1))
    )
