"""Skew-tolerant joins and per-key aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rinkhouse.session import overriding, get_shuffle_partitions
from rinkhouse.sources.scratch import materialize

# Row limit for explicit broadcasts. With a few numeric columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_EDGES_PER_TASK = 25_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key (SQL expressions; nulls sort lowest).

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    top_row = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS best"
    )
    return rows.groupBy(*keys).agg(top_row).select(*keys, "best.*")


def deduplicate_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows on a numeric key, keeping an arbitrary row per key.

    Duplicates are detected from the key column alone. Up to `MAX_BROADCAST_ROWS` duplicate keys are broadcast so
    that only their rows are shuffled. Above that limit, all rows are shuffled.
    """
    duplicate_keys = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.count() > MAX_BROADCAST_ROWS:
        return rows.dropDuplicates([key])
    unique_df, duplicates_df = (
        rows.join(broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates([key]))


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregate grouped by the join keys. Keys containing a null never match.

    Adaptive query execution (AQE) only handles skew when both join inputs come directly from a shuffle, which is
    not the case for an aggregate already partitioned by the keys. Joining on a struct of the keys forces that
    shuffle, and adds no cost when the aggregate is small enough to broadcast.
    """
    join_key = f"struct({', '.join(keys)})"
    keyed_summary = (
        summary.dropna(subset=list(keys))
        .selectExpr("*", f"{join_key} AS _key")
        .drop(*keys)
    )
    return rows.join(keyed_summary, expr(f"{join_key} = _key"), how).drop("_key")


def join_edges(
    state: DataFrame, edges: DataFrame, key: str, edge_count: int
) -> DataFrame:
    """Join each edge to its source node's state, as one step of an iterative graph job.

    Up to `MAX_BROADCAST_ROWS` edges are broadcast, so successive joins need no shuffle.
    Above that limit, both sides are shuffled and the edges of high-degree nodes are split across tasks.
    """
    if edge_count <= MAX_BROADCAST_ROWS:
        return state.join(broadcast(edges), key)
    return join_aggregate(edges, state, [key], "inner")


def checkpoint_iterations(df: DataFrame, edge_count: int) -> DataFrame:
    """Materialize a sequence of `join_edges` steps to truncate its lineage.

    AQE replans the remaining steps after each one. When the edges are broadcast, there is no skewed join to
    split and the data size is known, so AQE is disabled and the query is planned once.
    """
    num_partitions = edge_count // _EDGES_PER_TASK + 1
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with overriding(
        df.sparkSession, settings if edge_count <= MAX_BROADCAST_ROWS else {}
    ):
        return materialize(df)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: str, block: int = 1000
) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides.

    Such keys have small inputs but a large output, so AQE does not detect the skew. Their left rows are salted
    on column `by` into shards of about `block` rows, and their right rows are replicated to every shard.
    """
    shard_counts = (
        left.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {block}) AS _shards"))
        .filter("_shards > 1")
    )

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        rows = (
            join_aggregate(rows, shard_counts, keys)
            .fillna(1, "_shards")
            .withColumn("_shard", expr(salt_sql))
        )
        # An explicit partition count stops AQE from coalescing the small inputs back into one task.
        return rows.drop("_shards").repartition(
            get_shuffle_partitions(rows.sparkSession), *keys, "_shard"
        )

    salted_left = add_salt(left, f"pmod(xxhash64({by}), _shards)")
    replicated_right = add_salt(right, "explode(sequence(0, _shards - 1))")
    return salted_left.join(replicated_right, [*keys, "_shard"]).drop("_shard")


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose numeric `key` appears in the batch.

    The batch's distinct keys are counted first. Up to `MAX_BROADCAST_ROWS` keys are broadcast to avoid shuffling
    the large table. Above that limit, both sides are shuffled.
    """
    keys = batch.select(key).distinct()
    if keys.count() <= MAX_BROADCAST_ROWS:
        return stored.join(broadcast(keys), key, "semi")
    return join_aggregate(stored, keys, [key], "semi")
