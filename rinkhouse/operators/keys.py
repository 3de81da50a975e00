"""Surrogate keys that are consecutive, ordered and independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rinkhouse.sources.scratch import materialize


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum existing key to continue a sequence from, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


def with_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    after: int = 0,
    where: str | None = None,
    is_range_partitioned: bool = False,
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. `order_by` must define a total order.

    If `where` is given, only matching rows are numbered and the rest get null.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Only each partition's
    first position and row count are collected to compute offsets, which avoids a single-partition sort. Set
    `is_range_partitioned` to skip the shuffle when the input is already range-partitioned by `order_by`.
    """
    predicate = f"({where or 'true'}) IS TRUE"
    indexed_df = materialize(
        (df if is_range_partitioned else df.repartitionByRange(*order_by))
        .sortWithinPartitions(expr(f"NOT {predicate}"), *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = (
        indexed_df.filter(predicate)
        .groupBy("_range")
        .agg(F.min("_position"), count("*"))
        .collect()
    )
    offsets, last_number = {}, after
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = last_number + 1 - first_position
        last_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = expr(
        f"IF({predicate}, _position + get(array({offsets_sql}), _range), NULL)"
    )
    return indexed_df.withColumn(name, row_number).drop("_range", "_position")
