from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rinkhouse.operators import joins
from rinkhouse.operators.keys import get_max_key, with_row_numbers
from rinkhouse.session import overriding
from tests.support import get_executed_plan, make_df, to_sorted_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, partitions
):
    df = (
        spark.range(1000)
        .selectExpr("id * id - 500 AS n", "nullif(id % 3, 2) AS kind")
        .repartition(partitions)
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(df, "key", ["n"], after=2**40, where="kind = 0")
    assert to_sorted_tuples(numbered_df, "n", "key") == [
        (i * i - 500, None if i % 3 else 2**40 + 1 + i // 3) for i in range(1000)
    ]


def test_empty_table_gets_key_column_and_max_key_defaults_to_zero(spark):
    assert with_row_numbers(spark.range(0), "key", ["id"]).dtypes == [
        ("id", "bigint"),
        ("key", "bigint"),
    ]
    assert get_max_key(spark.range(0), "id") == 0
    assert get_max_key(spark.range(-9, -3), "id") == -4


def test_top_row_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    candidates = [
        (1, None, 9, "x"),
        (1, 0, 1, "y"),
        (1, 0, 2, None),
        (None, None, None, "z"),
    ]
    df = make_df(spark, "key int, a int, b int, note string", candidates)
    assert to_sorted_tuples(joins.get_top_row_per_key(df, ["key"], ["a", "b"])) == [
        (None, None, None, "z"),
        (1, 0, 2, None),
    ]


def test_join_aggregate_does_not_match_null_keys(spark):
    df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert to_sorted_tuples(
        joins.join_aggregate(df, df.groupBy("key").count(), ["key"])
    ) == [(None, None), (1, 2), (1, 2)]


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark, as_if_large):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overriding(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            joins.join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    left_df = spark.range(300).selectExpr("IF(id < 200, 0, id) AS key", "id AS a")
    joined_df = joins.salted_join(
        left_df, left_df.toDF("key", "b"), ["key"], by="a", block=10
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(left_df.toDF("key", "b"), "key")
    )
    rows_per_partition = Counter(
        to_sorted_tuples(joined_df.select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_batch_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, as_if_large, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    filtered_df = joins.filter_by_batch_keys(
        spark.range(10), make_df(spark, "id bigint", [(3,), (3,), (77,)]), "id"
    )
    assert to_sorted_tuples(filtered_df) == [(3,)]
    assert strategy in get_executed_plan(filtered_df)
