import re
from collections import Counter
from zlib import crc32

import pytest

from rinkhouse.llm.sharding import (
    assign_shards,
    document_shards,
    uniform_weights,
    find_moved_keys,
    write_shards,
)
from tests.llm.support import index_by_id, read_texts
from tests.support import get_executed_plan, make_df, to_sorted_tuples


def assert_contiguous_slots(sharded_df):
    assignments = to_sorted_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sharded_df = assign_shards(spark.range(20_000), "id", {0: 1, 5: 3, 9: 6})
    assert dict(to_sorted_tuples(sharded_df.groupBy("shard").count())) == pytest.approx(
        {0: 2000, 5: 6000, 9: 12_000}, rel=0.06
    )
    assert_contiguous_slots(sharded_df)


def test_resharding_minimizes_key_movement(spark):
    keys_df = spark.range(18_000)
    base_weights = uniform_weights(8)
    target_shards = to_sorted_tuples(
        find_moved_keys(keys_df, "id", base_weights, uniform_weights(9)), "new_shard"
    )
    assert set(target_shards) == {(8,)} and len(target_shards) == pytest.approx(
        2000, rel=0.08
    )
    assert set(
        to_sorted_tuples(
            find_moved_keys(
                keys_df,
                "id",
                base_weights,
                {shard: 1 for shard in base_weights if shard != 3},
            ),
            "old_shard",
        )
    ) == {(3,)}
    assert set(
        to_sorted_tuples(
            find_moved_keys(keys_df, "id", base_weights, base_weights | {2: 1.5}),
            "new_shard",
        )
    ) == {(2,)}


def test_assignments_are_independent_of_partitioning_and_range_size(spark, as_if_large):
    keys_df = spark.range(5000)
    weights = uniform_weights(3)
    small_ranges_df = assign_shards(keys_df.repartition(5), "id", weights, range_rows=1)
    assert to_sorted_tuples(assign_shards(keys_df, "id", weights)) == to_sorted_tuples(
        small_ranges_df
    )


def test_preserves_null_and_duplicate_keys_and_overwrites_conflicting_columns(
    spark, tmp_path
):
    rows = [
        (key, "old", "old", 7, 7) for key in (None, None, "a", "a", "", "b" * 1_000_000)
    ]
    input_df = make_df(
        spark, "k string, shard string, slot string, order int, count int", rows
    )
    sharded_df = assign_shards(input_df, "k", {1: 1, 2: 1})
    assert (
        sharded_df.columns == ["k", "shard", "slot", "order", "count"]
        and to_sorted_tuples(sharded_df, "order") == [(7,)] * 6
    )
    assert len(set(to_sorted_tuples(sharded_df, "k", "shard"))) == 4
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards"))
    assert assign_shards(sharded_df.limit(0), "k", {0: 1}).count() == 0


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1), "id", weights)


def test_job_shards_sample_data_without_python_udfs(spark, medium):
    sharded_df = document_shards(spark, medium)
    texts = read_texts(medium)
    rows_by_id = index_by_id(sharded_df)
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert all(
        row["grown_shard"] in (row["shard"], 8) and 0 <= row["shard"] < 8
        for row in rows_by_id.values()
    )
    assert_contiguous_slots(sharded_df)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_executed_plan(sharded_df)
    )


def test_job_reports_size_one_for_null_or_empty_text_and_deduplicates_rows(
    spark, tmp_path
):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "é", "x"),
        (3, "é", "x"),
        (None, "a", "x"),
    ]
    make_df(spark, "doc_id bigint, text string, size string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = to_sorted_tuples(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32", "law"
    )
    assert actual == [
        (1, 1, 0, "key"),
        (2, 1, 0, "key"),
        (3, 3, crc32("é".encode()), "key"),
    ]
