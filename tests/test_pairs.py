from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rinkhouse.operators.neighbors import nearest_neighbors
from rinkhouse.operators.pairs import find_frequent_pairs, find_pairs_within_one_edit
from tests.support import make_df, to_sorted_tuples


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_finds_all_pairs_within_one_edit(spark):
    rng = Random(0)
    texts = [
        (n, rng.choice([1, 1, 2]), "".join(rng.choices("ab🏒", k=rng.randint(1, 5))))
        for n in range(200)
    ]
    texts += [(900, 1, "x" * 300), (901, 1, "x" * 299 + "y"), (902, 1, "y" + "x" * 300)]
    expected = [
        (a, b, block, distance)
        for (a, block, text), (b, other_block, other_text) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(text, other_text)) <= 1
    ]
    assert (
        to_sorted_tuples(
            find_pairs_within_one_edit(
                make_df(spark, "id bigint, block int, text string", texts)
            )
        )
        == expected
    )


@pytest.mark.parametrize("ordinary_size", [0, 8, 1000])
def test_frequent_pairs_are_exact_for_any_group_size_threshold(spark, ordinary_size):
    rng = Random(0)
    rows = [
        (group, member, rng.random() < 0.4)
        for group in range(60)
        for member in rng.choices(range(25), k=rng.choice([1, 4, 8, 9, 30]))
    ]
    groups = defaultdict(lambda: defaultdict(bool))
    pair_counts = Counter()
    marked_counts = Counter()
    for group, member, is_marked in rows:
        groups[group][member] |= is_marked
    for members in groups.values():
        for a, b in combinations(sorted(members), 2):
            pair_counts[a, b] += 1
            marked_counts[a, b] += members[a] and members[b]
    actual = find_frequent_pairs(
        make_df(spark, "team int, member int, marked boolean", rows),
        ["team"],
        10,
        ordinary_size,
    )
    expected = sorted(
        (*pair, count, marked_counts[pair])
        for pair, count in pair_counts.items()
        if count >= 10
    )
    assert 0 < len(expected) < len(pair_counts)
    assert to_sorted_tuples(actual) == expected


def test_oversized_group_is_counted_without_generating_all_pairs(spark):
    oversized_df = spark.range(200_000).selectExpr(
        "0L AS team", "id AS member", "true AS marked"
    )
    regular_df = spark.range(1, 3).selectExpr(
        "id AS team", "explode(array(5L, 6L)) AS member", "false AS marked"
    )
    assert to_sorted_tuples(
        find_frequent_pairs(oversized_df.union(regular_df), ["team"], 3)
    ) == [(5, 6, 3, 1)]


def search(spark, vectors, **options):
    points = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    return to_sorted_tuples(nearest_neighbors(points, 5, 5, **options))


@pytest.mark.parametrize("count", [0, 1, 4, 60])
def test_nearest_neighbor_search_is_exact_for_small_inputs(spark, count):
    vectors = np.random.default_rng(0).integers(0, 2, (count, 5)).astype(float)
    expected = []
    for point, vector in enumerate(vectors):
        neighbors = sorted(
            (np.linalg.norm(vector - vectors[other]), other)
            for other in range(count)
            if other != point
        )
        expected += [
            (point, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbors[:5], 1)
        ]
    assert search(spark, vectors) == expected


def test_nearest_neighbor_search_has_high_recall_on_large_input_with_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(30_000, 5))
    vectors[::3] = 0
    actual = np.array(search(spark, vectors)).reshape(len(vectors), 5, 4)
    assert (actual[::3, :, 3] == 0).all()
    sample_ids = range(1, len(vectors), 30)
    fifth_nearest = [
        np.partition(np.linalg.norm(vectors - vectors[point], axis=1), 5)[5]
        for point in sample_ids
    ]
    assert np.mean(actual[sample_ids, :, 3].T <= np.array(fifth_nearest) + 1e-12) > 0.97


def test_pairs_within_one_edit_are_exact_up_to_a_million_characters(spark):
    rng, texts = Random(1), []
    for length in (199, 200, 201, 202):
        base = "".join(rng.choices("ab🏒", k=length))
        for pos in (0, length // 2 - 1, length // 2, length - 1):
            texts += [
                (length, base[:pos] + replacement + base[pos + 1 :])
                for replacement in ("", base[pos], "x", "xy")
            ]
    expected = [
        (a, b, block, distance)
        for (a, (block, text)), (b, (other_block, other_text)) in combinations(
            enumerate(texts), 2
        )
        if block == other_block and (distance := edit_distance(text, other_text)) <= 1
    ]
    long_text = "".join(rng.choices("abc", k=1_000_000))
    texts += [
        (0, long_text),
        (0, long_text[:700_000] + long_text[700_001:]),
        (0, long_text[:700_000] + "xy" + long_text[700_001:]),
    ]
    df = make_df(
        spark,
        "id bigint, block int, text string",
        [(row_id, *row) for row_id, row in enumerate(texts)],
    )
    assert to_sorted_tuples(find_pairs_within_one_edit(df)) == [
        *expected,
        (64, 65, 0, 1),
    ]
