import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rinkhouse.llm import near_copies
from rinkhouse.llm.near_copies import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_copies,
    near_copy_groups,
)
from rinkhouse.llm.region_join import RegionJoin
from rinkhouse.llm.voronoi import Region
from tests.llm.support import documents, mutate_text, generate_text, read_texts
from tests.support import make_df, to_sorted_tuples


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def connected_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def all_links(
    sets: list[set], threshold: Fraction, host_mask=None
) -> list[tuple[int, int]]:
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if host_mask is None or host_mask[a] or host_mask[b]
    ]
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(
    sets: list[set], threshold: Fraction, host_mask=None
) -> list[int]:
    return connected_component_roots(len(sets), all_links(sets, threshold, host_mask))


def assert_matches_brute_force(result_df, texts, shingle_size, threshold):
    sets = [shingle_set(text, shingle_size) for text in texts]
    assert to_sorted_tuples(result_df) == list(
        zip(
            range(len(sets)),
            map(len, sets),
            brute_force_clusters(sets, Fraction(str(threshold))),
        )
    )


def generate_similarity_chains(
    rng: random.Random, num_chains: int, chain_length: int
) -> list[set]:
    """Generate chains that cross partition boundaries by deriving each set from a recent one with a small mutation."""
    sets = []
    for _ in range(num_chains):
        chain = [set(rng.sample(range(400), 40))]
        while len(chain) < chain_length:
            parent = rng.choice(chain[-4:])
            chain.append(
                parent - set(rng.sample(sorted(parent), rng.randint(0, 5)))
                | set(rng.sample(range(400), 3))
            )
        sets += chain
    return rng.sample(sets, len(sets))


@pytest.mark.parametrize("seed", range(12))
def test_recursive_join_finds_all_similar_pairs_involving_a_host(seed):
    rng = random.Random(seed)
    threshold = Fraction(17, 20)
    sets = generate_similarity_chains(rng, rng.randint(1, 5), 40)
    host_mask = np.array([rng.random() < (0.3, 1)[seed % 2] for _ in sets])
    region = Region(
        np.array(list(map(len, sets))),
        host_mask,
        pa.array(map(sorted, sets)),
        threshold,
    )
    pairs = sorted(
        tuple(sorted((host, neighbor)))
        for host, neighbors, _ in region.links()
        for neighbor in neighbors
    )
    assert pairs == all_links(sets, threshold, host_mask)
    labels = region.components().tolist()
    assert [labels.index(label) for label in labels] == brute_force_clusters(
        sets, threshold, host_mask
    )


def test_only_sets_near_cell_boundary_are_replicated():
    sets = [
        range(0, 100),
        range(100, 200),
        range(1, 101),
        range(99, 199),
        range(52, 152),
        range(48, 148),
    ]
    region = Region(
        np.full(6, 100), np.full(6, True), pa.array(map(list, sets)), Fraction(9, 10)
    )
    primary_cells, cell_masks = region.cells(np.array([0, 1]))
    assert primary_cells.tolist() == [0, 1, 0, 1, 1, 0]
    assert [np.flatnonzero(mask).tolist() for mask in cell_masks] == [
        [0, 2, 4, 5],
        [1, 3, 4],
    ]


def test_region_exceeding_task_load_is_split_iteratively(spark):
    sets = generate_similarity_chains(random.Random(5), 3, 50)
    threshold = Fraction(17, 20)
    schema = "doc_id bigint, n_shingles bigint, shingles array<bigint>"
    shingles_df = make_df(
        spark,
        schema,
        [
            (doc_id, len(shingles), sorted(shingles))
            for doc_id, shingles in enumerate(sets)
        ],
    )
    members_df = shingles_df.selectExpr(
        "0L AS region",
        "doc_id",
        "size(shingles) AS listed",
        "1D AS typical",
        "true AS host",
    )
    join = RegionJoin(shingles_df, threshold, task_load=4000)
    assert connected_component_roots(
        len(sets), to_sorted_tuples(join.roots(members_df))
    ) == brute_force_clusters(sets, threshold)
    assert to_sorted_tuples(join.links(members_df), "doc_id", "other_id") == all_links(
        sets, threshold
    )


def test_cluster_split_across_blocks_stays_connected(spark):
    shared_prefix = generate_text(random.Random(7), 60)
    texts = [f"{shared_prefix} own{i}" for i in range(400)]
    assert_matches_brute_force(
        find_near_copies(documents(spark, texts), 4, 0.85, task_load=32_000),
        texts,
        4,
        0.85,
    )


def test_similar_pairs_are_reported_between_equivalence_classes(spark):
    classes_df, pairs_df = find_similar_pairs(
        documents(spark, ["a b c d", "A  b c d", "a b c", "b c d", "x", None]), 1, 0.75
    )
    assert to_sorted_tuples(classes_df, "doc_id", "class_id") == list(
        enumerate([0, 0, 2, 3, 4, 5])
    )
    assert to_sorted_tuples(pairs_df) == [(0, 2, 0.75), (0, 3, 0.75)]


@pytest.mark.parametrize(
    ("size", "threshold", "task_load"),
    [(4, 0.85, 10**6), (5, 0.8, 3000), (1, 0.5, 10**6)],
)
def test_clusters_chains_and_shared_templates_match_brute_force(
    spark, as_if_large, monkeypatch, size, threshold, task_load
):
    monkeypatch.setattr(near_copies, "_BRIDGE_LOAD", 2000)
    rng = random.Random(size)
    original = generate_text(rng, 150)
    template = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], rng.randint(1, 3)))
    texts = [mutate_text(rng, original, rng.randint(0, 7)) for _ in range(60)] + chain
    texts += [f"{template} {generate_text(rng, rng.randint(5, 25))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 9)) for _ in range(40)]
    rng.shuffle(texts)
    result_df = find_near_copies(documents(spark, texts), size, threshold, task_load)
    assert_matches_brute_force(result_df, texts, size, threshold)


def test_threshold_is_inclusive_and_empty_texts_never_match(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        None,
        "",
        " \n",
        "A  b",
        "a\tB",
        "É",
        "é",
    ]
    actual = to_sorted_tuples(find_near_copies(documents(spark, texts), 4, 0.85))
    assert actual == list(
        zip(
            range(10), [20, 17, 16, 0, 0, 0, 1, 1, 1, 1], [0, 0, 2, 3, 4, 5, 6, 6, 8, 9]
        )
    )


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(6)
    prefix = generate_text(rng, 60_000)
    texts = [
        f"{prefix} {generate_text(rng, 30_000)}",
        prefix,
        mutate_text(rng, prefix, 200),
    ]
    assert to_sorted_tuples(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (1,)]


def test_job_matches_brute_force_on_sample_data(spark, small):
    texts = read_texts(small)
    assert_matches_brute_force(
        near_copy_groups(spark, small),
        [texts[doc_id] for doc_id in range(len(texts))],
        4,
        0.85,
    )
