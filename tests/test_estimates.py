"""Compare approximate results with exact reference results."""

from collections import Counter

import numpy as np
import pytest

from rinkhouse.plans.monitoring.traffic import (
    approx_frequent_endpoints,
    estimate_frequent_endpoints,
)
from rinkhouse.plans.players.estimates import (
    ICE_TIME_QUANTILES,
    approx_distinct_players,
    approx_ice_time_quantiles,
)
from rinkhouse.plans.players.profiles import (
    PROFILE_MEASURES,
    player_role_clusters,
    similar_players,
)
from rinkhouse.session import overriding
from tests.support import run_duckdb_sql, stored_rows, to_sorted_tuples, write_tables


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_players_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT conference, date_trunc('month', game_date)::DATE AS month_start, count(*), count(DISTINCT player_id)
        FROM player_game_stats JOIN games USING (game_id) LEFT JOIN teams USING (team_id)
        WHERE player_id IS NOT NULL AND game_date IS NOT NULL
        GROUP BY GROUPING SETS ((conference, month_start), (conference))"""
    estimates = to_sorted_tuples(approx_distinct_players(spark, data_dir))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimates, to_sorted_tuples(run_duckdb_sql(exact_sql, data_dir)), strict=True
    ):
        assert group == exact_group
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = """
        SELECT season, position, list(time_on_ice_seconds ORDER BY time_on_ice_seconds)
        FROM player_game_stats JOIN games USING (game_id) LEFT JOIN players USING (player_id)
        WHERE status = 'final' AND season IS NOT NULL AND time_on_ice_seconds IS NOT NULL
        GROUP BY season, position"""
    estimates = to_sorted_tuples(approx_ice_time_quantiles(spark, data_dir))
    for actual, (season, position, values) in zip(
        estimates, to_sorted_tuples(run_duckdb_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == (season, position, len(values))
        for estimate, quantile in zip(
            actual[3:], ICE_TIME_QUANTILES.values(), strict=True
        ):
            rank_errors = (
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == estimate
            )
            assert min(rank_errors) <= 0.005 * len(values) + 1


def assert_frequent(estimates, counts, total):
    assert {
        name for name in counts if counts[name] >= 0.005 * total
    } <= estimates.keys()
    assert all(
        counts[name] >= 0.004 * total
        and abs(estimates[name] - counts[name]) <= 0.001 * total
        for name in estimates
    )


def test_finds_frequent_endpoints(spark, data_dir):
    counts = Counter(row["endpoint"] for row in stored_rows(data_dir, "api_responses"))
    assert_frequent(
        dict(to_sorted_tuples(approx_frequent_endpoints(spark, data_dir))),
        counts,
        counts.total(),
    )


def test_finds_frequent_endpoints_when_cardinality_exceeds_sketch_capacity(spark):
    endpoint_expr = """CASE WHEN id % 1000 < 5 THEN 'just' WHEN id % 1000 < 8 THEN 'not' WHEN id % 1000 < 341 THEN 'hot'
                       ELSE string(id) END"""
    calls_df = spark.range(0, 600_000, numPartitions=12).selectExpr(
        f"{endpoint_expr} AS endpoint"
    )
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.enabled": "false"},
    ):
        estimates = dict(to_sorted_tuples(estimate_frequent_endpoints(calls_df)))
    assert_frequent(
        estimates, Counter({"just": 3000, "not": 1800, "hot": 199_800}), 600_000
    )


def expected_profiles(data_dir):
    means_sql = f"""
        SELECT player_id, count(*), {", ".join(f"avg(coalesce({name}, 0))" for name in PROFILE_MEASURES)}
        FROM player_game_stats WHERE player_id IS NOT NULL AND time_on_ice_seconds BETWEEN 1 AND 7200
        GROUP BY player_id HAVING count(*) >= 10"""
    rows = to_sorted_tuples(run_duckdb_sql(means_sql, data_dir))
    vectors = np.array([row[2:] for row in rows])
    return [row[:2] for row in rows], (
        (vectors - vectors.mean(axis=0)) / vectors.std(axis=0) if rows else vectors
    )


def test_similar_players_has_high_nearest_neighbor_recall(spark, data_dir):
    players, vectors = expected_profiles(data_dir)
    index_by_player = {player: index for index, (player, _) in enumerate(players)}
    actual = to_sorted_tuples(similar_players(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (player, rank) for player in index_by_player for rank in range(1, 6)
    ]
    misses = 0
    for player, _, neighbor, distance in actual:
        distances = np.linalg.norm(vectors - vectors[index_by_player[player]], axis=1)
        assert neighbor != player and distance == pytest.approx(
            distances[index_by_player[neighbor]], abs=1e-9
        )
        misses += distance > np.sort(distances)[5] + 1e-9
    assert misses <= 0.02 * len(actual)


def test_role_clusters_are_compact_and_assign_players_to_nearest_centroid(
    spark, medium
):
    players, vectors = expected_profiles(medium)
    actual = to_sorted_tuples(player_role_clusters(spark, medium))
    assert [row[:2] for row in actual] == players
    roles = np.array([role for _, _, role in actual])
    assert set(roles) == set(range(6))
    squared_distances = np.array(
        [
            ((vectors - vectors[roles == role].mean(axis=0)) ** 2).sum(axis=1)
            for role in range(6)
        ]
    )
    assert np.mean(squared_distances.argmin(axis=0) == roles) >= 0.97
    assert squared_distances[roles, range(len(roles))].sum() <= 0.4 * (vectors**2).sum()


@pytest.mark.parametrize("count", [0, 1, 7])
def test_identical_profiles_share_a_cluster_and_have_zero_distance(
    spark, tmp_path, count
):
    stats_rows = [
        {"player_id": n, "time_on_ice_seconds": 900, "goals": game // 9}
        for n in range(count)
        for game in range(10)
    ]
    data_dir = write_tables(tmp_path, player_game_stats=stats_rows)
    assert to_sorted_tuples(player_role_clusters(spark, data_dir)) == [
        (n, 10, 0) for n in range(count)
    ]
    assert to_sorted_tuples(similar_players(spark, data_dir), "distance") == [
        (0,)
    ] * count * min(count - 1, 5)
