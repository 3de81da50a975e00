from random import Random

import numpy as np
import pytest

from rinkhouse.operators import joins
from rinkhouse.operators.components import connected_components
from rinkhouse.operators.linear import solve_fixed_point
from tests.support import make_df, to_sorted_tuples


def test_connected_components_of_chain_star_and_isolated_pair(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1200)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    nodes_by_component = {}
    for node, component in to_sorted_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-1, *range(1000, 1200)],
        list(range(300)),
        [500, 501],
    ]


def solve(spark, constants, weights, **options):
    nodes_df = make_df(spark, "node int, constant double", enumerate(constants))
    edges = [
        (source, target, weight)
        for (target, source), weight in np.ndenumerate(weights)
        if weight
    ]
    solution_df = solve_fixed_point(
        nodes_df,
        make_df(spark, "source int, target int, weight double", edges),
        **options
    )
    return [value for _, value in to_sorted_tuples(solution_df)]


def funnel(size):
    """Build a weight matrix in which most nodes point to the head of a chain.

    The matrix is highly asymmetric, so solvers that assume symmetry converge slowly.
    """
    weights = np.zeros((size, size))
    weights[0, 25:] = 0.85
    weights[range(1, 25), range(24)] = 0.85
    return weights


@pytest.mark.parametrize(
    "weights",
    [
        np.zeros((3, 3)),
        np.array([[0, 0.999], [0.999, 0]]),
        np.random.default_rng(0).dirichlet([0.1] * 30, 30) * 0.95,
        funnel(400),
    ],
    ids=["unlinked", "nearly singular", "random", "funnel"],
)
def test_fixed_point_matches_dense_solver(spark, weights):
    constants = np.linspace(1, 2, len(weights))
    expected = np.linalg.solve(np.eye(len(weights)) - weights, constants)
    assert solve(spark, constants, weights) == pytest.approx(expected, rel=1e-9)


def test_zero_constants_give_zero_solution(spark):
    assert solve(spark, [0.0, 0.0], np.full((2, 2), 0.4)) == [0, 0]


def test_solver_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        solve(spark, np.ones(40), funnel(40), max_cycles=1)


def test_solver_handles_edges_exceeding_broadcast_limit(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert solve(spark, [1.0, 2.0], np.array([[0.5, 0.25], [0, 0]])) == pytest.approx(
        [3, 2]
    )
