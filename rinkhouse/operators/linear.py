"""Solver for sparse linear systems on a graph, such as mutually dependent ratings."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from rinkhouse.operators.joins import join_edges, checkpoint_iterations
from rinkhouse.sources.scratch import materialize


def solve_fixed_point(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 5e-9,
    steps: int = 12,
    max_cycles: int = 1000,
) -> DataFrame:
    """Solve the system in which each node's value is its `constant` plus the weighted sum of its sources' values.

    `nodes` has `node` and `constant`; `edges` has `source`, `target` and `weight`. Fixed-point iteration must
    converge for these weights. Returns `node` and `value`, with every equation satisfied to within `tolerance`.

    Fixed-point iteration can take hundreds of passes, so this uses restarted GMRES (Saad and Schultz, 1986). Each
    cycle propagates the residual along the edges `steps` times in one query, stores each Krylov vector as a column,
    and takes the linear combination that minimises the residual. Only the inner products are collected.
    """
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    edges = materialize(
        edges.join(nodes.selectExpr("node AS source", "id"), "source")
        .join(nodes.selectExpr("node AS target", "id AS target_id"), "target")
        .selectExpr("id", "target_id", "weight", "false AS is_own")
        .union(nodes.selectExpr("id", "id", "0D", "true"))
    )
    edge_count = edges.count()
    state = nodes.selectExpr("id", "0D AS value", "double(constant) AS power_0")
    for _ in range(max_cycles):
        for step in range(steps):
            state = _with_next_power(join_edges(state, edges, "id", edge_count), step)
        state = checkpoint_iterations(state, edge_count)
        gram = _inner_products(state, steps + 1)
        update_weights, residual_weights = _solve_power_weights(gram)
        state = state.selectExpr(
            "id",
            f"value + {_linear_combination_sql(update_weights)} AS value",
            f"{_linear_combination_sql(residual_weights)} AS power_0",
        )
        # The second term allows for floating-point error in the inner products.
        if (
            residual_weights @ gram @ residual_weights
            + 1e-15 * (abs(residual_weights) @ abs(gram) @ abs(residual_weights))
            <= tolerance**2
        ):
            return nodes.join(state, "id").select("node", "value")
    raise ArithmeticError(f"no convergence within {max_cycles} cycles")


def _with_next_power(messages: DataFrame, step: int) -> DataFrame:
    """Sum the weighted messages per target node. Existing columns pass through self-loops to avoid a second join."""
    columns = ["value", *(f"power_{index}" for index in range(step + 1))]
    passthrough = (
        expr(f"sum({column}) FILTER (WHERE is_own) AS {column}") for column in columns
    )
    return messages.groupBy(expr("target_id AS id")).agg(
        *passthrough, expr(f"sum(weight * power_{step}) AS power_{step + 1}")
    )


def _inner_products(state: DataFrame, size: int) -> np.ndarray:
    index_pairs = list(combinations_with_replacement(range(size), 2))
    sums = state.selectExpr(
        *(f"sum(power_{row} * power_{column})" for row, column in index_pairs)
    ).first()
    gram = np.zeros((size, size))
    for (row, column), total in zip(index_pairs, sums):
        gram[row, column] = gram[column, row] = total or 0.0
    return gram


def _solve_power_weights(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Krylov vector weights for the solution update and the new residual, given the Gram matrix."""
    identity = np.eye(len(gram))
    # Adding Krylov vector i to the solution subtracts it from the residual and adds vector i + 1.
    hessenberg = identity[:, :-1] - identity[:, 1:]
    normal_matrix = hessenberg.T @ gram @ hessenberg
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    update_weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale),
            hessenberg.T @ gram[0] / scale,
            rcond=1e-14,
        )[0]
        / scale
    )
    residual_weights = identity[0] - hessenberg @ update_weights
    if residual_weights @ gram @ residual_weights > 0.99 * gram[0, 0]:
        # GMRES can stagnate on a highly asymmetric graph. Fall back to fixed-point iteration, which always converges.
        return np.ones_like(update_weights), identity[-1]
    return update_weights, residual_weights


def _linear_combination_sql(weights: np.ndarray) -> str:
    return (
        "("
        + " + ".join(
            f"{weight:.17e}D * power_{index}" for index, weight in enumerate(weights)
        )
        + ")"
    )
