"""Approximate nearest neighbour search for low-dimensional points."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkhouse.operators.keys import with_row_numbers
from rinkhouse.session import get_shuffle_partitions


def nearest_neighbors(
    points: DataFrame, dimensions: int, k: int, num_curves: int = 5, block: int = 512
) -> DataFrame:
    """Find the `k` nearest neighbours of each point (`id`, `vector`), excluding the point itself.

    Returns `id`, `neighbor_rank`, `neighbor_id` and `distance`. Coordinates should be standardised. Distances are
    exact and Euclidean, but the search is approximate unless there are fewer than `2 * block` points.

    Points are sorted along several Z-order curves, each with a different rotation (based on Zhang, Li and Jestes,
    2012), and each ordering is split into blocks that are searched independently. Neighbours separated on one curve
    are likely to share a block on another. Block size does not depend on data density, even with many identical
    points, so the cost is linear and evenly distributed.
    """
    point_count = points.count()
    num_blocks = max(point_count // block, 1)
    ordered_df = with_row_numbers(
        _assign_curve_cells(points, dimensions, num_curves),
        "position",
        ["curve", "cell", "id"],
        after=-1,
    )

    def find_block_neighbors(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        ids = pdf["id"].to_numpy()
        vectors = np.stack(pdf["vector"])
        squared_distances = sum(
            np.subtract.outer(axis, axis) ** 2 for axis in vectors.T
        )
        np.fill_diagonal(squared_distances, np.inf)
        results, row_indices = [], np.arange(len(ids))
        for _ in range(k):
            nearest = squared_distances.argmin(axis=1)
            distance = np.sqrt(squared_distances[row_indices, nearest])
            results.append(
                pd.DataFrame(
                    {"id": ids, "neighbor_id": ids[nearest], "distance": distance}
                )
            )
            squared_distances[row_indices, nearest] = np.inf
        neighbors = pd.concat(results)
        return neighbors[np.isfinite(neighbors["distance"])]

    return (
        ordered_df.withColumn(
            "block",
            expr(
                f"least((position - curve * {point_count}L) DIV {block}, {num_blocks - 1}L)"
            ),
        )
        .repartition(
            min(num_curves * num_blocks, get_shuffle_partitions(points.sparkSession)),
            "curve",
            "block",
        )
        .groupBy("curve", "block")
        .applyInPandas(
            find_block_neighbors, "id bigint, neighbor_id bigint, distance double"
        )
        .groupBy("id")
        .agg(
            expr(
                f"slice(sort_array(collect_set(struct(distance, neighbor_id))), 1, {k}) AS nearest"
            )
        )
        .selectExpr("id", "posexplode(nearest) AS (index, neighbor)")
        .selectExpr(
            "id",
            "index + 1 AS neighbor_rank",
            "neighbor.neighbor_id",
            "neighbor.distance",
        )
    )


def _assign_curve_cells(
    points: DataFrame, dimensions: int, num_curves: int
) -> DataFrame:
    """Return one row per point and `curve`, with the point's Z-order index on that curve as `cell`."""
    bits_per_axis = 62 // dimensions
    rng = np.random.default_rng(0)
    projections = []
    for _ in range(num_curves):
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        axis_exprs = [
            " + ".join(
                [
                    *(f"{weight:e} * vector[{i}]" for i, weight in enumerate(axis)),
                    f"{rng.normal() / 2:e}",
                ]
            )
            for axis in rotation
        ]
        projections.append(f"array({', '.join(axis_exprs)})")
    # atan maps an unbounded axis onto the grid without clamping all outliers to the same cell.
    grid_sql = f"transform(view, x -> bigint((atan(x / 2) / pi() + 0.5) * {2**bits_per_axis - 1}))"
    next_bits_sql = " + ".join(
        f"{2**axis} * bit_get(grid[{axis}], bit)" for axis in range(dimensions)
    )
    z_order_sql = f"aggregate(sequence({bits_per_axis - 1}, 0), 0L, (cell, bit) -> cell * {2**dimensions} + {next_bits_sql})"
    return (
        points.selectExpr(
            "id",
            "vector",
            f"posexplode(array({', '.join(projections)})) AS (curve, view)",
        )
        .selectExpr("id", "vector", "curve", f"{grid_sql} AS grid")
        .selectExpr("id", "vector", "curve", f"{z_order_sql} AS cell")
    )
