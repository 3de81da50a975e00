"""Connected components of a graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rinkhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with the ID of its connected `component`.

    Self-loops are ignored. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to
    the node with the lowest hash among itself and its neighbours, and nodes with the same label are merged. The
    graph shrinks by a constant factor per iteration regardless of topology, so even a long chain needs only
    O(log n) iterations. Adjacency lists are never collected.
    """
    mappings = []
    for seed in count():
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component"))
        )
        mappings.append(mapping)
        edges = _remap_column(_remap_column(edges, "a", mapping), "b", mapping)

    # Compose the mappings from last (smallest) to first to keep the total cost linear. A label dropped in one
    # iteration cannot be reused by another component, because a label is always a node of its own component.
    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        labels = _remap_column(mapping, "component", labels)
    return labels


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _name")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_name", column))
        .select(*df.columns)
    )
