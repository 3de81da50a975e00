"""Distributed stage of the Jaccard join: assign regions to tasks and split those too large for a single task."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, xxhash64

from rinkhouse.llm.corpus import beside_texts, checkpoint
from rinkhouse.llm.tasks import Columns, map_groups
from rinkhouse.llm.voronoi import NUM_PIVOTS, MAX_SPLIT_RATIO, Region
from rinkhouse.operators.joins import join_aggregate, union_all

# Task load per member: its listed shingle count, plus a fixed overhead that caps the number of small sets per task.
_MEMBER_LOAD_SQL = "(listed + 256)"
_PAIR_COUNT_SQL = "double(count_if(host)) * count(*)"
_MEMBER_SCHEMA = (
    "region bigint, doc_id bigint, listed int, typical double, host boolean"
)
_MEMBER_COLUMNS = [field.split()[0] for field in _MEMBER_SCHEMA.split(", ")]


@dataclass(frozen=True)
class RegionJoin:
    """Similarity join within each region. `sets` holds each document's `n_shingles` and `shingles`.

    Each member row records whether its document is a `host` of the `region`, its `listed` shingle count, and a
    `typical` score. Members with higher scores are more likely to be chosen as pivots.
    """

    sets: DataFrame
    threshold: Fraction
    task_load: int

    def roots(self, members: DataFrame) -> DataFrame:
        """Return (`doc_id`, `root`), where `root` is the minimum id in a task-local connected component."""
        regions, partial_roots = self._fitting(members, every_link=False)
        return union_all(
            [
                *partial_roots,
                self._in_tasks(
                    regions,
                    ["region"],
                    _find_local_components,
                    "doc_id bigint, root bigint",
                ),
            ]
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return the distinct similar pairs as (`doc_id`, `other_id`, `similarity`), with the smaller id first."""
        regions, _ = self._fitting(members, every_link=True)
        pairs = self._in_tasks(
            regions,
            ["region"],
            _list_similar_pairs,
            "doc_id bigint, other_id bigint, similarity double",
        )
        return pairs.distinct()

    def _fitting(
        self, members: DataFrame, every_link: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split regions until each fits in one task. Return the regions and the roots found while splitting."""
        bounded_regions, partial_roots = [], []
        size_aggs = expr(
            f"ceil(sum({_MEMBER_LOAD_SQL}) / {self.task_load}) AS blocks"
        ), expr(f"{_PAIR_COUNT_SQL} AS pairs")
        while True:
            members = checkpoint(members)
            oversized = checkpoint(
                members.groupBy("region").agg(*size_aggs).filter("blocks > 1")
            )
            if oversized.isEmpty():
                return (
                    union_all(
                        df.select("region", "doc_id", "host")
                        for df in [*bounded_regions, members]
                    ),
                    partial_roots,
                )
            bounded_regions.append(members.join(oversized, "region", "anti"))
            schema = f"{_MEMBER_SCHEMA}, candidate boolean, home int, cells array<int>, root bigint, central boolean"
            assigned = self._in_tasks(
                _split_into_blocks(members.join(oversized, "region")),
                ["region", "block"],
                _assign_cells,
                schema,
            )
            partial_roots.append(assigned.select("doc_id", "root"))
            members, unsplit = _split_regions(
                assigned.filter("NOT candidate"), oversized
            )
            bounded_regions.append(
                _tile_dense_regions(
                    unsplit.withColumn("central", col("central") & (not every_link)),
                    self.task_load,
                )
            )

    def _in_tasks(
        self, df: DataFrame, keys: list[str], func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        with_shingles = self.sets.select("doc_id", "n_shingles", "shingles").join(
            beside_texts(df), "doc_id"
        )
        return checkpoint(
            map_groups(
                with_shingles, keys, partial(func, threshold=self.threshold), schema
            )
        )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each oversized region into blocks, replicating a few hosts to every block as pivot candidates."""
    candidates = (
        members.filter("host")
        .groupBy(
            "region",
            "blocks",
            expr(f"pmod(xxhash64(doc_id, region), {NUM_PIVOTS}) AS lot"),
        )
        .agg(expr("max(struct(typical, doc_id, listed, host)) AS best"))
        .selectExpr(
            "region",
            "best.*",
            "explode(sequence(0, blocks - 1)) AS block",
            "true AS candidate",
        )
    )
    partitioned = members.selectExpr(
        *_MEMBER_COLUMNS,
        "pmod(xxhash64(doc_id), blocks) AS block",
        "false AS candidate",
    )
    return partitioned.unionByName(candidates)


def _assign_cells(block: pa.Table, threshold: Fraction) -> Columns:
    """Compute each member's cells, its root within the block, and whether it is connected to the first pivot.

    Pivot candidates are included in the output: they appear in every block, so their roots link components across blocks.
    """
    block = block.sort_by(
        [
            ("candidate", "descending"),
            ("typical", "descending"),
            ("doc_id", "ascending"),
        ]
    )
    region = _build_region(block, threshold)
    candidates = np.flatnonzero(block["candidate"].to_numpy())
    home_cells, cell_mask = region.cells(candidates)
    roots = _get_component_roots(block, region.components())
    new_columns = [
        home_cells,
        [np.flatnonzero(cells).tolist() for cells in cell_mask.T],
        roots,
        roots == roots[0],
    ]
    return [
        *(block[name].to_numpy() for name in (*_MEMBER_COLUMNS, "candidate")),
        *new_columns,
    ]


def _split_regions(
    assigned: DataFrame, oversized: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split regions into one new region per cell where that reduces the pair count enough.

    Return the members of the new regions and the members of the unsplit regions.
    """
    cell_members = assigned.withColumn("cell", explode("cells")).withColumn(
        "host", expr("host AND cell = home")
    )
    splittable = checkpoint(
        cell_members.groupBy("region", "cell")
        .agg(expr(f"{_PAIR_COUNT_SQL} AS cell_pairs"))
        .groupBy("region")
        .agg(F.sum("cell_pairs").alias("cell_pairs"))
        .join(oversized, "region")
        .filter(f"cell_pairs <= {MAX_SPLIT_RATIO} * pairs")
        .select("region")
    )
    subregions = cell_members.join(splittable, "region").withColumn(
        "region", xxhash64("region", "cell")
    )
    return subregions.select(*_MEMBER_COLUMNS), assigned.join(
        splittable, "region", "anti"
    )


def _tile_dense_regions(members: DataFrame, task_load: int) -> DataFrame:
    """Tile the remaining comparisons of regions too dense to split into new, task-sized regions.

    A dense region is mostly one cluster of near-duplicates, already connected through its first pivot. Every
    missing edge involves both a member outside that cluster and a host, so only the side with the smaller load
    (outside members or hosts) is compared against all members.
    """
    loads = members.groupBy("region").agg(
        expr(f"sum({_MEMBER_LOAD_SQL}) AS all_load"),
        expr(f"sum(IF(central, 0, {_MEMBER_LOAD_SQL})) AS outer_load"),
        expr(f"sum(IF(host, {_MEMBER_LOAD_SQL}, 0)) AS host_load"),
    )
    grids = loads.filter("outer_load > 0").selectExpr(
        "region",
        "outer_load <= host_load AS by_outer",
        f"ceil(least(outer_load, host_load) / {task_load}) AS height",
        f"ceil(all_load / {task_load}) AS width",
    )
    members = join_aggregate(members, grids, ["region"], "inner").withColumn(
        "lot", xxhash64("doc_id")
    )
    probe_side = members.filter("IF(by_outer, NOT central, host)").selectExpr(
        "region",
        "doc_id",
        "true AS host",
        "pmod(lot, height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    target_side = members.selectExpr(
        "region",
        "doc_id",
        "false AS host",
        "explode(sequence(0, height - 1)) AS y",
        "pmod(lot, width) AS x",
    )
    return probe_side.unionByName(target_side).selectExpr(
        "xxhash64(region, y, x) AS region", "doc_id", "host"
    )


def _find_local_components(members: pa.Table, threshold: Fraction) -> Columns:
    labels = _build_region(members, threshold).components()
    is_linked = np.bincount(labels)[labels] > 1
    return [
        members["doc_id"].to_numpy()[is_linked],
        _get_component_roots(members, labels)[is_linked],
    ]


def _list_similar_pairs(members: pa.Table, threshold: Fraction) -> Columns:
    ids, pairs = members["doc_id"].to_numpy(), []
    for host, neighbours, similarities in _build_region(members, threshold).links():
        low = np.minimum(ids[host], ids[neighbours])
        high = np.maximum(ids[host], ids[neighbours])
        pairs.append((low[low < high], high[low < high], similarities[low < high]))
    return list(map(np.concatenate, zip(*pairs)))


def _build_region(members: pa.Table, threshold: Fraction) -> Region:
    sizes = members["n_shingles"].to_numpy()
    hosts = members["host"].to_numpy()
    return Region(sizes, hosts, members["shingles"].combine_chunks(), threshold)


def _get_component_roots(members: pa.Table, labels: np.ndarray) -> np.ndarray:
    """Return the minimum `doc_id` in each member's connected component."""
    min_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, members["doc_id"].to_numpy())
    return min_ids[labels]
