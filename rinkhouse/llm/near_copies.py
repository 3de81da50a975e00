"""Near-duplicate detection by an exact Jaccard similarity join on word shingles, run recursively in a metric space.

Unrelated documents are all at distance 1 from each other, so pivot-based pruning only works among related ones.
The join therefore starts with a blocking step: one region per leader document, containing every set that shares
one of its rarest shingles. Pivots then partition each region into Voronoi cells, and sets near a boundary are
replicated across it. Cells are joined recursively: in further rounds of tasks while they are large, and within a
single task once they fit.

When clustering, tasks emit only connectivity rather than every similar pair. Shingles are compared by their 64-bit
hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, explode, expr
from xxhash import xxh3_128_digest

from rinkhouse.llm.corpus import (
    beside_texts,
    checkpoint,
    get_document_texts,
    read_corpus,
    exclude_documents,
)
from rinkhouse.llm.region_join import RegionJoin
from rinkhouse.llm.tasks import Columns, rows_to_columns, map_batches, map_texts
from rinkhouse.llm.words import WHITESPACE_TABLE, TokenizedTexts, ngram_hashes
from rinkhouse.operators.components import connected_components
from rinkhouse.operators.joins import join_aggregate, union_all
from rinkhouse.sources.tables import repartition_small_scan

# Add one extra probe per this many shingles, so that a single shared line isn't enough to pass the prefix filter.
_PROBE_MARGIN = 16
# Task load of one edge between two components, measured in shingles.
_BRIDGE_LOAD = 100


def find_near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, task_load: int = 1_000_000
) -> DataFrame:
    """Transitively cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns (`doc_id`, `n_shingles`, `component_id`), where `component_id` is the smallest id in the cluster. Text is
    split on ASCII whitespace, with A-Z lowercased. A shingle is `words` consecutive words, or the whole text if it is
    shorter. Each task holds a small multiple of `task_load` shingles, regardless of cluster size.

    The threshold is inclusive. A text without words has an empty set and matches nothing, not even another empty
    set. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    classes, regions, region_join = _prepare_similarity_join(
        docs, words, threshold, task_load
    )
    roots = _resolve_component_roots(
        region_join.roots(regions), task_load
    ).withColumnRenamed("doc_id", "class_id")
    return classes.join(roots, "class_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(root, class_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, task_load: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Run the same similarity join as `find_near_copies`, but return individual pairs instead of clusters.

    Returns each document's `class_id` (the smallest id with an identical shingle set) and every similar pair of class
    ids as (`doc_id`, `other_id`, `similarity`). The number of pairs grows quadratically with cluster size.
    """
    classes, regions, region_join = _prepare_similarity_join(
        docs, words, threshold, task_load
    )
    return classes, region_join.links(regions)


def _prepare_similarity_join(
    docs: DataFrame, words: int, threshold: float, task_load: int
) -> tuple[DataFrame, DataFrame, RegionJoin]:
    """Return the equivalence classes of identical shingle sets, their initial regions, and the join to run on them."""
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if words < 1 or not 0 < min_similarity <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    texts = get_document_texts(docs)
    isolated = checkpoint(_find_isolated_documents(texts, words, min_similarity))
    candidates = texts.join(
        beside_texts(texts.select("doc_id").join(isolated, "doc_id", "anti")),
        "doc_id",
        "semi",
    )
    schema = "doc_id bigint, digest binary, n_shingles bigint, shingles array<bigint>"
    shingle_sets = checkpoint(
        map_texts(candidates, partial(_build_shingle_set_columns, words=words), schema)
    )

    class_ids = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    classes = checkpoint(
        join_aggregate(shingle_sets, class_ids, ["digest"]).select(
            "doc_id", "n_shingles", "class_id"
        )
    )
    distinct_sets = shingle_sets.join(
        beside_texts(classes.filter("doc_id = class_id").select("doc_id")),
        "doc_id",
        "semi",
    )
    sorted_sets = checkpoint(_sort_shingles_by_frequency(distinct_sets, min_similarity))
    classes = union_all([classes, isolated]).withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    return (
        classes,
        _assign_initial_regions(sorted_sets),
        RegionJoin(sorted_sets, min_similarity, task_load),
    )


def _shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    tokenized = TokenizedTexts(texts, WHITESPACE_TABLE)
    shingles = ngram_hashes(tokenized.hashes, size).view(np.int64)
    for start, n_words in zip(tokenized.first.tolist(), tokenized.counts.tolist()):
        if n_words < size:
            yield ngram_hashes(
                tokenized.hashes[start : start + n_words], max(n_words, 1)
            ).view(np.int64)
        else:
            sorted_hashes = np.sort(shingles[start : start + n_words - size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def _find_isolated_documents(
    texts: DataFrame, words: int, min_similarity: Fraction
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`) for documents ruled out by prefix filtering. This prunes most of a corpus.

    Similar sets share at least `min_overlap` shingles, so their `k` lowest shared hashes are among the lowest
    `size - min_overlap + k` hashes of each set (its probes). A matching set has at least `min_overlap` shingles,
    which gives a lower bound on its probe margin. A set with more than `max_unique_probes` unshared probes
    therefore can't have a match.
    """

    def extract_probes(doc_ids: pa.Array, batch_texts: list[bytes]) -> Columns:
        rows = []
        for doc_id, shingles in zip(
            doc_ids.to_pylist(), _shingle_sets(batch_texts, words)
        ):
            size = len(shingles)
            rows.append(
                (
                    doc_id,
                    size,
                    shingles[
                        : int(size * (1 - min_similarity)) + 1 + size // _PROBE_MARGIN
                    ],
                )
            )
        return rows_to_columns(rows)

    min_overlap = _min_overlap_sql(min_similarity)
    max_unique_probes = f"n_shingles - {min_overlap} + n_shingles DIV {_PROBE_MARGIN} - {min_overlap} DIV {_PROBE_MARGIN}"
    return (
        map_texts(
            texts,
            extract_probes,
            "doc_id bigint, n_shingles bigint, probes array<bigint>",
        )
        .select("doc_id", "n_shingles", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
            count("*").alias("sets"),
        )
        .filter("sets = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(f"count > {max_unique_probes}")
        .drop("count")
    )


def _min_overlap_sql(ratio: Fraction) -> str:
    """Return a SQL expression for `ceil(n_shingles * ratio)` in integer arithmetic."""
    return f"((n_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _build_shingle_set_columns(
    doc_ids: pa.Array, texts: list[bytes], words: int
) -> Columns:
    shingle_sets = list(_shingle_sets(texts, words))
    return [
        doc_ids,
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
        list(map(len, shingle_sets)),
        shingle_sets,
    ]


def _sort_shingles_by_frequency(
    shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep each set's shared `shingles`, sort them by ascending document frequency, and add prefix lengths.

    The rarest shingle common to two similar sets is within the first `reach` shingles of the larger set (the probing
    prefix) and the first `host_reach` of the smaller (the indexing prefix). See Xiao et al., 2008.
    """

    def prefix_length_sql(ratio: Fraction) -> str:
        return f"int(size(shingles) - {_min_overlap_sql(ratio)} + 1)"

    shingles = shingle_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    return (
        join_aggregate(shingles, shared_shingles, ["shingle"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(
            expr("sort_array(collect_list(struct(count, shingle))).shingle AS shingles")
        )
        .selectExpr(
            "*",
            f"{prefix_length_sql(min_similarity)} AS reach",
            f"{prefix_length_sql(2 * min_similarity / (1 + min_similarity))} AS host_reach",
        )
        .filter("reach > 0")
    )


def _assign_initial_regions(sorted_sets: DataFrame) -> DataFrame:
    """Assign each set to the region of each prefix shingle's leader, so that near duplicates share a region.

    A shingle's leader is chosen from the sets that have it in their indexing prefix (`host`).
    """
    prefix_shingles = sorted_sets.selectExpr(
        "doc_id",
        "host_reach",
        "size(shingles) AS listed",
        "size(shingles) / n_shingles AS typical",
        "posexplode(slice(shingles, 1, reach)) AS (rank, shingle)",
    ).withColumn("host", expr("rank < host_reach"))
    leaders = (
        prefix_shingles.groupBy("shingle")
        .agg(
            expr(
                "max_by(doc_id, struct(typical, doc_id)) FILTER (WHERE host) AS region"
            ),
            count("*").alias("n"),
        )
        .filter("n > 1 AND region IS NOT NULL")
    )
    members = join_aggregate(prefix_shingles, leaders, ["shingle"], "inner").groupBy(
        "region", "doc_id", "listed", "typical"
    )
    return members.agg(bool_or("host").alias("host"))


def _resolve_component_roots(local_roots: DataFrame, task_load: int) -> DataFrame:
    """Resolve task-local (`doc_id`, `root`) assignments to the smallest id in each connected component.

    Roots that different tasks assigned to the same document form the edges left to merge. If the edges fit within
    `task_load`, run union-find in a single task; otherwise use distributed graph contraction.
    """
    min_roots = checkpoint(
        local_roots.groupBy("doc_id").agg(F.min("root").alias("node"))
    )
    edges = (
        local_roots.join(min_roots, "doc_id")
        .filter("root <> node")
        .selectExpr("root AS a", "node AS b")
    )
    edges = checkpoint(edges.distinct())
    if edges.count() * _BRIDGE_LOAD <= task_load:
        roots = map_batches(edges.coalesce(1), _union_find, "node bigint, root bigint")
    else:
        labels = checkpoint(connected_components(edges))
        roots = join_aggregate(
            labels,
            labels.groupBy("component").agg(F.min("node").alias("root")),
            ["component"],
        )
    return min_roots.join(roots, "node", "left").selectExpr(
        "doc_id", "coalesce(root, node) AS root"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    yield [list(parents), list(map(find_root, parents))]


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each `find_near_copies` cluster, preserving all columns."""
    return exclude_documents(
        docs, find_near_copies(docs, words, threshold).filter("doc_id <> component_id")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a similarity threshold of 0.85."""
    return find_near_copies(
        repartition_small_scan(read_corpus(spark, data_dir)), words=4, threshold=0.85
    )
