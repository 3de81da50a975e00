"""Exact substring deduplication using a distributed, sparse suffix array.

A *window* is any `length` consecutive bytes of a document. Its *anchor* is the position of its minimizer, the
smallest eight-byte hash. The anchor depends only on content, so equal windows are anchored at the same offset and
share the `core` bytes starting there. Consecutive windows usually share an anchor and form a *segment*. It is
therefore enough to sort one suffix per segment, about one in 150, and extend matches between sorted neighbours to
the left as well:

1. Suffixes whose core fingerprint is unique are filtered out, so their bytes are never shuffled.
2. Each task sorts its remaining suffixes into runs, one per bucket of cores, and front-codes them for the shuffle.
3. Each bucket's runs are merged with a loser tree, yielding its suffix array and longest common prefix (LCP) lengths.
4. Two suffixes match if their LCP plus the matching bytes before them total at least `length`.

Hashes are only used to select and partition suffixes. Every match is verified on the bytes, so the result is exact.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_64_intdigest

from rinkhouse.llm.corpus import (
    EMPTY_SPANS,
    beside_texts,
    checkpoint,
    get_document_texts,
    merge_spans,
    read_corpus,
)
from rinkhouse.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from rinkhouse.llm.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
    map_texts,
)
from rinkhouse.llm.words import GOLDEN_RATIO, sliding_uint64_view, sliding_window_argmin
from rinkhouse.operators.joins import join_aggregate, union_all
from rinkhouse.session import get_shuffle_partitions
from rinkhouse.sources.tables import repartition_small_scan

_HASHED_BYTES = 8
_WINDOWS_PER_STEP = 1 << 16
_SORT_BYTES = 32 << 20
_BUCKET_BYTES = 16 << 20
_NARROWING_FACTOR = 8
# Sentinel core length marking a row that holds resolved spans instead of a run.
_RESOLVED = 0


def find_repeated_spans(
    docs: DataFrame, length: int = 400, crowd: int = 20_000
) -> DataFrame:
    """Return (`doc_id`, `spans`): the byte ranges covered by any `length`-byte substring that occurs more than once.

    All occurrences count, including overlapping ones within a document, but none crosses a document boundary. Spans
    are maximal, half-open and sorted, and documents without repeats are omitted. To limit skew, no task compares
    more than `crowd` distinct segments with each other, however frequent a passage is.

    Null and short texts have no repeats, and exact duplicates of a long enough text are fully covered. Rows with a
    null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input gives empty output.
    """
    if length < _HASHED_BYTES:
        raise ValueError(f"length must be at least {_HASHED_BYTES}")
    texts = get_document_texts(docs)
    core = max(length // 4, _HASHED_BYTES)
    schema = "doc_id bigint, start int, size int, anchor int, fingerprint bigint, periodic_until int"
    segments = checkpoint(
        map_texts(
            texts, partial(_split_into_segments, length=length, core=core), schema
        )
    )
    candidates = checkpoint(_with_segment_bytes(texts, segments, crowd))

    estimated_bytes = candidates.count() * (2 * length - core)
    num_buckets = max(
        2 * get_shuffle_partitions(docs.sparkSession), estimated_bytes // _BUCKET_BYTES
    )
    bucketed = _split_hot_cores(candidates, length, core, crowd).selectExpr(
        "core",
        f"pmod(xxhash64(substring(body, anchor + 1, core)), {num_buckets})",
        "doc_id",
        "start",
        "anchor",
        "body",
    )
    runs = map_batches(
        bucketed.toDF("core", "bucket", *bucketed.columns[2:]),
        _build_sorted_runs,
        "core int, bucket bigint, run binary",
    )
    matched_spans = map_groups(
        runs,
        ["core", "bucket"],
        partial(_merge_bucket_runs, length=length),
        "doc_id bigint, start int, end int",
    )
    periodic_spans = segments.filter("periodic_until > 0").selectExpr(
        "doc_id", "start", "periodic_until AS end"
    )
    return merge_spans(matched_spans.unionByName(periodic_spans))


def remove_repeats(
    docs: DataFrame, length: int = 400, crowd: int = 20_000
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, returning (`doc_id`, `n_bytes`, `spans`, `kept`) per document.

    `kept` is binary because a span boundary may fall inside a multi-byte character.
    """
    gaps_template = "zip_with(array_prepend(spans.end, 0), array_append(spans.start, n_bytes), (a, b) -> {})"
    fragments_sql = gaps_template.format(
        "CAST(substring(content, int(a + 1), int(b - a)) AS string)"
    )
    return (
        get_document_texts(docs)
        .selectExpr("doc_id", "binary(text) AS content")
        .join(
            beside_texts(find_repeated_spans(docs, length, crowd), "1 + size(spans)"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "content",
            "bigint(length(content)) AS n_bytes",
            f"coalesce(spans, {EMPTY_SPANS}) AS spans",
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"binary(array_join({fragments_sql}, '')) AS kept",
        )
    )


def _split_into_segments(
    doc_ids: pa.Array, texts: list[bytes], length: int, core: int
) -> Columns:
    """Split texts into segments, collapsing consecutive identical segments in periodic text into the first one."""
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    num_windows = len(data) - length + 1
    chunks = [
        _find_anchored_segments(data, bounds, offset, length, core)
        for offset in range(0, num_windows, _WINDOWS_PER_STEP)
    ]
    if not chunks:
        return []
    doc_index, start, end, anchor, fingerprint, periodic_until = map(
        np.concatenate, zip(*chunks)
    )
    periodic_until = np.where(
        periodic_until > end, periodic_until - bounds[doc_index], 0
    )
    return [
        doc_ids.to_numpy()[doc_index],
        start - bounds[doc_index],
        end - start,
        anchor - start,
        fingerprint,
        periodic_until,
    ]


def _find_anchored_segments(
    data: bytes, bounds: np.ndarray, offset: int, length: int, core: int
) -> tuple[np.ndarray, ...]:
    """Return the segments for up to `_WINDOWS_PER_STEP` windows of the concatenated texts, starting at `offset`."""
    stop = min(offset + _WINDOWS_PER_STEP, len(data) - length + 1)
    anchors = sliding_window_argmin(
        sliding_uint64_view(data)[offset : stop + length - core] * GOLDEN_RATIO,
        length - core + 1,
    )
    split_points = np.concatenate(
        [
            [offset],
            offset + 1 + np.flatnonzero(anchors[1:] != anchors[:-1]),
            bounds,
            bounds - length + 1,
        ]
    )
    start = np.unique(split_points[(offset <= split_points) & (split_points < stop)])
    end = np.append(start[1:], stop) + length - 1
    doc_index = np.searchsorted(bounds, start, "right") - 1
    within_text = end <= bounds[doc_index + 1]
    doc_index = doc_index[within_text]
    start = start[within_text]
    end = end[within_text]
    anchor = offset + anchors[start - offset]
    fingerprint = np.array(
        [xxh3_64_intdigest(data[a : a + core]) for a in anchor.tolist()], np.uint64
    ).view(np.int64)

    is_new = np.ones(len(start) + 1, bool)
    starts = start.tolist()
    ends = end.tolist()
    for i in np.flatnonzero(
        (fingerprint[1:] == fingerprint[:-1]) & (doc_index[1:] == doc_index[:-1])
    ).tolist():
        is_new[i + 1] = data[starts[i] : ends[i]] != data[starts[i + 1] : ends[i + 1]]
    group_starts = np.flatnonzero(is_new)
    first_copy = group_starts[:-1]
    last_copy = group_starts[1:] - 1
    return (
        doc_index[first_copy],
        start[first_copy],
        end[first_copy],
        anchor[first_copy],
        fingerprint[first_copy],
        end[last_copy],
    )


def _with_segment_bytes(texts: DataFrame, segments: DataFrame, crowd: int) -> DataFrame:
    """Attach bytes to segments whose core fingerprint repeats, flagging those where it occurs more than `crowd` times."""
    repeated_fingerprints = segments.groupBy("fingerprint").count().filter("count > 1")
    candidates_by_doc = checkpoint(
        join_aggregate(segments, repeated_fingerprints, ["fingerprint"], "inner")
        .groupBy("doc_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(start, size, anchor, count > {crowd} AS crowded))) AS wanted"
            )
        )
    )
    segment_sql = "struct(s.start, s.anchor, s.crowded, substring(content, s.start + 1, s.size) AS body)"
    candidate_texts = texts.join(
        beside_texts(candidates_by_doc.select("doc_id")), "doc_id", "semi"
    )
    contents = candidate_texts.selectExpr("doc_id", "binary(text) AS content")
    return contents.join(candidates_by_doc, "doc_id").selectExpr(
        "doc_id", f"inline(transform(wanted, s -> {segment_sql}))"
    )


def _split_hot_cores(
    segments: DataFrame, length: int, core: int, crowd: int
) -> DataFrame:
    """Assign each segment a `core` length at which at most `crowd` distinct segments share its core.

    The boundary of a very frequent passage produces a different segment in every document, creating a hot key. These
    segments are split into narrower ones with longer cores, down to a single window each in the worst case.
    """
    levels = [segments.filter("NOT crowded").withColumn("core", lit(core))]
    segments = segments.filter("crowded")
    while not segments.isEmpty():
        keyed = segments.drop("crowded").withColumn(
            "key", expr(f"xxhash64(substring(body, anchor + 1, {core}))")
        )
        hot_key_flags = keyed.groupBy("key").agg(
            expr(f"count(DISTINCT xxhash64(anchor, body)) > {crowd} AS crowded")
        )
        flagged = checkpoint(
            join_aggregate(
                keyed, hot_key_flags.filter(f"crowded AND {core} < {length}"), ["key"]
            )
        )
        levels.append(flagged.filter("crowded IS NULL").withColumn("core", lit(core)))
        width = math.ceil((length - core + 1) / _NARROWING_FACTOR)
        segments = _reanchor_segments(flagged.filter("crowded"), length, width)
        core = length - width + 1
    return union_all(levels)


def _reanchor_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split each segment into groups of `width` windows, counting back from the anchor, and re-anchor each group."""
    return (
        segments.withColumn("moved", expr(f"explode(sequence(anchor, 0, -{width}))"))
        .selectExpr(
            "*",
            f"greatest(moved - {width} + 1, 0) AS first",
            f"least(moved, length(body) - {length}) AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "doc_id",
            "start + first AS start",
            "moved - first AS anchor",
            f"substring(body, first + 1, last - first + {length}) AS body",
        )
    )


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sort a partition's segments into runs, flushing at `_SORT_BYTES` to bound memory use."""
    buckets, buffered_bytes = defaultdict(list), 0
    for batch in batches:
        for core, bucket, doc_id, start, anchor, body in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            buckets[core, bucket].append(
                (body[anchor:], body[:anchor][::-1], doc_id, start + anchor)
            )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SORT_BYTES:
            yield rows_to_columns(_runs(buckets))
            buckets, buffered_bytes = defaultdict(list), 0
    yield rows_to_columns(_runs(buckets))


def _runs(
    buckets: dict[tuple[int, int], list[Suffix]],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield one deduplicated run per bucket.

    Identical segments match in full, so their spans are resolved here and only one copy is shuffled.
    """
    resolved_spans = []
    for (core, bucket), suffixes in buckets.items():
        distinct = []
        for (key, left_context), (first, *duplicates) in groupby(
            sorted(suffixes), itemgetter(0, 1)
        ):
            distinct.append(first)
            if duplicates:
                resolved_spans += [
                    (doc_id, pos - len(left_context), pos + len(key))
                    for _, _, doc_id, pos in (first, *duplicates)
                ]
        yield core, bucket, encode_run(distinct)
    if resolved_spans:
        encoded_spans = np.array(resolved_spans, "<i8").tobytes()
        yield _RESOLVED, xxh3_64_intdigest(encoded_spans) >> 1, encoded_spans


def _merge_bucket_runs(bucket: pa.Table, length: int) -> Columns:
    core = bucket["core"][0].as_py()
    runs = bucket["run"].to_pylist()
    if core == _RESOLVED:
        return list(np.frombuffer(b"".join(runs), "<i8").reshape(-1, 3).T)
    return rows_to_columns(
        _repeated_spans(merge_runs([decode_run(run) for run in runs]), core, length)
    )


def _repeated_spans(
    suffix_array: Run, core: int, length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield repeated spans by traversing the LCP intervals bottom-up, keeping each sorted by left context.

    Within an interval, a suffix's longest left match is with a neighbour in that order, so only suffixes that
    become adjacent when two intervals merge need comparing. The smaller interval is always merged into the larger.
    """
    intervals, match_extents = [], {}

    def merge_intervals(larger: list, smaller: list, right: int) -> list:
        for entry in smaller:
            index = bisect(larger, entry)
            for neighbour in larger[max(index - 1, 0) : index + 1]:
                left = common_prefix(entry[0], neighbour[0])
                if left + right >= length:
                    for location in (entry[1], neighbour[1]):
                        old_left, old_right = match_extents.get(location, (0, 0))
                        match_extents[location] = max(old_left, left), max(
                            old_right, right
                        )
            larger.insert(index, entry)
        return larger

    for lcp, (_, left_context, doc_id, position) in chain(
        suffix_array, [(0, (b"", b"", 0, 0))]
    ):
        while len(intervals) > 1 and intervals[-1][0] >= lcp:
            depth, upper = intervals.pop()
            outer_depth, lower = intervals.pop()
            intervals.append(
                (
                    outer_depth,
                    merge_intervals(
                        *sorted((lower, upper), key=len, reverse=True), depth
                    ),
                )
            )
        if lcp < core:
            yield from (
                (doc, pos - left, pos + right)
                for (doc, pos), (left, right) in match_extents.items()
            )
            intervals.clear()
            match_extents.clear()
        intervals.append((lcp, [(left_context, (doc_id, position))]))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated passages of at least 400 bytes, and a digest of the remaining text."""
    return remove_repeats(
        repartition_small_scan(read_corpus(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
