"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, sort_array

from rinkhouse.llm.corpus import (
    EMPTY_SPANS,
    checkpoint,
    get_document_texts,
    merge_spans,
    read_corpus,
    exclude_documents,
)
from rinkhouse.llm.tasks import Columns, rows_to_columns, map_texts
from rinkhouse.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    ngram_hashes,
    sliding_window_argmin,
)
from rinkhouse.sources.tables import repartition_small_scan

# A selected n-gram, plus the context words on each side that share a window with it, ordered nearest first.
_FINGERPRINT_SCHEMA = "fingerprint bigint, span int, position bigint, gram binary, before array<binary>, after array<binary>"

_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 1 << 27


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, window_size: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find every match of `window_size` consecutive words between a document and a benchmark item (`item_id`, `text`).

    Returns (`doc_id`, `n_words`, `n_hit`, `spans`, `item_ids`), with the matches as half-open word ranges and the
    matched item IDs as sorted strings. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. An item shorter than `window_size` words must match in full.

    Both sides select the n-gram with the minimum hash in each window, so a shared window always yields a shared
    fingerprint. Candidates are joined on fingerprint, extended word by word in both directions, and kept if they
    reach the window length, so hash collisions can't cause false positives. A bitmap filter of at most 16 MB drops
    nearly all non-matching fingerprints before the shuffle, so the benchmark itself can be of any size.

    Null and empty texts have no words and never match. Items with a null ID contribute to spans but aren't listed,
    and duplicate items are listed once. Documents with a null ID are dropped, the rest are deduplicated by ID, and
    other columns are ignored. With an empty benchmark, every document is reported as uncontaminated.
    """
    if not 1 <= ngram_size <= window_size:
        raise ValueError("gram must be between 1 and window")
    item_fingerprints_df = checkpoint(
        _item_fingerprints(benchmark_df, window_size, ngram_size)
    )
    doc_fingerprints_df = checkpoint(
        _document_fingerprints(
            get_document_texts(docs), item_fingerprints_df, ngram_size
        )
    )
    item_fingerprints_df = item_fingerprints_df.selectExpr(
        "item_id",
        "fingerprint",
        "span",
        "gram",
        "before AS item_before",
        "after AS item_after",
    )
    matches_df = checkpoint(
        doc_fingerprints_df.join(
            item_fingerprints_df.distinct(), ["fingerprint", "span", "gram"]
        )
        .withColumn(
            "start",
            expr(f"position - {_common_prefix_length_sql('before', 'item_before')}"),
        )
        .withColumn(
            "end",
            expr(
                f"position + least(span, {ngram_size}) + {_common_prefix_length_sql('after', 'item_after')}"
            ),
        )
        .filter("end - start >= span")
        .select("doc_id", "item_id", "start", "end")
    )
    matched_items_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        doc_fingerprints_df.filter("n_words IS NOT NULL")
        .join(
            merge_spans(matches_df).join(matched_items_df, "doc_id"), "doc_id", "left"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0) AS n_hit",
            f"coalesce(spans, {EMPTY_SPANS}) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Build SQL for the length of the common prefix of two word arrays."""
    match_flags_sql = f"zip_with({left}, {right}, (a, b) -> (a = b) IS TRUE)"
    return f"(array_position(array_append({match_flags_sql}, false), false) - 1)"


def _item_fingerprints(
    benchmark_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def winnow_items(item_ids: pa.Array, texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        ids = item_ids.to_pylist()
        rows = []
        spans = np.minimum(words.counts, window_size)
        for span in np.unique(spans[spans > 0]).tolist():
            positions, fingerprints = _winnow(words, span, ngram_size)
            span_mask = spans[words.owners(positions)] == span
            rows += _build_fingerprint_rows(
                words,
                ids,
                span,
                ngram_size,
                positions[span_mask],
                fingerprints[span_mask],
            )
        return rows_to_columns(rows)

    items_df = benchmark_df.selectExpr(
        "CAST(item_id AS string) AS item_id", "CAST(text AS string) AS text"
    )
    return map_texts(items_df, winnow_items, f"item_id string, {_FINGERPRINT_SCHEMA}")


def _document_fingerprints(
    texts_df: DataFrame, item_fingerprints_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the fingerprints that may match the benchmark, plus one row per document holding only `n_words`."""
    counts_by_span = dict(item_fingerprints_df.groupBy("span").count().collect())
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints_df, sum(counts_by_span.values()))
    )

    def winnow_documents(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        ids = doc_ids.to_pylist()
        bitmap = broadcast_bitmap.value
        rows = [
            (doc_id, *[None] * 6, word_count)
            for doc_id, word_count in zip(ids, words.counts.tolist())
        ]
        for span in counts_by_span:
            positions, fingerprints = _winnow(words, span, ngram_size)
            is_candidate = (
                bitmap[(fingerprints >> 6) & (len(bitmap) - 1)] >> (fingerprints & 63)
            ) & 1 == 1
            rows += [
                (*row, None)
                for row in _build_fingerprint_rows(
                    words,
                    ids,
                    span,
                    ngram_size,
                    positions[is_candidate],
                    fingerprints[is_candidate],
                )
            ]
        return rows_to_columns(rows)

    return map_texts(
        texts_df,
        winnow_documents,
        f"doc_id bigint, {_FINGERPRINT_SCHEMA}, n_words bigint",
    )


def _build_bitmap_filter(
    item_fingerprints_df: DataFrame, fingerprint_count: int
) -> np.ndarray:
    """Build a power-of-two-sized int64 bitmap, setting the bit indexed by each fingerprint's low bits."""
    bitmap = np.zeros(
        min(
            _FILTER_BITS_PER_FINGERPRINT << fingerprint_count.bit_length(),
            _MAX_FILTER_BITS,
        )
        // 64,
        np.int64,
    )
    nonzero_cells = (
        item_fingerprints_df.groupBy(
            expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1} AS cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _winnow(
    words: TokenizedTexts, span: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash n-grams across each text's `span`-word sliding windows."""
    ngram_size = min(ngram_size, span)
    hashes = ngram_hashes(words.hashes, ngram_size)
    min_positions = sliding_window_argmin(hashes, span - ngram_size + 1)
    min_positions = min_positions[words.remaining()[: len(min_positions)] >= span]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, hashes[positions].view(np.int64)


def _build_fingerprint_rows(
    words: TokenizedTexts,
    ids: list,
    span: int,
    ngram_size: int,
    positions: np.ndarray,
    fingerprints: np.ndarray,
) -> Iterator[tuple]:
    ngram_size = min(ngram_size, span)
    context_size = span - ngram_size
    text_offsets = words.first.tolist()
    for pos, fingerprint, text_index in zip(
        positions.tolist(), fingerprints.tolist(), words.owners(positions).tolist()
    ):
        before = words.spelled(max(pos - context_size, text_offsets[text_index]), pos)[
            ::-1
        ]
        after = words.spelled(
            pos + ngram_size,
            min(pos + ngram_size + context_size, text_offsets[text_index + 1]),
        )
        yield ids[text_index], fingerprint, span, pos - text_offsets[
            text_index
        ], b" ".join(words.spelled(pos, pos + ngram_size)), before, after


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark_df, window_size, min(window_size, 6)).filter(
            "n_hit > 0"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words fall within ten-word benchmark matches and which items matched."""
    docs = repartition_small_scan(read_corpus(spark, data_dir))
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
