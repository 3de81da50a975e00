"""Best-fit decreasing packing of tokenized documents into training sequences (Ding et al., 2024)."""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rpad

from rinkhouse.llm.corpus import checkpoint, get_document_texts, read_corpus
from rinkhouse.llm.tasks import (
    Columns,
    rows_to_columns,
    kept_by_worker,
    map_groups,
    map_texts,
)
from rinkhouse.llm.tokens import Encoder
from rinkhouse.sources.tables import repartition_small_scan

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"

_ID_BYTES = 4
_CHUNK_BYTES = 3 << 20


class CapacitySegmentTree:
    """Max segment tree that indexes open sequences, with one leaf per remaining capacity.

    A leaf stores its capacity if any sequence has exactly that much left, and 0 otherwise. An internal node stores
    the maximum of its subtree, so a single descent finds the best fit regardless of how many sequences are open.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        if capacity:
            self._with_room[capacity].append(sequence_id)
            self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return (sequence id, remaining capacity), or None if none fits."""
        if self._tree[1] < max(length, 1):
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < max(length, 1))
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def pack_best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Apply best-fit bin packing to `lengths` in order, yielding (sequence id, offset) for each."""
    capacity_tree = CapacitySegmentTree(window)
    n_sequences = 0
    for length in lengths:
        if length > window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {window}"
            )
        sequence_id, capacity = capacity_tree.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        capacity_tree.add(sequence_id, capacity - length)
        yield sequence_id, window - capacity


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of `window` tokens plus a remainder.

    Returns (`doc_id`, `start`, `length`, `doc_tokens`, `ids`) per chunk, with `ids` as little-endian 32-bit integers.
    `tokenizer_path` must be readable from every executor. Set `by_word` if the tokenizer discards whitespace, so
    that each distinct word is tokenized only once.

    A null or empty text produces one chunk containing only `eos_id`. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def chunk_tokens(doc_id: int, tokens: np.ndarray) -> Iterator[tuple]:
        ids = tokens.astype("<u4").tobytes() + eos_bytes
        n_tokens = len(tokens) + 1
        for start in range(0, n_tokens, window):
            length = min(window, n_tokens - start)
            yield doc_id, start, length, n_tokens, ids[
                _ID_BYTES * start : _ID_BYTES * (start + length)
            ]

    def tokenize_batch(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        encoder = kept_by_worker(Encoder, tokenizer_path)
        encoded = encoder.encode_by_word(texts) if by_word else encoder.encode(texts)
        # The encoder's arrays grow with each batch, so the Arrow memory pool can't reuse their freed blocks.
        pa.default_memory_pool().release_unused()
        return rows_to_columns(
            chunk
            for pair in zip(doc_ids.to_pylist(), encoded)
            for chunk in chunk_tokens(*pair)
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(get_document_texts(docs), tokenize_batch, schema, _CHUNK_BYTES)


def pack(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pool_pieces: int = 20_000
) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a contiguous, zero-based `sequence_id` and an `offset` within it.

    Chunks are hash-partitioned into pools of about `pool_pieces`, and each pool is packed longest first. Each pool
    has the same length distribution as the corpus, so the overhead is about one partially filled sequence per pool.
    Ties are broken by `doc_id` and `start`, which makes the result independent of input partitioning. Only keys and
    lengths are shuffled to the packing tasks; the other columns are joined back afterwards. Existing `sequence_id`
    and `offset` columns are replaced.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    n_pools = chunks.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> Columns:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        assignments = rows_to_columns(pack_best_fit(pool["length"].to_pylist(), window))
        return [
            *(pool[name].to_numpy() for name in ("pool", "doc_id", "start")),
            *assignments,
        ]

    pooled_chunks = chunks.selectExpr(
        "doc_id", "start", "length", f"pmod(xxhash64(doc_id, start), {n_pools}) AS pool"
    )
    schema = "pool bigint, doc_id bigint, start bigint, sequence bigint, offset bigint"
    local_assignments = checkpoint(
        map_groups(pooled_chunks, ["pool"], pack_pool, schema)
    )
    n_sequences = F.max("sequence") + 1
    pool_offsets = local_assignments.groupBy("pool").agg(
        (F.sum(n_sequences).over(Window.orderBy("pool")) - n_sequences).alias("earlier")
    )
    global_assignments = local_assignments.join(pool_offsets, "pool").selectExpr(
        "doc_id", "start", "earlier + sequence AS sequence_id", "offset"
    )
    return chunks.join(global_assignments, ["doc_id", "start"])


def assemble_sequences(
    packed_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences: (`sequence_id`, `n_tokens`, `doc_ids`, `offsets`, `ids`).

    Sequences are padded to `window` tokens unless their length is a power of two, which can be batched as is.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    ids = expr("CAST(array_join(CAST(pieces.ids AS array<string>), '') AS binary)")
    n_bytes = expr(
        f"{_ID_BYTES} * int(IF(bit_count(n_tokens) = 1, n_tokens, {window}))"
    )
    padded_ids = rpad(ids, n_bytes, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    metadata_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return sequences.select(
        "sequence_id", "n_tokens", *metadata_columns, padded_ids.alias("ids")
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the word tokenizer and return the chunks with a checksum in place of their token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    chunks = tokenize_and_chunk(docs, path, by_word=True)
    return pack(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each chunk's sequence id and offset."""
    return packing_plan(repartition_small_scan(read_corpus(spark, data_dir)))
