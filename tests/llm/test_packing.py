import os
import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rinkhouse.llm import tokens
from rinkhouse.llm.packing import (
    WORD_TOKENIZER,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack,
    packed_pieces,
)
from rinkhouse.llm.tasks import kept_by_worker
from tests.llm.support import documents, generate_text, read_texts
from tests.support import to_sorted_tuples

FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    " ",
    "́",
    "'s",
    "Σ",
    "İ",
    "12",
    "<|endoftext|>",
    "e",
    "...",
    "漢",
    "\0",
]
FRAGMENT = (
    st.sampled_from(FRAGMENTS)
    | st.text(max_size=3)
    | st.from_regex(" [A-Za-zª-ſ]+[.,!]? ", fullmatch=True)
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_picks_sequence_with_smallest_sufficient_capacity(case):
    window, lengths = case
    capacities = []
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        assert (
            capacities[sequence_id]
            == window - offset
            == min(capacity for capacity in capacities if capacity >= length)
        )
        capacities[sequence_id] -= length


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENT).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer_path, texts):
    encoder = kept_by_worker(tokens.Encoder, tokenizer_path)
    utf8_texts = [text.encode() for text in texts]
    assert list(map(list, encoder.encode_by_word(utf8_texts))) == list(
        map(list, encoder.encode(utf8_texts))
    )


def test_word_cache_eviction_preserves_token_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    rng = random.Random(1)
    encoder = tokens.Encoder(tokenizer_path)
    for _ in range(4):
        texts = [generate_text(rng, 3000).encode(), b""]
        assert list(map(list, encoder.encode_by_word(texts))) == list(
            map(list, encoder.encode(texts))
        )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_path, as_if_large
):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 127,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(80)),
    ]
    packed_df = pack(
        tokenize_and_chunk(documents(spark, texts), tokenizer_path, window=64),
        window=64,
        pool_pieces=400,
    )
    sequences = {
        row["sequence_id"]: row
        for row in assemble_sequences(packed_df, window=64, pad_id=7)
        .toArrow()
        .to_pylist()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    unpacked_ids = [[] for _ in texts]
    for doc_id, _, sequence_id, offset, length in to_sorted_tuples(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        unpacked_ids[doc_id] += np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            offset : offset + length
        ].tolist()
    assert unpacked_ids == token_ids(tokenizer_path, texts)
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 64 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [7] * padding
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 5 AS length", "'stale' AS offset"
    )
    assert to_sorted_tuples(pack(chunks_df, 16, 100)) == to_sorted_tuples(
        pack(chunks_df.repartition(7), 16, 100)
    )


def test_job_packs_all_sample_tokens_with_high_utilization(
    spark, medium, tokenizer_path
):
    texts = read_texts(medium)
    packed_counts = defaultdict(int)
    sequences = defaultdict(list)
    expected_ids = dict(zip(texts, token_ids(tokenizer_path, texts.values())))
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in to_sorted_tuples(packed_pieces(spark, medium)):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(expected_ids[doc_id]))
        assert checksum == crc32(
            np.array(expected_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert sum(packed_counts.values()) >= 0.99 * 4096 * len(sequences)
