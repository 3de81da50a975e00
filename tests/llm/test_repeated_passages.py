import os.path
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rinkhouse.llm import suffix_runs
from rinkhouse.llm.repeated_passages import remove_repeats, repeated_passage_removal
from rinkhouse.llm.suffix_runs import decode_run, encode_run, merge_runs
from tests.llm.support import (
    index_by_id,
    documents,
    mutate_text,
    generate_text,
    positions_to_spans,
    read_texts,
)

KEYS = st.text("ab\0", max_size=6).map(str.encode)


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[pos : pos + length] for pos in range(len(content) - length + 1)]
        for content in contents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        start_spans = positions_to_spans(
            pos for pos, window in enumerate(doc_windows) if window_counts[window] > 1
        )
        removed = {
            pos
            for span in start_spans
            for pos in range(span["start"], span["end"] + length - 1)
        }
        results.append(
            (
                positions_to_spans(removed),
                bytes(byte for pos, byte in enumerate(content) if pos not in removed),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    rows_by_id = index_by_id(remove_repeats(documents(spark, texts), length, **options))
    assert [
        (rows_by_id[doc_id]["spans"], rows_by_id[doc_id]["kept"])
        for doc_id in sorted(rows_by_id)
    ] == brute_force_remove_repeats(texts, length)


def make_sorted_run(keys: list[bytes]):
    return decode_run(
        encode_run([(key, key[::-1], -7, pos) for pos, key in enumerate(sorted(keys))])
    )


@given(st.lists(st.lists(KEYS, min_size=1, max_size=8), max_size=7))
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(runs):
    merged = list(merge_runs([make_sorted_run(keys) for keys in runs]))
    keys = sorted(key for run in runs for key in run)
    assert [suffix[:3] for _, suffix in merged] == [
        (key, key[::-1], -7) for key in keys
    ]
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *keys])
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    match_lengths = []
    original_common_prefix = suffix_runs.common_prefix
    runs = [
        list(make_sorted_run([b"x" * 300 + rng.randbytes(3) for _ in range(50)]))
        for _ in range(9)
    ]

    def common_prefix_spy(a, b, known=0):
        match_lengths.append(original_common_prefix(a, b, known) - known)
        return match_lengths[-1] + known

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in merge_runs([iter(run) for run in runs]))
    assert sum(match_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in run
    )


def test_repeats_require_at_least_400_bytes_and_never_span_document_boundaries(spark):
    rng = random.Random(2)
    passages = {
        size: "".join(rng.choices("abcdefgh ", k=size))
        for size in (399, 400, 401, 550, 2000)
    }
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))}{delimiter}{passage}{delimiter}"
        for passage in passages.values()
        for delimiter in "12"
    ]
    full_text = generate_text(rng, 80)
    texts += [
        full_text,
        full_text[:250],
        full_text[250:],
        None,
        "",
        "short",
        "short",
        passages[400],
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(8, "abcé"), (16, "ab"), (45, "aaaaaaab")]
)
def test_dense_and_overlapping_repeats(spark, length, alphabet):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(40)]
    assert_matches_brute_force(
        spark, [*texts, "z" * length, "y" * (length + 1), "xyw" * length], length
    )


def test_pruning_frequent_near_duplicates_and_passage_boundaries_is_lossless(
    spark, as_if_large
):
    rng = random.Random(3)
    passage = generate_text(rng, 75)
    original = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(25)
    ]
    texts += [mutate_text(rng, original, rng.randint(0, 4)) for _ in range(25)]
    assert_matches_brute_force(spark, texts, 400, crowd=3)


def test_very_long_and_periodic_texts(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 100)
    long_text = f"{generate_text(rng, 100_000)}<{passage}>{generate_text(rng, 100_000)}[{passage}]"
    rows_by_id = index_by_id(
        remove_repeats(
            documents(
                spark, [long_text, "a" * 1_000_000, f"({'tick tock ' * 200_000})"]
            )
        )
    )
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(3)] == [
        long_text.replace(passage, "").encode(),
        b"",
        b"()",
    ]


def test_job_matches_brute_force_on_sample_data(spark, small):
    texts = read_texts(small)
    rows_by_id = index_by_id(repeated_passage_removal(spark, small))
    for (doc_id, text), (spans, deduplicated) in zip(
        texts.items(), brute_force_remove_repeats(list(texts.values()), 400)
    ):
        size = len(text.encode())
        assert tuple(rows_by_id[doc_id].values()) == (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
