import random
import re
from importlib.resources import files

import pytest

from rinkhouse.llm.decontamination import benchmark_contamination, find_contamination
from tests.llm.support import (
    index_by_id,
    run_corpus_sql,
    documents,
    generate_text,
    positions_to_spans,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        span_length = min(window, len(item_words))
        windows = {
            tuple(item_words[pos : pos + span_length])
            for pos in range(len(item_words) - span_length + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + span_length]) in windows:
                hit_positions.update(range(pos, pos + span_length))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        positions_to_spans(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (10, 1), (7, 7)])
def test_finds_all_shared_windows_in_repetitive_text(spark, as_if_large, window, gram):
    rng = random.Random(gram)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (i, make_text(num_words))
        for i, num_words in enumerate([5, 6, 7, 9, 10, 11, 14, 20, 30, 30, 40, 0])
    ]
    items += [
        items[9],
        (None, make_text(12)),
        (99, None),
        (100, "Solo!"),
        (100, "two words"),
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(50)] + [
        None,
        "",
        "solo",
        "two",
        "words",
        "É solo two-words",
    ]
    actual = index_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, items), window, gram
        )
    )
    assert [tuple(actual[doc_id].values())[1:] for doc_id in sorted(actual)] == [
        brute_force_contamination(text, items, window) for text in texts
    ]


def test_flags_ten_word_overlap_at_end_of_long_text_but_not_shorter_overlaps(spark):
    item_words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join([generate_text(random.Random(1), 300_000), *item_words[5:15]]),
        " ".join(item_words[5:14]),
        " ".join(item_words[14:20]),
    ]
    result_df = find_contamination(
        documents(spark, texts, 1), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert to_sorted_tuples(result_df, "doc_id", "n_hit", "spans.start") == [
        (0, 10, [300_000]),
        (1, 0, []),
        (2, 0, []),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert to_sorted_tuples(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(0, 2, 0, [], [])]


def test_job_matches_reference_sql(spark, medium):
    sql = (files("rinkhouse.llm") / "benchmark_contamination.sql").read_text()
    assert_same_rows(
        benchmark_contamination(spark, medium).toArrow(), run_corpus_sql(sql, medium)
    )
