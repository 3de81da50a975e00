from importlib.resources import files

from rinkhouse.llm import exact_copies
from rinkhouse.llm.exact_copies import exact_copy_groups, find_copies
from tests.llm.support import run_corpus_sql, documents
from tests.support import assert_same_rows, to_sorted_tuples


def test_normalizes_only_ascii_whitespace_runs(spark, as_if_large):
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\nb",
        "a  b",
        " a b",
        "\ta b",
        "a b",
        "A b",
        None,
        "",
        " ",
    ]
    keep_ids = [0, 0, 0, 0, 4, 4, 6, 7, 8, 8, 10]
    sizes = [4, 4, 4, 4, 2, 2, 1, 1, 2, 2, 1]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(zip(keep_ids, sizes))
    ]
    assert to_sorted_tuples(find_copies(documents(spark, texts))) == expected


def test_rereads_only_candidates_with_matching_length_and_prefix(spark, monkeypatch):
    long_text = "x" * 2_000_000
    reread_ids = []
    original_fn = exact_copies.beside_texts
    monkeypatch.setattr(
        exact_copies,
        "beside_texts",
        lambda df: reread_ids.extend(to_sorted_tuples(df)) or original_fn(df),
    )
    result_df = find_copies(
        documents(
            spark,
            [
                f"{long_text}a",
                f"{long_text}b",
                f"{long_text}a",
                f"a{long_text}",
                long_text,
            ],
        )
    )
    assert to_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 4),
    ]
    assert reread_ids == [(0,), (1,), (2,)]


def test_job_matches_reference_sql(spark, medium):
    sql = (files("rinkhouse.llm") / "exact_copy_groups.sql").read_text()
    assert_same_rows(
        exact_copy_groups(spark, medium).toArrow(), run_corpus_sql(sql, medium)
    )
