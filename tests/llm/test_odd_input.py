"""Test how all operators and pipeline stages handle nulls, duplicate rows, column name conflicts and empty tables."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rinkhouse.llm.decontamination import find_contamination
from rinkhouse.llm.exact_copies import find_copies
from rinkhouse.llm.licenses import find_licenses
from rinkhouse.llm.near_copies import find_near_copies
from rinkhouse.llm.packing import packing_plan
from rinkhouse.llm.randomness import train_randomness_model
from rinkhouse.llm.repeated_passages import remove_repeats
from rinkhouse.llm.secrets import find_secrets, build_training_samples
from rinkhouse.llm.toxicity import score_toxicity
from tests.llm.support import documents, generate_text
from tests.support import make_df, to_sorted_tuples

TEXTS = [generate_text(random.Random(1), 200), "", "", "b c"]
CONFLICTING_COLUMNS = "count best score spans hits kept keep_id content length start offset root toxic hex n_words ids".split()

OPERATORS = {
    "repeats": remove_repeats,
    "toxicity": score_toxicity,
    "copies": find_copies,
    "packing": packing_plan,
    "licenses": find_licenses,
    "near copies": find_near_copies,
    "contamination": lambda docs_df: find_contamination(
        docs_df, docs_df.sparkSession.sql("SELECT 1 item_id, 'c' text, 2 span")
    ),
    "secrets": lambda docs_df: find_secrets(
        docs_df, train_randomness_model(build_training_samples(docs_df, 50))
    ),
}


@pytest.fixture
def odd_docs(spark):
    """Return `TEXTS` as documents with a duplicate row, a null text, an ID with two texts, a null ID and extra columns."""
    rows = [
        (0, TEXTS[0]),
        (0, TEXTS[0]),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "b c"),
        (None, TEXTS[0]),
    ]
    docs_df = make_df(spark, "doc_id int, text string", rows).withColumn(
        "a.b", lit(None).cast("string")
    )
    return docs_df.select(
        *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS), "*"
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_dirty_input_gives_same_result_as_clean_input(spark, odd_docs, operator):
    actual = to_sorted_tuples(operator(odd_docs))
    assert [row[0] for row in actual] == [0, 1, 2, 3] and actual == to_sorted_tuples(
        operator(documents(spark, TEXTS))
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_no_rows(odd_docs, operator):
    assert to_sorted_tuples(operator(odd_docs.limit(0))) == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_columns_and_deduplicate_rows(
    spark, small, odd_docs, name, stage
):
    filtered_df = stage(spark, odd_docs, small)
    expected = [
        (0, TEXTS[0]),
        (1, None),
        *([] if name == "exact_dedup" else [(2, "")]),
        (3, "b c"),
    ]
    assert filtered_df.dtypes == odd_docs.dtypes
    assert to_sorted_tuples(filtered_df) == [
        (*["theirs"] * len(CONFLICTING_COLUMNS), *row, None) for row in expected
    ]
    assert to_sorted_tuples(stage(spark, odd_docs.limit(0), small)) == []
