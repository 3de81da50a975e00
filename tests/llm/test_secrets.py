"""Tests for secret detection and redaction. All credentials are synthetic test data."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from rinkhouse.llm.corpus import read_corpus
from rinkhouse.llm.randomness import train_randomness_model
from rinkhouse.llm.secrets import (
    find_secrets,
    build_training_samples,
    redact,
    secret_spans,
)
from tests.llm.support import index_by_id, documents, read_texts
from tests.support import get_executed_plan, make_df, to_sorted_tuples

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def model(spark, small):
    return train_randomness_model(build_training_samples(read_corpus(spark, small)))


def shaped_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_spans(spark, texts, model) -> list[list[tuple]]:
    rows_by_id = index_by_id(find_secrets(documents(spark, texts), model))
    return [
        [tuple(span.values()) for span in rows_by_id[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]


def test_regex_matches_use_code_point_offsets(spark, model):
    rng = random.Random(1)
    parts = ["Token", "api_key", "paſſword", "=", ": ", "'", " ", "\n", "😀"]
    parts += ["AKIA", "Q7Q7Q7Q7", "0a1b2c3d4e5f", "abc"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [
        None,
        "secret=token: abcdefgh",
        "é " * 500_000 + "passwd=hunter22",
        ("f" * 24 + " ") * 5000,
    ]
    regex_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in detect_spans(spark, texts, model)
    ]
    assert regex_spans == list(map(shaped_spans, texts))
    assert {span[0] for doc_spans in regex_spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng, digits = random.Random(2), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + digits,
        string.ascii_lowercase + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = """internationalization getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
        /usr/share/documentation release-notes-2024-03-15 compute_average_temperature 4111111111111111
        ---------------------------- xxxxxxxxxxxxxxxxxxxxxxxx""".split()
    detections = detect_spans(
        spark, [f"é {token}." for token in keys + identifiers], model
    )
    assert detections[: len(keys)].count([("random", 2, 34)]) >= 0.95 * len(keys)
    assert [
        token for token, spans in zip(identifiers, detections[len(keys) :]) if spans
    ] == []


def test_model_scores_reflect_training_labels(spark):
    def train_and_score(samples):
        trained_model = train_randomness_model(
            make_df(spark, "token string, is_random boolean", samples)
        )
        return (
            spark.range(1)
            .select(*(trained_model.bits(lit(token)) for token in ("xyxy", "abab", "")))
            .first()
        )

    random_score, nonrandom_score, empty_score = train_and_score(
        [("xyxyxy", True), ("ababab", False), (None, True), ("abab", None), ("", True)]
        * 5
    )
    assert random_score > 5 > empty_score == 0 > -5 > nonrandom_score
    assert tuple(train_and_score([])) == (0, 0, 0)


def test_redaction_masks_overlapping_spans_once(spark, model):
    docs_df = documents(
        spark, [f"é token={'a1' * 14} and {'b2' * 12}", f"{'c3' * 12}!", "plain", None]
    )
    assert to_sorted_tuples(redact(docs_df, find_secrets(docs_df, model), "#")) == [
        (0, "é # and #"),
        (1, "#!"),
        (2, "plain"),
        (3, ""),
    ]


def test_job_on_sample_data_has_few_false_positives_and_no_python_udfs(spark, medium):
    result_df = secret_spans(spark, medium)
    rows_by_id = index_by_id(result_df)
    texts = read_texts(medium)
    false_positives = 0
    for doc_id, text in texts.items():
        spans = shaped_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        assert list(rows_by_id[doc_id].values())[1:5] == [
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        ]
        false_positives += rows_by_id[doc_id]["spans"] != serialized_spans
    assert false_positives <= 0.002 * len(texts)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
