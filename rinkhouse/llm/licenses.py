"""License detection in documents by template matching."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, expr, sort_array

from rinkhouse.llm.corpus import get_document_texts, read_corpus
from rinkhouse.llm.license_templates import MENTIONS, NOTICES
from rinkhouse.llm.tasks import Columns, map_texts
from rinkhouse.llm.templates import TemplateAutomaton
from rinkhouse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from rinkhouse.sources.tables import repartition_small_scan

_MATCH_SCHEMA = "struct<label: string, template: int, start: bigint, end: bigint>"
# Match length, in words, that scores 0.5.
_HALF_SCORE_WORDS = 4


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = MENTIONS + NOTICES
) -> DataFrame:
    """Match each document against (label, markup) templates.

    Returns (`doc_id`, `n_words`, `matches`, `labels`, `score`). Each match holds a label, a template index and a
    half-open word range; matches from different templates may overlap. `labels` is deduplicated and sorted. The
    score is 0 if nothing matches and approaches 1 as the longest match grows.

    Null and empty texts have no words or matches. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored. Empty input returns an empty DataFrame.
    """
    labels = [label for label, _ in templates]
    automaton = TemplateAutomaton([markup for _, markup in templates])

    def match_batch(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        tokenized = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        matches = [[] for _ in texts]
        for text_index, template_index, start, end in automaton.find(tokenized):
            matches[text_index].append(
                (labels[template_index], template_index, start, end)
            )
        return [doc_ids, tokenized.counts, matches]

    max_match_length = expr(
        "coalesce(array_max(transform(matches, m -> m.end - m.start)), 0)"
    )
    return map_texts(
        get_document_texts(docs),
        match_batch,
        f"doc_id bigint, n_words bigint, matches array<{_MATCH_SCHEMA}>",
    ).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": max_match_length / (max_match_length + _HALF_SCORE_WORDS),
        }
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license family mentions, their positions, and all matched license labels."""
    matches = find_licenses(repartition_small_scan(read_corpus(spark, data_dir)))
    return matches.withColumn(
        "base", expr(f"filter(matches, m -> m.template < {len(MENTIONS)})")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
