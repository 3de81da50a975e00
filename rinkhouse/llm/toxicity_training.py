"""Train a toxicity model's lexicon, term weights and calibration from labelled documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    length,
    sort_array,
    struct,
    xxhash64,
)

from rinkhouse.llm.corpus import (
    beside_texts,
    checkpoint,
    get_document_texts,
    read_corpus,
)
from rinkhouse.llm.lexicon import Lexicon, NormalizedTexts
from rinkhouse.llm.tasks import Columns, map_texts
from rinkhouse.llm.toxicity import (
    TOXIC_SCORE,
    BASELINE_MODEL,
    ToxicityModel,
    features,
    score_toxicity,
)
from rinkhouse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, ngram_hashes
from rinkhouse.sources.tables import repartition_small_scan

_TERM_LENGTHS = (3, 40)
_CANDIDATES_PER_TERM = 10
_BENIGN_WORDS_PER_TERM = 25
_COUNTING_BYTES = 2 << 20
# Pseudo-count that smooths every estimate, so a word seen only twice carries little weight.
_PRIOR_DOCUMENTS = 1.5
_EXPLAINING_ROUNDS, _LEAST_EFFECT = 12, 0.1
_EDIT_DISCOUNT = 0.4
_COEFFICIENT_PRECISION = (0.02, 0.3, 0.3, 1.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Extend the baseline model using `labels` (`doc_id`, `toxic` as 0 or 1), in any languages they cover.

    Samples up to `max_examples` labelled documents by id hash and learns up to `max_terms` terms. Word counting
    is distributed; these two limits bound the data collected to the driver for fitting.

    Null labels and labels for unknown documents are ignored. Conflicting labels resolve to toxic.
    Returns the baseline model unless both classes have examples.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return BASELINE_MODEL
    base_rate = class_counts[True] / sum(class_counts.values())
    candidates = _find_candidate_terms(
        examples, base_rate, _CANDIDATES_PER_TERM * max_terms
    )
    terms = _with_variants(
        _select_terms_noisy_or(examples.filter("toxic"), candidates), list(candidates)
    )[:max_terms]
    model = replace(
        BASELINE_MODEL,
        weights=dict.fromkeys(sorted(terms), (0.0, 0.0, 0.0)) | BASELINE_MODEL.weights,
    )

    scored = checkpoint(
        score_toxicity(examples, model).join(
            examples.select("doc_id", "toxic"), "doc_id"
        )
    )
    benign_words = _find_benign_words(scored, _BENIGN_WORDS_PER_TERM * max_terms)
    filtered_hits = scored.select("doc_id", inline("hits")).join(
        benign_words, "word", "anti"
    )
    sorted_hits = sort_array(
        collect_list(struct("position", "term", "edits", "context"))
    )
    hits = filtered_hits.groupBy("doc_id").agg(sorted_hits.alias("hits"))
    train_rows = (
        scored.drop("hits", "score")
        .join(hits, "doc_id", "left")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    return _fit_model(
        replace(
            model,
            ordinary=model.ordinary | {row.word for row in benign_words.collect()},
        ),
        train_rows,
        base_rate,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would make all of their words look predictive."""

    def compute_minhash(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        doc_hashes = np.split(words.hashes, words.first[1:-1])
        return [
            doc_ids,
            np.array(
                [
                    ngram_hashes(hashes, min(len(hashes), 5)).min()
                    for hashes in doc_hashes
                ]
            ).view(np.int64),
        ]

    texts = get_document_texts(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(expr("bool_or(boolean(toxic)) AS toxic"))
        .filter("toxic IS NOT NULL")
    )
    sampled = beside_texts(
        doc_labels.join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    signatures = map_texts(
        texts.join(sampled, "doc_id", "semi"),
        compute_minhash,
        "doc_id bigint, signature bigint",
    )
    deduped = (
        signatures.join(sampled, "doc_id")
        .groupBy("signature", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return checkpoint(texts.join(beside_texts(deduped.drop("signature")), "doc_id"))


def _vocabularies(texts: list[bytes]) -> Iterator[set[str]]:
    return (set(NormalizedTexts([text]).folded.split()) for text in texts)


def _find_candidate_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> dict[str, int]:
    """Return the words most over-represented in toxic documents, mapped to their document frequencies."""

    def count_doc_frequencies(labels: pa.Array, texts: list[bytes]) -> Columns:
        doc_counts, toxic_counts = Counter(), Counter()
        for is_toxic, vocabulary in zip(labels.to_pylist(), _vocabularies(texts)):
            doc_counts.update(vocabulary)
            toxic_counts.update(vocabulary if is_toxic else ())
        return [
            list(doc_counts),
            list(doc_counts.values()),
            [toxic_counts.get(word, 0) for word in doc_counts],
        ]

    counts = map_texts(
        examples.select("toxic", "text"),
        count_doc_frequencies,
        "word string, n int, toxic int",
        _COUNTING_BYTES,
    )
    return dict(
        counts.filter(length("word").between(*_TERM_LENGTHS))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic >= 2 AND toxic / n >= {(1 + 2 * base_rate) / 3}")
        .orderBy(expr(f"(toxic - n * {base_rate}) / sqrt(n)").desc(), "word")
        .limit(limit)
        .select("word", "n")
        .collect()
    )


def _select_terms_noisy_or(
    toxic_docs: DataFrame, candidates: dict[str, int]
) -> list[str]:
    """Select the candidates needed to explain the toxic labels, strongest first.

    Fits a noisy-OR model by expectation maximisation: each word makes a document toxic with some probability. A
    rare word that only co-occurs with real insults is explained away, so its probability decays.
    """
    word_to_id = {word: word_id for word_id, word in enumerate(candidates)}

    def find_word_ids(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        return [
            doc_ids,
            [
                sorted(word_to_id[word] for word in vocab if word in word_to_id)
                for vocab in _vocabularies(texts)
            ],
        ]

    table = map_texts(
        toxic_docs.select("doc_id", "text"),
        find_word_ids,
        "doc_id bigint, words array<int>",
    ).toArrow()
    doc_words = table.sort_by("doc_id")["words"].combine_chunks()
    word_ids = doc_words.flatten().to_numpy()
    doc_indices = doc_words.value_parent_indices().to_numpy()
    smoothed_counts = np.array(list(candidates.values())) + _PRIOR_DOCUMENTS
    word_probs = np.bincount(word_ids, minlength=len(smoothed_counts)) / smoothed_counts
    for _ in range(_EXPLAINING_ROUNDS):
        doc_probs = 1 - 0.99 * np.exp(
            np.bincount(doc_indices, np.log1p(-word_probs[word_ids]))
        )
        word_probs = (
            np.bincount(
                word_ids,
                word_probs[word_ids] / doc_probs[doc_indices],
                len(smoothed_counts),
            )
            / smoothed_counts
        )
    return [
        word
        for neg_prob, word in sorted(zip(-word_probs, candidates))
        if -neg_prob >= _LEAST_EFFECT
    ]


def _with_variants(terms: list[str], candidates: list[str]) -> list[str]:
    """Return the terms followed by the candidates that fuzzy-match one, such as inflected forms."""
    matches = Lexicon(terms).find(NormalizedTexts([" ".join(candidates).encode()]))
    return list(
        dict.fromkeys([*terms, *(candidates[word_idx] for word_idx, _, _ in matches)])
    )


def _find_benign_words(scored: DataFrame, limit: int) -> DataFrame:
    """Find false-positive fuzzy matches: words that resemble a term but recur in non-toxic documents."""
    return checkpoint(
        scored.selectExpr(
            "toxic",
            "explode(array_distinct(filter(hits, hit -> hit.edits > 0).word)) AS word",
        )
        .groupBy("word")
        .agg(expr("count_if(NOT toxic) AS clean"), expr("count_if(toxic) AS abusive"))
        .filter("clean >= greatest(2, abusive)")
        .orderBy(desc("clean"), "word")
        .limit(limit)
        .select("word")
    )


def _fit_model(
    model: ToxicityModel, examples: list[dict], base_rate: float
) -> ToxicityModel:
    """Weight each (term, edit distance) pair by its toxic rate above the base rate, then calibrate the score."""
    doc_counts, toxic_counts = Counter(), Counter()
    for example in examples:
        hit_keys = {(hit["term"], hit["edits"]) for hit in example["hits"] or ()}
        doc_counts.update(hit_keys)
        toxic_counts.update(hit_keys if example["toxic"] else ())

    def estimate_weight(
        term: str, edits: int, left_out_label: bool | None = None
    ) -> float:
        prior = model.weights[term][edits] or (
            edits and estimate_weight(term, 0) * _EDIT_DISCOUNT**edits
        )
        n_docs = doc_counts[term, edits] - (left_out_label is not None)
        n_toxic = toxic_counts[term, edits] - bool(left_out_label)
        excess = max(n_toxic - n_docs * base_rate, 0) / (1 - base_rate)
        return (excess**2 / max(n_docs, 1) + prior * _PRIOR_DOCUMENTS) / (
            n_docs + _PRIOR_DOCUMENTS
        )

    def leave_one_out_features(example: dict) -> tuple[float, ...]:
        """Compute the example's features using weights estimated without it."""
        hits = example["hits"] or ()
        weights = [
            hit["context"]
            * estimate_weight(hit["term"], hit["edits"], example["toxic"])
            for hit in hits
        ]
        return features(example["n_words"], [hit["position"] for hit in hits], weights)

    inputs = np.array(list(map(leave_one_out_features, examples)))
    labels = np.array([row["toxic"] for row in examples])
    weights = {
        term: tuple(estimate_weight(term, edits) for edits in range(3))
        for term in model.weights
    }
    return replace(
        model,
        weights=weights,
        coefficients=_fit_logistic_regression(inputs, labels, model.coefficients),
    )


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit with damped Newton steps. A Gaussian prior prevents divergence on small or separable training sets."""
    precision = np.diag(_COEFFICIENT_PRECISION)
    coefficients = np.zeros(len(prior))
    for _ in range(60):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefficients / 2)
        gradient = inputs.T @ (probs - labels) + precision @ (coefficients - prior)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + precision
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())


def is_held_out() -> Column:
    """Return a predicate that selects the third of the documents held out for evaluation."""
    return expr("crc32(binary(string(doc_id))) % 3 = 1")


def train_model_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model on the labels in `data_dir`, excluding the held-out split."""
    return train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = repartition_small_scan(read_corpus(spark, data_dir))
    scored = score_toxicity(docs, train_model_from_labels(spark, docs, data_dir))
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
