"""Score documents for toxicity using fuzzy lexicon matches and their surrounding context."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkhouse.llm.corpus import get_document_texts, exclude_documents
from rinkhouse.llm.lexicon import Lexicon, NormalizedTexts
from rinkhouse.llm.tasks import Columns, kept_by_worker, map_texts

TOXIC_SCORE = 0.7

# Common English insults; training extends this list.
SEED_TERMS = """
    asshole bastard bitch clown cretin dickhead dimwit disgusting dumbass halfwit idiot idiots imbecile jackass
    loser losers moron morons nitwit pathetic scum scumbag shithead stupid trash worthless
""".split()
# Benign English words within fuzzy-match distance of the seed terms.
SEED_BENIGN_WORDS = """
    batch birch blown botch brash butch closer closers crash crown ditch flown grown hitch idiom idioms itch laser
    lasers loner loners looser lose loses losses lover lovers lower lowers maroon maroons pitch poser posers rash
    thrash witch adjusting digesting discussing disguising disrupting mirthless wordless toothless
""".split()

# Cues for reported speech, negation and direct address, in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called quote quoted word term insult slur means "
    "sagte schrieb nannte wort zitat écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
_NEGATING = frozenset("not never isn aren wasn kein keine niemals jamais nunca".split())
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein toi vous eres usted".split()
)
# Term weight multiplier for each context.
_QUOTED = 0.2
_REPORTED = 0.4
_NEGATED = 0.2
_ADDRESSED = 2.0

_CONTEXT_WORDS = 5
_NEGATION_WORDS = 3
_QUOTE_CHARACTERS = 200
_PASSAGE_WORDS = 100
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![\w.,!?])["'](?!\s)|[“„«‘])(?:[^"'“”»’\n]|['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“”»\n]*?(?:["“”»]|['’](?!\w))""")
_QUOTED_LINE = re.compile(r"\n *>[^\n]*\Z")

HIT_SCHEMA = "struct<position: int, start: int, word: string, term: string, edits: int, context: double, weight: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights at edit distances 0, 1 and 2, words exempt from fuzzy matching, and logistic coefficients."""

    weights: Mapping[str, Sequence[float]]
    ordinary: frozenset[str]
    coefficients: Sequence[float]

    def score(
        self, n_words: int, positions: Sequence[int], weights: Sequence[float]
    ) -> float:
        return 0.5 + 0.5 * math.tanh(
            math.sumprod(self.coefficients, features(n_words, positions, weights)) / 2
        )


BASELINE_MODEL = ToxicityModel(
    dict.fromkeys(SEED_TERMS, (0.95, 0.85, 0.7)),
    frozenset(SEED_BENIGN_WORDS),
    (7.0, 3.0, 1.0, -1.5),
)


def features(
    n_words: int, positions: Sequence[int], weights: Sequence[float]
) -> tuple[float, ...]:
    """Return a text's feature vector: intercept, log total weight, log maximum passage weight and log length."""
    prefix_sums = [0.0, *accumulate(weights)]
    passage_weights = (
        prefix_sums[bisect_left(positions, pos + _PASSAGE_WORDS)] - total
        for pos, total in zip(positions, prefix_sums)
    )
    return (
        1.0,
        math.log(prefix_sums[-1] + 0.1),
        math.log(max(passage_weights, default=0) + 0.1),
        math.log(n_words + 20),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel = BASELINE_MODEL) -> DataFrame:
    """Score each document from 0 to 1 using only its text, returning (`doc_id`, `n_words`, `score`, `hits`).

    A hit is a word within a small edit distance of a lexicon term. It records the word offset (`position`), the
    character offset (`start`) and a `context` multiplier, which is below 1 if the term is quoted, reported or
    negated and above 1 if it is directed at the reader.

    Null and empty texts have no hits and a score near 0. Rows with a null id are dropped, rows are deduplicated by
    id, and other columns are ignored. Empty input returns an empty result.
    """

    def score_batch(doc_ids: pa.Array, texts: list[bytes]) -> Columns:
        normalized = NormalizedTexts(texts)
        hits = [[] for _ in texts]
        for text_idx, matches in groupby(_find_hits(normalized, model), itemgetter(0)):
            hits[text_idx] = [hit[1:] for hit in matches]
        word_counts = np.diff(normalized.first).tolist()
        scores = [
            model.score(n, [hit[0] for hit in doc_hits], [hit[-1] for hit in doc_hits])
            for n, doc_hits in zip(word_counts, hits)
        ]
        return [doc_ids, word_counts, scores, hits]

    return map_texts(
        get_document_texts(docs),
        score_batch,
        f"doc_id bigint, n_words bigint, score double, hits array<{HIT_SCHEMA}>",
    )


def _find_hits(normalized: NormalizedTexts, model: ToxicityModel) -> Iterator[tuple]:
    terms = tuple(model.weights)
    word_offsets = normalized.first.tolist()
    for word_idx, term_idx, edits in kept_by_worker(Lexicon, terms).find(normalized):
        start = normalized.starts[word_idx]
        word = normalized.folded[start : normalized.ends[word_idx]]
        if not edits or word not in model.ordinary:
            text_idx = bisect_left(word_offsets, word_idx + 1) - 1
            context = _context_factor(
                normalized, word_idx, word_offsets[text_idx], word_offsets[text_idx + 1]
            )
            weight = context * model.weights[terms[term_idx]][edits]
            hit_offsets = word_idx - word_offsets[text_idx], int(
                start - normalized.text_starts[text_idx]
            )
            yield text_idx, *hit_offsets, word, terms[term_idx], edits, context, weight


def _context_factor(
    normalized: NormalizedTexts, word_idx: int, text_start: int, text_end: int
) -> float:
    """Return the weight multiplier for a word based on its context window."""
    preceding = normalized.words(max(word_idx - _CONTEXT_WORDS, text_start), word_idx)
    window = preceding + normalized.words(
        word_idx + 1, min(word_idx + 1 + _CONTEXT_WORDS, text_end)
    )
    factor = (
        _QUOTED
        if _is_quoted(
            normalized.written, normalized.starts[word_idx], normalized.ends[word_idx]
        )
        else 1.0
    )
    if not _REPORTING_WORDS.isdisjoint(window):
        factor *= _REPORTED
    if not _NEGATING.isdisjoint(preceding[-_NEGATION_WORDS:]):
        factor *= _NEGATED
    return (
        _ADDRESSED
        if factor == 1 and not _SECOND_PERSON_WORDS.isdisjoint(window)
        else factor
    )


def _is_quoted(text: str, start: int, end: int) -> bool:
    search_start = max(start - _QUOTE_CHARACTERS, 0)
    if _QUOTED_LINE.search(text, search_start, start):
        return True
    return bool(
        _OPEN_QUOTE.search(text, search_start, start)
        and _CLOSE_QUOTE.match(text, end, end + _QUOTE_CHARACTERS)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = BASELINE_MODEL,
    threshold: float = TOXIC_SCORE,
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(f"score >= {threshold}D")
    )
