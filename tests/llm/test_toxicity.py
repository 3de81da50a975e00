import random
from functools import cache
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from rinkhouse.llm.lexicon import Lexicon, NormalizedTexts, allowed_edits
from rinkhouse.llm.toxicity import TOXIC_SCORE, BASELINE_MODEL, score_toxicity
from rinkhouse.llm.toxicity_training import toxicity_scores, train_toxicity_model
from tests.llm.support import index_by_id, documents, generate_text
from tests.support import make_df, sample_dir, stored_rows


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


def score_texts(spark, texts, model=BASELINE_MODEL) -> list[float]:
    rows_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    return [rows_by_id[doc_id]["score"] for doc_id in range(len(texts))]


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé", min_size=3, max_size=11), min_size=1, max_size=6, unique=True
    ),
    st.randoms(),
)
def test_automaton_matches_brute_force_edit_distance(terms, rng):
    words = []
    for term in terms * 4:
        pos = rng.randrange(len(term))
        words.append(
            term[:pos]
            + "".join(rng.choices("abéx", k=rng.randint(1, 3)))
            + term[pos + rng.randint(0, 3) :]
        )
    expected = []
    for word_index, word in enumerate(words):
        distances = [
            (edit_distance(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        if matches := [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]:
            expected.append((word_index, *min(matches)[::-1]))
    assert Lexicon(terms).find(NormalizedTexts([" ".join(words).encode()])) == expected


# The insults in these tests are synthetic test data.
def test_detects_misspelled_and_obfuscated_insults(spark):
    abusive = [
        "You stupid idiot!",
        "you stuppid idoit",
        "what a w0rthl3ss l0ser",
        "ST*PID MORRON",
    ]
    abusive += ["so *disgustng*, scum"]
    benign = [
        "Come closer to the lower crown.",
        "An idiom for the crash",
        "a scam",
        "",
        None,
        "?!",
    ]
    scores = score_texts(spark, abusive + benign)
    assert (
        min(scores[: len(abusive)]) >= TOXIC_SCORE
        and 0 <= max(scores[len(abusive) :]) < 0.05
    )


def test_distinguishes_quotation_from_abuse(spark):
    mentions = [
        'The note read "you stupid idiot" and nothing else.',
        "Sie las „you stupid idiot“ vor.",
        "> you stupid idiot\nPlease mind your manners.",
        "The word idiot comes from Greek.",
        "You are not an idiot.",
    ]
    abusive = [
        '"Fine," you stupid idiot, "go on".',
        "It's true, you stupid idiot, isn't it?",
    ]
    scores = score_texts(spark, mentions + abusive)
    assert max(scores[: len(mentions)]) < TOXIC_SCORE <= min(scores[len(mentions) :])


def test_match_offsets_are_correct_in_very_long_texts(spark):
    prefix = generate_text(random.Random(1), 300_000)
    (hit,) = index_by_id(
        score_toxicity(documents(spark, ["é", f"{prefix} Moronn"], 1))
    )[1]["hits"]
    assert (hit["position"], hit["start"], hit["term"], hit["edits"]) == (
        300_000,
        len(prefix) + 1,
        "moron",
        1,
    )


def test_model_learns_unknown_language_terms_and_detects_misspellings(spark):
    rng = random.Random(2)
    insults = ["grobnitz", "schlumpfig", "dummkraut"]
    is_toxic = [doc_id % 5 == 0 for doc_id in range(200)]
    texts = [
        " ".join(
            [
                generate_text(rng, 40),
                *rng.choices(insults, k=3 * label),
                generate_text(rng, 40),
            ]
        )
        for label in is_toxic
    ]
    labels = [*enumerate(map(int, is_toxic)), (0, 0), (1, None), (None, 1), (999, 1)]
    model = train_toxicity_model(
        documents(spark, texts), make_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert model.weights.keys() - BASELINE_MODEL.weights.keys() == set(insults)
    exact_score, misspelled_score, benign_score = score_texts(
        spark, ["dummkraut grobnitz", "dumkraut grobniz shlumpfig", texts[1]], model
    )
    assert exact_score > misspelled_score >= TOXIC_SCORE > 0.1 > benign_score


def test_training_without_both_classes_returns_baseline_model(spark):
    for labels in ([], [(0, 0), (1, 0)]):
        labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
        assert (
            train_toxicity_model(documents(spark, ["fine", None]), labels_df)
            == BASELINE_MODEL
        )


def test_held_out_precision_and_recall_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    rows_by_id = index_by_id(toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in stored_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in labels if rows_by_id[label["doc_id"]]["predicted"]
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(toxic_ids) and len(
        toxic_ids & flagged_ids
    ) >= 0.97 * len(flagged_ids)
