import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rinkhouse.llm.license_templates import NOTICES
from rinkhouse.llm.licenses import find_licenses, license_mentions
from rinkhouse.llm.templates import TemplateAutomaton
from rinkhouse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm.support import index_by_id, documents, read_texts
from tests.support import to_sorted_tuples

# A synthetic template and the equivalent regex over its single-letter words.
TEMPLATE = (
    'a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>> <<var;name="x";match=".{0,2}">> c '
    '<<var;name="y";match="a|b b">>'
)
PATTERN = re.compile("a(bc?)?.{0,2}c(a|bb)")


def matches(templates: list[str], *texts: str) -> list[tuple]:
    return list(
        TemplateAutomaton(templates).find(
            TokenizedTexts([text.encode() for text in texts], ALPHANUMERIC_TABLE)
        )
    )


@given(st.lists(st.text("abcd", max_size=14), max_size=4))
def test_automaton_matches_equivalent_regex(texts):
    actual = matches([TEMPLATE], *map(" ".join, texts))
    assert {text_idx for text_idx, *_ in actual} == {
        i for i, text in enumerate(texts) if PATTERN.search(text)
    }
    assert all(
        PATTERN.fullmatch(texts[text_idx][start:end])
        for text_idx, _, start, end in actual
    )


def test_finds_overlapping_matches_and_single_word_templates():
    assert matches(["a a", "b"], "A, a-a b", "a") == [
        (0, 0, 0, 2),
        (0, 0, 1, 3),
        (0, 1, 3, 4),
    ]


@pytest.mark.parametrize(
    "template", ["", "a <<beginOptional>> b", "a <<endOptional>>", '<<var;match=".+">>']
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        TemplateAutomaton([template])


def test_allows_changes_to_variable_text_but_not_required_text():
    template = NOTICES[0][1]
    # The copyright holder and the altered wording are synthetic.
    text = re.sub(r'<<var;name="holder"[^>]*>>', "EXAMPLE LTD OR ITS AUTHORS", template)
    text = re.sub(
        r"<<beginOptional>>.*?<<endOptional>>",
        "",
        re.sub("<<var[^>]*>>", "non-infringement", text),
    )
    altered = [
        text.replace(*pair)
        for pair in [
            ("free of charge", "for a fee"),
            ("merge, ", ""),
            ("sell", "not sell"),
        ]
    ]
    assert [
        match[0]
        for match in matches(
            [template], text, text.replace("\n", "\n# ").upper(), *altered
        )
    ] == [0, 1]


def render_notice(label: str, holder: str) -> str:
    """Render the first notice for `label` with the given holder, omitting bullets and using each first alternative."""
    template = next(markup for name, markup in NOTICES if name == label)
    text = re.sub(r'<<var;name="holder"[^>]*>>', holder, template)
    return re.sub(
        "<<[^>]*>>", "", re.sub(r'<<var[^>]*match="(\w+)[^>]*>>', r"\1", text)
    )


@pytest.mark.parametrize("label", ["mit", "bsd-2-clause", "bsd-3-clause"])
@pytest.mark.parametrize("words", [0, 13, 5000])
def test_matches_copyright_holder_of_any_length(label, words):
    # The copyright holder is synthetic.
    actual = matches(
        [markup for _, markup in NOTICES], render_notice(label, "Example " * words)
    )
    assert [NOTICES[template_idx][0] for _, template_idx, *_ in actual] == [label]


@pytest.mark.parametrize("region", [".*", ".+"])
@given(st.lists(st.sampled_from(["a", "b", "c", "d" * 25]), max_size=12).map("".join))
def test_unbounded_wildcards_match_equivalent_regex(region, text):
    pattern = re.compile(f"a{region}bc{region}b")
    actual = matches(
        [f'a <<var;match="{region}">> b c <<var;match="{region}">> b'], " ".join(text)
    )
    assert bool(actual) == bool(pattern.search(text))
    assert all(pattern.fullmatch(text[start:end]) for *_, start, end in actual)


@pytest.mark.parametrize("label", ["mit", "bsd-2-clause", "bsd-3-clause"])
@pytest.mark.parametrize("words", [0, 30])
def test_holder_wildcard_does_not_consume_next_notice(label, words):
    # The copyright holder and the truncated notice are synthetic.
    complete = re.findall(r"\w+", render_notice(label, "Example " * words))
    truncated = complete[:-5]
    actual = matches(
        [markup for _, markup in NOTICES], " ".join(truncated + complete + complete)
    )
    starts = len(truncated), len(truncated) + len(complete)
    assert [(start, end) for *_, start, end in actual] == [
        (start, start + len(complete)) for start in starts
    ]


def test_labels_notices_at_any_position(spark):
    texts = [
        "word " * 500_000 + "Licensed under the Apache License, Version 2.0.",
        "under the GNU Lesser General Public Licence v2.1",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "a permit license, an Apache helicopter",
        None,
    ]
    result_df = find_licenses(documents(spark, texts))
    assert to_sorted_tuples(
        result_df,
        "doc_id",
        "labels",
        "score > 0.5 AND score < 1",
        "array_min(matches.start)",
    ) == [
        (0, ["apache", "apache-2.0"], True, 500_000),
        (1, ["lgpl-2.1"], True, 2),
        (2, ["all-rights-reserved", "cc-by-nc-4.0"], True, 2),
        (3, [], False, None),
        (4, [], False, None),
    ]


def test_job_matches_brute_force_on_sample_data(spark, medium):
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    actual = index_by_id(license_mentions(spark, medium))
    for doc_id, text in read_texts(medium).items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        labels_by_pos = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(b" ") + 1] == phrase.split()
        }
        expected = (
            len(words),
            len(labels_by_pos),
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
        )
        assert tuple(actual[doc_id].values())[1:6] == (
            *expected,
            ",".join(sorted(set(labels_by_pos.values()))),
        )
        assert set(labels_by_pos.values()) <= set(actual[doc_id]["labels"].split(","))
    assert any(row["labels"] != row["base_labels"] for row in actual.values())
