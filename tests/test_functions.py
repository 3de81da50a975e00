import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, isnotnull, struct

from rinkhouse.functions import documents
from rinkhouse.functions.clock import seconds_between, timestamp
from rinkhouse.functions.conversions import cast_json_value, cast_string
from rinkhouse.functions.http import call_error, request_url
from rinkhouse.functions.names import normalize_name
from rinkhouse.functions.oversized import parse_oversized_json
from rinkhouse.operators.records import (
    HAS_DOCUMENT,
    canonical_text,
    with_parsed_document,
)
from tests.support import INVALID, exact_json, make_df


def evaluate(spark, column, texts):
    """Evaluate a column expression for each input, available as `text` (raw) and `document` (parsed JSON)."""
    df = with_parsed_document(
        make_df(spark, "n int, text string", enumerate(texts)), "text"
    )
    return [value for _, value in sorted(df.select("n", column).collect())]


def check(spark, column, expected):
    assert dict(zip(expected, evaluate(spark, column, expected))) == expected


def test_valid_json_requires_exactly_one_value(spark):
    valid = [
        "{}",
        "null",
        " 1 ",
        '\t"\\u0000"\r\n',
        "-0.0e-0",
        '{"a":1,"a":2}',
        "1e400",
        '["NaN", "]"]',
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "1}",
        '1,"a":2',
        '1,"value":2',
        "[1,]",
        "{'a':1}",
        "NaN",
    ]
    invalid += [
        "01",
        "1.",
        "01e2",
        "{1e400:1}",
        '"a\tb"',
        "\ufeff1",
        "1\x0c",
        '{"a":',
        "[1] // note",
        "tru",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, documents.is_valid("text"), expected)
    check(spark, isnotnull("document"), expected)


def test_record_count(spark):
    expected = {
        '{"standings":[1,[2,3],null]}': 3,
        '{"standings":[]}': 0,
        "{}": 0,
        '{"Standings":[1],"x":{"standings":[1]}}': 0,
        '{"standings":{"a":1,"b":null,"a":2}}': 2,
        '{"standings":"[1,2]"}': 5,
        '{"standings":"\\ud83c\\udfd2é"}': 2,
        '{"standings":[1],"st\\u0061ndings":[1,2]}': 2,
        '{"standings":[1],"standings":null}': None,
        '{"standings":7}': None,
        '{"standings":1e400}': None,
        '{"standings":true}': None,
        '[{"standings":[]}]': None,
        '"{}"': None,
        "null": None,
        "{": None,
    }
    check(spark, documents.record_count("document"), expected)


def test_default_applies_to_missing_member_but_not_explicit_null(spark):
    member_json = documents.encode(documents.member("document", "a.b", default="[]"))
    check(
        spark,
        member_json,
        {'{"a":{"b":1}}': "1", '{"a":{"b":null}}': "null", '{"a":{}}': "[]"},
    )


def test_encode_preserves_null_members(spark):
    check(
        spark,
        documents.encode(struct("text")),
        {None: '{"text":null}', "é": '{"text":"é"}'},
    )


def test_normalized_json_matches_iff_values_are_equal(spark):
    groups = [
        ['{"b":null,"a":[1,2]}', ' { "a" : [0], "b" : null, "\\u0061" : [1.0, 2e0] } '],
        ['{"a":[2,1],"b":null}'],
        ["100", "100.00", "1e2", "1.0E+2", "10000e-2", "100." + "0" * 50],
        ['"100"'],
        ["0", "-0", "-0.0", "0e5"],
        ["-0.0000001", "-1e-7", "-0.10e-6"],
        ["9007199254740993", "9007199254740993e0"],
        ["9007199254740992"],
        ["1e400", "10e399", "1" + "0" * 400],
        ["2e400"],
        ['"Infinity"'],
        ["1" + "0" * 37, "1e37"],
        ["1" + "0" * 38, "1e38"],
        ["0." + "0" * 37 + "1", "1e-38"],
        ["0." + "0" * 38 + "1", "1e-39"],
        ["1." + "0" * 45 + "1"],
        ["1"],
        ["true"],
        ['"🏒/"', '"\\uD83C\\udfd2\\/"'],
        ['"\\ud83c"', '"\\uD83C"'],
        ['"\\\\ud83c"'],
        ['"?"'],
        ['["1e2,",1e2]', '["1e2,",100]'],
    ]
    texts = [text for group in groups for text in group]
    normalized = dict(
        zip(texts, evaluate(spark, documents.normalize("text", "document"), texts))
    )
    assert [len({normalized[text] for text in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(normalized.values())) == len(groups)
    assert all(
        exact_json(text) == exact_json(result) for text, result in normalized.items()
    )
    check(
        spark,
        documents.normalize("text", "document"),
        {text: text for text in normalized.values()},
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**45), 10**45)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(st.characters()),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(max_size=3), children, max_size=4),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=10, max_size=20))
def test_normalize_preserves_values_and_ignores_formatting(spark, values):
    texts = [
        text
        for value in values
        for text in (json.dumps(value), json.dumps(value, indent=1, sort_keys=True))
    ]
    normalized = evaluate(spark, documents.normalize("text", "document"), texts)
    assert list(map(exact_json, normalized)) == list(map(exact_json, texts))
    assert normalized[::2] == normalized[1::2]


def test_normalize_preserves_strings_resembling_literal_placeholders(spark):
    texts = [
        '["shielded-literal-5c1f0b7d9a6e4f38:7",1e0]',
        f'["{"0" * 64}7","shieldud83c",1e400]',
    ]
    normalized = evaluate(spark, documents.normalize("text", "document"), texts)
    assert list(map(exact_json, normalized)) == list(map(exact_json, texts))


def test_fallback_parser_conforms_to_json_standard(spark):
    rng = Random(0)
    tokens = [
        *"[]{}:, ",
        '"a"',
        '"\\u0061"',
        '"\t"',
        "-0.50e+2",
        "01",
        "null",
        "NaN",
        "",
        "1",
    ]
    template = [
        "{",
        '"b"',
        ":",
        "[",
        "1",
        ",",
        "{",
        "}",
        ",",
        "[",
        "]",
        "]",
        ",",
        '"a"',
        ":",
        '"\\ud83c"',
        "}",
    ]
    mutated = (
        [rng.choice(tokens) if rng.random() < 0.06 else token for token in template]
        for _ in range(900)
    )
    texts = list(map("".join, mutated))
    texts += ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(300)]
    canonical = evaluate(spark, parse_oversized_json(col("text"), "b").canonical, texts)
    assert list(map(exact_json, canonical)) == list(map(exact_json, texts))
    assert [result is None for result in canonical] == [
        exact_json(text) is INVALID for text in texts
    ]


def test_canonical_text_is_consistent_across_parser_limits(spark):
    groups = [
        ["1" + "0" * 1500, "1e1500"],
        ["1." + "0" * 1500, "1"],
        [f'{{"a":{"7" * 1001},"a":"\\u001f"}}', '{"a":"\\u001F"}'],
        [f'{{"b":{"7" * 1001},"a":1.0}}', f'{{ "a":1, "b":{"7" * 1001}0e-1 }}'],
        *(
            ["[" * depth + "]" * depth, "[ " * depth + "]" * depth]
            for depth in (998, 999, 1000, 1001)
        ),
        *(
            [f'{{"{"n" * size}":1}}', f'{{"{"n" * size}":1e0}}']
            for size in (50_000, 50_001)
        ),
    ]
    texts = [text for group in groups for text in group]
    canonical = evaluate(spark, canonical_text(), texts)
    assert canonical[::2] == canonical[1::2] and len(set(canonical) - {None}) == len(
        groups
    )
    assert all(evaluate(spark, documents.is_valid("text") & expr(HAS_DOCUMENT), texts))


def test_casts_json_values_to_integers(spark):
    valid = {
        "7": 7,
        "-7": -7,
        "700.0": 700,
        "7e2": 700,
        '"007"': 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "7.5",
        '"-7"',
        '"7.0"',
        '" 7"',
        '"7\\n"',
        '"٧"',
        '""',
        "true",
        "[7]",
        "null",
        "2147483648",
        "1e400",
    ]
    invalid += ["1e-400", "7." + "0" * 45 + "1"]
    check(spark, cast_json_value("document", "int"), valid | dict.fromkeys(invalid))
    check(
        spark,
        cast_json_value("document", "bigint"),
        {"9223372036854775807e0": 2**63 - 1, str(2**63): None},
    )


def test_non_integer_casts_require_matching_json_type(spark):
    check(
        spark,
        cast_json_value("document", "string"),
        {'""': "", '" a"': " a", "1": None, "[]": None},
    )
    check(
        spark,
        cast_json_value("document", "boolean"),
        {"false": False, '"true"': None, "1": None},
    )
    check(
        spark,
        cast_json_value("document", "date"),
        {'"2024-02-29"': date(2024, 2, 29), '" 2024-02-29"': None},
    )
    with pytest.raises(ValueError):
        cast_json_value("document", "binary")


def test_casts_strings_to_dates_and_booleans(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-5",
        "2024-01-05 x",
        "2024-01-05\n",
        "٢٠٢٤-01-05",
        "",
        None,
    ]
    check(
        spark,
        cast_string("text", "date"),
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    check(
        spark,
        cast_string("text", "boolean"),
        {" ON": True, "n": False, "tr": None, "\tyes": None, "": None},
    )


def test_only_4xx_and_5xx_statuses_are_http_errors(spark):
    expected = {
        None: "transport_error",
        "304": None,
        "399": None,
        "400": "http_error",
        "599": "http_error",
        "600": None,
    }
    check(spark, call_error("int(text)"), expected)


def test_urls_are_neither_escaped_nor_trimmed(spark):
    check(
        spark,
        request_url("https://host.invalid/v1", "text"),
        {"/a é ": "https://host.invalid/v1/a é "},
    )


def test_normalize_name_preserves_accents(spark):
    check(
        spark,
        normalize_name("text"),
        {"  Ann   LE\u0301E ": "ann lée", "a\tb": "a\tb", None: None},
    )


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    dst_gap_time = datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    timestamps_df = spark.range(1).select(
        timestamp(dst_gap_time).alias("a"),
        timestamp(datetime(2025, 3, 9, 3, 0, 0, 5)).alias("b"),
    )
    assert timestamps_df.first().a == datetime(2025, 3, 9, 2, 30)
    assert timestamps_df.select(seconds_between("a", "b")).first()[0] == Decimal(
        "1800.000005"
    )
    now = spark.range(1).select(timestamp()).first()[0].replace(tzinfo=timezone.utc)
    assert abs(now - datetime.now(timezone.utc)) < timedelta(minutes=5)
