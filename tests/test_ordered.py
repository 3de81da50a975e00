from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest

from rinkhouse.operators.ordered import HOT_KEY_ROWS_SETTING, order_within_keys
from rinkhouse.session import overriding
from tests.support import make_df, to_sorted_tuples

SCHEMA = "key string, n int, value int"


@pytest.fixture(params=["whole", "sliced"])
def sliced(request, spark):
    with overriding(
        spark, {HOT_KEY_ROWS_SETTING: "0"} if request.param == "sliced" else {}
    ):
        yield request.param == "sliced"


def generate_skewed_rows(count):
    rng = Random(count)
    keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    return [
        (rng.choice(keys), n, rng.choice([None, None, 0, 1, 1, 1, -5]))
        for n in range(count)
    ]


def brute_force_windows(rows):
    for key in {key for key, _, _ in rows}:
        row_ids, values = zip(
            *((n, value) for row_key, n, value in rows if row_key == key)
        )
        zero_filled = [value or 0 for value in values]
        run_ids = [
            run_id
            for run_id, (_, group) in enumerate(groupby(values), 1)
            for _ in group
        ]
        for i, (n, running_sum) in enumerate(zip(row_ids, accumulate(zero_filled))):
            running_max = max(
                (value for value in values[: i + 1] if value is not None), default=None
            )
            trailing_sum = sum(zero_filled[max(i - 4, 0) : i + 1])
            yield n, (None, *values)[i], (*values, None)[
                i + 1
            ], running_sum, running_max, len(values), trailing_sum, run_ids[i]


@pytest.mark.parametrize("count", [0, 14, 300])
def test_window_functions_match_brute_force(spark, sliced, count):
    rows = generate_skewed_rows(count)
    ordered = order_within_keys(make_df(spark, SCHEMA, rows), ["key"], ["n"])
    assert ordered.sliced == (sliced and count > 0)
    actual = [
        ordered.previous(result="value"),
        ordered.following(result="value"),
        ordered.running_sum(result="value"),
        ordered.running_max(result="value"),
        ordered.total(result="1"),
        ordered.trailing_sum(5, result="value"),
        ordered.runs("result", "value"),
    ]
    expected = sorted(brute_force_windows(rows))
    for index, window in enumerate(actual, 1):
        assert window.rows.columns == ["key", "n", "value", "result"]
        assert to_sorted_tuples(window.rows, "n", "result") == [
            (row[0], row[index]) for row in expected
        ]


def test_ties_share_a_rank_across_slices(spark, sliced):
    rows = [(key, n, value or 0) for key, n, value in generate_skewed_rows(200)]
    ranked = order_within_keys(
        make_df(spark, SCHEMA, rows), ["key"], ["value", "n"]
    ).rank("place")
    expected = [
        (n, 1 + sum(k == key and v < value for k, _, v in rows))
        for key, n, value in rows
    ]
    assert to_sorted_tuples(ranked.rows, "n", "place") == expected


def test_hot_key_is_detected_and_split_across_slices(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id DIV 10) AS key", "id")
    assert not order_within_keys(df, ["key"], ["id"]).sliced
    with overriding(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        assert not order_within_keys(df.filter("key >= 0"), ["key"], ["id"]).sliced
        slice_sizes = Counter(
            to_sorted_tuples(
                order_within_keys(df, ["key"], ["id"]).frame.filter("key = -1"),
                "_slice",
            )
        )
    assert len(slice_sizes) == 8
    assert max(slice_sizes.values()) < 2500
