from collections import Counter
from datetime import date, datetime

import pytest

from rinkhouse.operators import constraints
from rinkhouse.operators.records import extract_typed_records
from rinkhouse.plans.checks.integrity import audit_table, warehouse_integrity_audit
from rinkhouse.schema import (
    GAMES,
    INGESTION_RUNS,
    STANDINGS_SNAPSHOT,
    TABLES,
    TEAM_GAME_STATS,
    TEAMS,
)
from tests.support import (
    INVALID,
    exact_json,
    frame,
    make_df,
    stored_rows,
    to_sorted_tuples,
)


def test_tables_are_listed_in_dependency_order():
    names = list(TABLES)
    assert all(
        names.index(parent) < names.index(name)
        for name in names
        for parent in TABLES[name].parents.values()
    )


def test_defaults_fill_missing_columns_and_preserve_nulls(spark):
    now = datetime(2025, 3, 9, 2, 30)
    base_df = spark.range(1)
    assert to_sorted_tuples(constraints.with_defaults(base_df, TEAMS), "active") == [
        (True,)
    ]
    assert to_sorted_tuples(
        constraints.with_defaults(frame(spark, "teams", {}), TEAMS), "active"
    ) == [(None,)]
    assert to_sorted_tuples(
        constraints.with_defaults(base_df, TEAM_GAME_STATS),
        "hits",
        "penalty_kill_success",
    ) == [(0, None)]
    assert to_sorted_tuples(
        constraints.with_defaults(base_df, INGESTION_RUNS, now), "started_at"
    ) == [(now,)]
    assert to_sorted_tuples(
        constraints.with_defaults(base_df, STANDINGS_SNAPSHOT, now), "snapshot_date"
    ) == [(now.date(),)]


def test_rejection_reason_is_first_violated_constraint(spark):
    cases = {
        (1, 2024, "2024-02-29", 1, 1): None,
        (2, -1, None, None, None): None,
        (3, 2**31, None, 1, 1): "bad_type",
        (None, 2024, "2024-02-30", 1, 9): "bad_type",
        (None, 2024, None, 1, 9): "missing_value",
        (6, 2024, None, 1, 9): "unknown_reference",
    }
    schema = "n int, game_id bigint, season bigint, game_date string, home_team_id bigint, away_team_id bigint"
    games_df = make_df(spark, schema, ((n, *case) for n, case in enumerate(cases)))
    checked_df = constraints.check_rows(
        games_df, GAMES, {"teams": frame(spark, "teams", {"active": False})}.get
    )
    assert to_sorted_tuples(checked_df, "n", "reason") == list(
        enumerate(cases.values())
    )
    assert to_sorted_tuples(checked_df, "n", "game_date")[0] == (0, date(2024, 2, 29))


def test_unique_check_ignores_composite_keys_containing_null(spark):
    cases = [
        (1, 10, None, "duplicate_in_batch"),
        (1, 10, None, "duplicate_in_batch"),
        (1, None, None, None),
        (1, None, None, None),
        (2, 10, None, "already_stored"),
        (3, 10, None, None),
        (3, 10, "bad_type", "bad_type"),
    ]
    batch_df = make_df(
        spark, "game int, player int, reason string, expected string", cases
    )
    existing_df = make_df(
        spark, "game int, player int", [(1, 10), (1, None), (2, 10), (2, 10)]
    )
    checked_df = constraints.check_unique(batch_df, existing_df, ["game", "player"])
    assert to_sorted_tuples(checked_df, "reason <=> expected") == [(True,)] * len(cases)


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ('{"standings":[{"club":{"id":1}}]}', [(1, 0, None)]),
        ('{"standings":[{"club":null,"won":null}]}', [(None, None, None)]),
        ('{"standings":[{"won":1,"won":"2","Won":3}]}', [(None, 2, None)]),
        ('{"standings":[{"club":[],"won":2}]}', [(None, 2, "bad_type")]),
        ('{"standings":[{"club":{"id":1},"won":0.5}]}', [(1, None, "bad_type")]),
        ('{"standings":[{}],"standings":[null]}', [(None, None, "not_object")]),
        ('{"standings":{"won":1}}', []),
        ('{"standings":[{}]} x', []),
    ],
)
def test_extracts_typed_records_by_json_path(spark, payload, expected):
    payloads_df = frame(spark, "raw_api_payloads", {"payload": payload})
    records_df = extract_typed_records(
        payloads_df,
        "standings",
        STANDINGS_SNAPSHOT,
        {"team_id": "club.id", "wins": "won"},
    )
    assert to_sorted_tuples(records_df, "team_id", "wins", "reason") == expected


def test_integrity_audit_counts_violations_per_constraint(spark, data_dir):
    tables = {name: stored_rows(data_dir, name) for name in TABLES if name != "seasons"}
    invalid_count = sum(
        exact_json(row["payload"]) is INVALID for row in tables["raw_api_payloads"]
    )
    expected = [("raw_api_payloads", "valid_json", "payload", invalid_count)]
    for name, rows in tables.items():
        spec = TABLES[name]
        expected += [
            (name, "primary_key", spec.key, 0),
            *((name, "not_null", column, 0) for column in spec.required),
        ]
        for column, parent in spec.parents.items():
            valid_keys = {None, *(row[TABLES[parent].key] for row in tables[parent])}
            expected.append(
                (
                    name,
                    "foreign_key",
                    column,
                    sum(row[column] not in valid_keys for row in rows),
                )
            )
        if spec.unique:
            key_counts = Counter(tuple(map(row.get, spec.unique)) for row in rows)
            duplicate_count = sum(
                count
                for key, count in key_counts.items()
                if count > 1 and None not in key
            )
            expected.append((name, "unique", ", ".join(spec.unique), duplicate_count))
    assert to_sorted_tuples(warehouse_integrity_audit(spark, data_dir)) == sorted(
        expected
    )


def test_integrity_audit_detects_primary_key_and_not_null_violations(spark):
    teams_df = frame(
        spark, "teams", {"team_id": 1}, {"team_id": 1, "name": None}, {"team_id": None}
    )
    assert to_sorted_tuples(
        audit_table(TEAMS, {"teams": teams_df}.get).drop("table_name")
    ) == [
        ("not_null", "name", 1),
        ("not_null", "team_id", 1),
        ("primary_key", "team_id", 2),
    ]
