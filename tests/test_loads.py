import json
from contextlib import contextmanager
from datetime import date

import pytest

from rinkhouse.plans.ingest.bulk import append_responses
from rinkhouse.plans.loads import nightly
from rinkhouse.plans.loads.bootstrap import SOURCE_TABLES
from rinkhouse.plans.loads.corrections import merge_box_scores
from rinkhouse.plans.loads.deletes import delete_unreferenced_rows
from rinkhouse.plans.loads.dimensions import load_games, load_players, load_teams
from rinkhouse.plans.loads.facts import load_player_facts, load_games_atomically
from rinkhouse.plans.loads.lines import read_refreshed_facts, refresh_facts
from rinkhouse.plans.loads.readmission import reprocess_quarantined_facts
from rinkhouse.plans.loads.snapshots import load_snapshots
from rinkhouse.schema import TABLES
from rinkhouse.warehouse import Table, Warehouse
from tests.support import (
    with_read_counter,
    get_input_files,
    frame,
    stored_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def league(spark, tmp_path):
    """Create a warehouse with two teams, three players, three games, and game 1 facts for players 1 and 2."""
    data_dir = write_tables(
        tmp_path / "stored",
        teams=[{}, {}],
        players=[{}, {}, {}],
        games=[
            {"status": "final", "season": 2024, "game_date": "2024-12-01"},
            {"status": "scheduled"},
            {},
        ],
        player_game_stats=[make_line(1, 1) | {"id": 10}, make_line(1, 2) | {"id": 20}],
    )
    return Warehouse.branch(spark, data_dir, *SOURCE_TABLES)


def make_line(game_id, player_id, team_id=1, goals=1):
    return {
        "game_id": game_id,
        "player_id": player_id,
        "team_id": team_id,
        "goals": goals,
    }


def read_quarantined_records(warehouse, name, *fields):
    records = to_sorted_tuples(warehouse.quarantine(name).read(), "reason", "record")
    return [
        (reason, *(json.loads(record)[field] for field in fields))
        for reason, record in records
    ]


def test_invalid_player_updates_are_quarantined_once_with_reason(spark, league):
    valid = {"player_id": 1, "full_name": "", "active": " Yes"}
    updates = frame(
        spark,
        "player_updates",
        valid,
        valid | {"birth_date": "2023-02-29"},
        valid | {"team_id": 9},
        {"player_id": 2},
    )
    for _ in range(2):
        load_players(league, updates.union(updates))
        assert to_sorted_tuples(
            league.read("players"), "player_id", "full_name", "active"
        ) == [
            (1, "", True),
            (2, "x", None),
            (3, "x", None),
        ]
        assert read_quarantined_records(
            league, "players", "update_id", "bad_birth_date"
        ) == [
            ("bad_type", 2, "2023-02-29"),
            ("missing_value", 4, None),
            ("unknown_reference", 3, None),
        ]


def test_load_games_ignores_stale_updates_and_status_regressions(spark, league):
    def make_update(update_id, ts, status):
        return frame(
            spark,
            "game_updates",
            {"update_id": update_id, "updated_at": ts, "game_id": 2, "status": status},
        )

    load_games(league, make_update(1, "2025-01-01T21:00", "final"))
    load_games(
        league,
        make_update(2, "2025-01-01T20:00", "final").union(
            make_update(3, "2025-01-01T22:00", "live")
        ),
    )
    assert to_sorted_tuples(
        league.read("games", "update_id"), "game_id", "update_id"
    ) == [(1, None), (2, 1), (3, None)]


def test_invalid_team_entries_are_quarantined(spark, league):
    payload = '{"teams": [{"team_id": "3", "name": "New"}, {"team_id": 1}, {"team_id": 2, "name": 5}, 4]}'
    load_teams(league, frame(spark, "raw_api_payloads", {"payload": payload}))
    assert to_sorted_tuples(league.read("teams"), "team_id", "name", "active") == [
        (1, "x", None),
        (2, "x", None),
        (3, "New", True),
    ]
    assert read_quarantined_records(league, "teams", "entry_no", "entry") == [
        ("bad_type", 2, '{"name":5,"team_id":2}'),
        ("missing_value", 1, None),
        ("not_object", 3, "4"),
    ]


def test_load_snapshots_applies_mapping_and_defaults_unmapped_columns(spark, league):
    payloads = frame(
        spark,
        "raw_api_payloads",
        {"payload": '{"standings": [{"club": 9}, {"club": 2, "pts": 7}]}'},
    )
    load_snapshots(
        league, payloads, date(2025, 1, 2), {"team_id": "club", "points": "pts"}
    )
    assert to_sorted_tuples(league.read("standings_snapshot")) == [
        (1, None, 2, date(2025, 1, 2), 0, 0, 0, 7)
    ]
    assert read_quarantined_records(league, "standings_snapshot", "team_id") == [
        ("unknown_team", 9)
    ]


def test_load_player_facts_is_idempotent_per_batch(spark, league):
    lines = frame(
        spark,
        "boxscore_lines",
        make_line(2, 1),
        make_line(2, 1),
        make_line(2, None),
        make_line(1, 1),
        make_line(2, 9),
        make_line(3, 1),
        make_line(3, 1, 2),
    )
    for _ in range(2):
        load_player_facts(league, lines, "tonight")
        stored = to_sorted_tuples(
            league.read("player_game_stats"), "id", "game_id", "player_id", "goals"
        )
        assert stored == [(10, 1, 1, 1), (20, 1, 2, 1), (21, 2, None, 1), (22, 2, 1, 2)]
        assert read_quarantined_records(league, "player_game_stats", "game_id") == [
            ("already_stored", 1),
            ("duplicate_in_batch", 3),
            ("duplicate_in_batch", 3),
            ("unknown_reference", 2),
        ]


def test_single_violation_rejects_entire_box_score(spark, league):
    lines = frame(
        spark,
        "boxscore_lines",
        make_line(2, 1),
        make_line(2, 9),
        make_line(3, 1),
        make_line(3, 2),
        make_line(None, 1),
    )
    assert to_sorted_tuples(load_games_atomically(league, lines, "tonight")) == [
        (None, 1, 0, 1),
        (2, 2, 1, 0),
        (3, 2, 0, 2),
    ]
    assert read_quarantined_records(league, "player_game_stats", "player_id") == [
        ("game_refused", 1),
        ("unknown_reference", 9),
    ]


def test_merge_box_scores_preserves_ids_and_is_idempotent(spark, league):
    lines = frame(
        spark,
        "boxscore_lines",
        make_line(1, 1, goals=5),
        make_line(1, 3),
        make_line(1, None),
        make_line(1, 2, team_id=9),
    )
    for _ in range(2):
        merge_box_scores(league, lines, "tonight")
        assert to_sorted_tuples(
            league.read("player_game_stats"), "id", "player_id", "goals"
        ) == [(10, 1, 5), (21, 3, 1)]
        assert read_quarantined_records(league, "player_game_stats", "line_id") == [
            ("missing_value", 3),
            ("unknown_reference", 4),
        ]


def test_merge_actions_handle_null_keys_duplicates_and_sum_overflow(
    spark, league, as_if_large
):
    edge_cases = [
        make_line(1, 1),
        make_line(1, None),
        make_line(None, 1),
        make_line(2, 1),
        make_line(2, None),
    ]
    stored = frame(
        spark,
        "player_game_stats",
        *(row | {"id": fact_id} for fact_id, row in enumerate(edge_cases, 21))
    )
    league.table("player_game_stats").write(stored, "odd")
    lines = frame(
        spark,
        "boxscore_lines",
        make_line(1, 1, goals=5),
        make_line(1, 3),
        *[make_line(1, 2, goals=2**31 - 1)] * 2
    )
    merged = merge_box_scores(league, lines.union(lines), "tonight")
    assert to_sorted_tuples(merged, "stored_id", "goals", "merge_action") == [
        (None, 1, "inserted"),
        (10, 5, "updated"),
        (20, 1, "kept"),
        (21, 5, "updated"),
        (23, 1, "kept"),
        (24, 1, "kept"),
        (25, 1, "kept"),
    ]


def test_deletes_only_unreferenced_rows(league):
    delete_unreferenced_rows(league, {"teams": "true", "players": "player_id > 1"})
    assert to_sorted_tuples(league.read("teams"), "team_id") == [(1,)]
    assert to_sorted_tuples(league.read("players"), "player_id") == [(1,), (2,)]
    assert league.table("player_game_stats").version().number == 1


def write_nightly_feeds(base_dir, row_id):
    """Write one night's feeds with foreign keys into the same batch: a new team, its player and their game."""
    body = {
        "teams": [{"team_id": row_id, "name": "New"}],
        "standings": [{"team_id": row_id, "season": 2025}],
    }
    game = {
        "game_id": row_id,
        "season": 2025,
        "game_date": "2025-10-01",
        "home_team_id": row_id,
        "status": "final",
    }
    return write_tables(
        base_dir / str(row_id),
        api_responses=[
            {"request_id": row_id, "http_status": 200, "body": json.dumps(body)}
        ],
        player_updates=[{"player_id": row_id, "full_name": "New", "team_id": row_id}],
        game_updates=[game],
        boxscore_lines=[make_line(row_id, row_id, row_id) | {"line_id": row_id}],
    )


def test_nightly_refresh_resumes_after_failure_and_loads_each_document_once(
    league, tmp_path, monkeypatch
):
    def fail_after_writing(*args):
        refresh_facts(*args)
        raise InterruptedError

    first_refresh = nightly.NightlyRefresh(
        league, write_nightly_feeds(tmp_path, 7), date(2025, 10, 2)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "refresh_facts", fail_after_writing)
        first_refresh.run()
    other_job_response = {
        "request_id": 99,
        "http_status": 200,
        "body": '{"standings": [{"team_id": 1}]}',
    }
    append_responses(
        league, frame(league.spark, "api_responses", other_job_response), "another job"
    )
    teams_before_restart = league.table("teams").version()
    first_refresh.run()
    assert league.table("teams").version() == teams_before_restart

    nightly.NightlyRefresh(
        league, write_nightly_feeds(tmp_path, 8), date(2025, 10, 3)
    ).run()
    assert to_sorted_tuples(league.read("player_game_stats"), "id", "player_id") == [
        (10, 1),
        (20, 2),
        (21, 7),
        (22, 8),
    ]
    assert to_sorted_tuples(league.read("team_game_stats"), "id", "team_id") == [
        (1, 7),
        (2, 8),
    ]
    assert to_sorted_tuples(league.read("standings_snapshot"), "id", "team_id") == [
        (1, 7),
        (2, 1),
        (3, 8),
    ]
    assert to_sorted_tuples(league.read("seasons")) == [
        (2024, 2024, 2024),
        (2025, 2025, 2025),
    ]
    assert all(league.quarantine(name).read().isEmpty() for name in TABLES)


def test_nightly_summary_reconciles_request_and_fact_counts(spark, data_dir):
    summary = {
        name: counts
        for name, *counts in to_sorted_tuples(
            nightly.nightly_warehouse_refresh(spark, data_dir)
        )
    }
    assert summary.keys() == TABLES.keys()
    for table, feed, grain in [
        ("ingestion_runs", "api_responses", ["request_id"]),
        ("player_game_stats", "boxscore_lines", ["game_id", "player_id", "team_id"]),
        ("team_game_stats", "boxscore_lines", ["game_id", "team_id"]),
    ]:
        before, after, quarantined = summary[table]
        assert before == len(stored_rows(data_dir, table))
        assert after - before + quarantined == len(
            {tuple(map(row.get, grain)) for row in stored_rows(data_dir, feed)}
        )


def test_updates_missing_a_column_use_its_default_or_are_quarantined(spark, league):
    updates = frame(spark, "player_updates", {"player_id": 4, "full_name": "New"})
    load_players(league, updates.drop("full_name"), "nameless")
    load_players(league, updates.drop("active"), "flagless")
    assert to_sorted_tuples(
        league.read("players").filter("player_id = 4"), "active"
    ) == [(True,)]
    assert read_quarantined_records(league, "players", "player_id") == [
        ("missing_value", 4)
    ]


@contextmanager
def stopped_before_commit(monkeypatch, name):
    """Simulate a crash just before the enclosed job commits a change to the named table."""
    original_commit = Table._commit

    def commit_or_fail(table, before, after):
        if table.spec.name == name and before.folders != after.folders:
            raise InterruptedError
        original_commit(table, before, after)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield


def test_late_and_duplicate_lines_update_facts_with_stable_ids_after_crash(
    spark, league, monkeypatch
):
    def read_facts():
        players, teams = (
            league.read(name).filter("game_id = 2")
            for name in ("player_game_stats", "team_game_stats")
        )
        return to_sorted_tuples(players, "id", "player_id", "goals"), to_sorted_tuples(
            teams, "id", "team_id", "goals"
        )

    initial_lines = [
        make_line(2, 1),
        make_line(2, None, goals=5),
        make_line(2, 2),
        make_line(2, 9),
    ]
    refresh_facts(league, frame(spark, "boxscore_lines", *initial_lines), "first")
    assert read_facts() == ([(21, None, 5), (22, 1, 1), (23, 2, 1)], [(1, 1, 8)])

    feed = frame(
        spark,
        "boxscore_lines",
        *initial_lines,
        make_line(2, 1, goals=2),
        make_line(2, 2, team_id=2),
        make_line(2, 3)
    )
    with stopped_before_commit(monkeypatch, "player_game_stats"):
        refresh_facts(league, feed, "second")
    for _ in range(2):
        refresh_facts(league, feed.union(feed), "second")
        assert read_facts() == (
            [(21, None, 5), (22, 1, 3), (24, 3, 1)],
            [(1, 1, 11), (2, 2, 1)],
        )

    league.table("players").write(frame(spark, "players", {"player_id": 9}), "arrival")
    refresh_facts(league, feed, "third")
    assert read_facts()[0] == [(21, None, 5), (22, 1, 3), (24, 3, 1), (25, 9, 1)]


def test_deleted_fact_ids_are_not_reused(spark, league):
    merge_box_scores(
        league,
        frame(spark, "boxscore_lines", make_line(1, 1)),
        "drops the second player",
    )
    merge_box_scores(
        league, frame(spark, "boxscore_lines", make_line(2, 3)), "adds a game"
    )
    assert to_sorted_tuples(league.read("player_game_stats"), "id", "game_id") == [
        (10, 1),
        (21, 2),
    ]


def test_quarantined_fact_loads_exactly_once_after_late_arriving_dimension(
    spark, league, monkeypatch
):
    quarantine = league.table("quarantined_player_facts")
    quarantine.replace(
        frame(
            spark,
            "quarantined_player_facts",
            make_line(2, None),
            make_line(2, 9),
            make_line(1, 1),
        )
    )
    with stopped_before_commit(monkeypatch, "quarantined_player_facts"):
        reprocess_quarantined_facts(league)
    outcomes = to_sorted_tuples(
        reprocess_quarantined_facts(league), "quarantine_id", "id", "outcome"
    )
    assert outcomes == [
        (1, 21, "loaded"),
        (2, None, "unknown_reference"),
        (3, None, "already_stored"),
    ]

    league.table("players").write(frame(spark, "players", {"player_id": 9}), "arrival")
    reprocess_quarantined_facts(league)
    assert to_sorted_tuples(league.read("player_game_stats"), "id", "player_id") == [
        (10, 1),
        (20, 2),
        (21, None),
        (22, 9),
    ]
    assert to_sorted_tuples(quarantine.read(), "quarantine_id", "outcome") == [
        (3, "already_stored")
    ]


def test_refresh_deduplicates_against_attached_table_without_rewriting_it(
    spark, league
):
    table = league.table("player_game_stats")
    lines = [make_line(1, 1), make_line(1, 3), make_line(1, 3, goals=4)]
    attached_folders = table.version().folders
    for num_lines in (2, 3):
        refresh_facts(
            league, frame(spark, "boxscore_lines", *lines[:num_lines]), "night"
        )
    assert attached_folders.items() < table.version().folders.items()
    assert to_sorted_tuples(
        spark.read.parquet(*table.version().added), "id", "goals"
    ) == [(21, 5)]
    assert to_sorted_tuples(table.read(), "id", "player_id") == [
        (10, 1),
        (20, 2),
        (21, 3),
    ]
    assert set(read_quarantined_records(league, "player_game_stats", "player_id")) == {
        ("already_stored", 1)
    }


def test_refresh_avoids_redundant_scans_of_feed_and_attached_table(spark, league):
    attached_files = get_input_files(league.read("player_game_stats"))
    lines = [make_line(2, 1), make_line(2, 2), make_line(3, 1)]
    for num_lines, expected_scans in ((2, 2), (3, 3)):
        rows_read = spark.sparkContext.accumulator(0)
        refresh_facts(
            league,
            with_read_counter(
                frame(spark, "boxscore_lines", *lines[:num_lines]), rows_read
            ),
            "night",
        )
        assert rows_read.value == expected_scans * num_lines
    facts = read_refreshed_facts(league)
    assert not set(attached_files) & set(get_input_files(facts))
    assert to_sorted_tuples(facts, "id", "game_id") == [
        (1, 2),
        (2, 3),
        (21, 2),
        (22, 2),
        (23, 3),
    ]


def test_refresh_handles_empty_batches_null_keys_and_duplicate_ids(
    spark, league, as_if_large
):
    null_key_line = make_line(None, None, None) | {"line_id": 1}
    valid_line = make_line(2, 1) | {"line_id": 2}
    late_lines = [
        valid_line | {"game_id": 3},
        make_line(3, 2) | {"line_id": 3},
        null_key_line | {"line_id": 4},
    ]
    for batch in (
        [],
        [null_key_line, null_key_line, valid_line, valid_line],
        late_lines,
    ):
        refresh_facts(league, frame(spark, "boxscore_lines", *batch), "night")
    players = read_refreshed_facts(league).filter("fact_table = 'player_game_stats'")
    assert to_sorted_tuples(players, "id", "game_id", "player_id", "goals") == [
        (21, None, None, 2),
        (22, 2, 1, 1),
        (23, 3, 2, 1),
    ]
