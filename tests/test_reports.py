"""Edge-case tests with hand-computed expected results, covering ties, nulls and time range boundaries."""

from datetime import date, datetime

import pytest

from rinkhouse.plans.ingest.manifests import (
    historical_backfill_manifest,
    latest_interval_manifest,
)
from rinkhouse.plans.monitoring.ledger import ingestion_health, payload_lineage_audit
from rinkhouse.plans.players.scoring import player_season_totals
from rinkhouse.plans.players.wide import player_game_wide
from rinkhouse.plans.teams.records import team_season_totals
from rinkhouse.plans.teams.standings import standings_as_of
from tests.support import to_sorted_tuples, write_tables

INT_MAX = 2**31 - 1


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


GAMES = table(
    "season status home_team_id away_team_id",
    (2024, "final", 1, 2),
    (2024, "final", 1, 1),
    (2024, "FINAL", None, 2),
    (None, "final", 1, 2),
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, **tables), *args
    )


def test_interval_manifest_includes_start_and_excludes_end(run):
    requests = table(
        "request_id endpoint requested_at",
        (1, "/a", "2023-12-31T23:59:59.999999"),
        (2, "/a", "2024-01-01"),
        (2, "/a", "2024-01-01"),
        (4, "/a", "2025-03-14T23:59:59.999999"),
        (3, "/a", "2025-03-14T23:59:59.999999"),
        (5, "/a", "2025-03-15"),
        (6, "/A", "2024-06-01"),
        (7, "/late", "2025-03-15"),
    )
    assert to_sorted_tuples(run(latest_interval_manifest, api_responses=requests)) == [
        ("/A", 6, datetime(2024, 6, 1), 0),
        ("/a", 4, datetime(2025, 3, 14, 23, 59, 59, 999_999), 2),
    ]


def test_backfill_skips_run_start_date_only_on_exact_success_status(run):
    runs = table(
        "endpoint started_at status",
        ("/a", "2024-02-28T23:59:59.999999", "success"),
        ("/a", "2024-02-28", "failed"),
        ("/a", "2024-02-29", "SUCCESS"),
        ("/a", "2024-02-29", None),
        ("/b", None, "success"),
    )
    start_date = date(2024, 2, 28)
    end_date = date(2024, 2, 29)
    gaps_df = run(
        historical_backfill_manifest, start_date, end_date, ingestion_runs=runs
    )
    assert to_sorted_tuples(gaps_df) == [
        ("/a", end_date, 2),
        ("/b", start_date, 0),
        ("/b", end_date, 0),
    ]


def test_wide_table_preserves_all_facts_and_joins_on_fact_team_id(run):
    facts = table(
        "game_id player_id team_id",
        (1, 1, 2),
        (2, 1, 1),
        (3, 9, 2),
        (3, None, None),
        (1, 1, 9),
        (None, 1, 1),
    )
    players = [{"full_name": "Ann", "team_id": 1}]
    teams = [{"name": "One"}, {"name": "Two"}]
    wide_df = run(
        player_game_wide,
        player_game_stats=facts,
        games=GAMES,
        players=players,
        teams=teams,
    )
    assert to_sorted_tuples(
        wide_df,
        "id",
        "game_status",
        "full_name",
        "team_name",
        "is_home",
        "opponent_id",
        "opponent_name",
    ) == [
        (1, "final", "Ann", "Two", False, 1, "One"),
        (2, "final", "Ann", "One", True, 1, "One"),
        (3, "FINAL", None, "Two", False, None, None),
        (4, "FINAL", None, None, None, None, None),
        (5, "final", "Ann", None, None, None, None),
        (6, None, "Ann", "One", None, None, None),
    ]


def test_player_totals_count_distinct_games_and_avoid_int_overflow(run):
    facts = table(
        "game_id player_id goals assists shots",
        (1, 1, 2, INT_MAX, 3),
        (1, 1, -1, INT_MAX, None),
        (2, 1, None, 1, 1),
        (3, 1, 9, 9, 9),
        (4, 1, 9, 9, 9),
        (1, None, 9, 9, 9),
        (1, 2, 1, None, None),
    )
    assert to_sorted_tuples(
        run(player_season_totals, player_game_stats=facts, games=GAMES)
    ) == [
        (2024, 1, 2, 1, 2**32 - 1, 4, 0, 0, 0, 2**32, 0.25),
        (2024, 2, 1, 1, 0, 0, 0, 0, 0, 1, None),
    ]


def test_penalty_kill_rate_excludes_games_without_penalties(run):
    facts = table(
        "game_id team_id goals penalty_kill_success",
        (1, 1, 3, True),
        (2, 1, 1, False),
        (2, 1, None, None),
        (3, 1, 9, True),
        (1, None, 9, True),
        (1, 2, None, None),
    )
    totals_df = run(team_season_totals, team_game_stats=facts, games=GAMES)
    assert to_sorted_tuples(totals_df) == [
        (2024, 1, 2, 4, 0, 0, 0, 0.5),
        (2024, 2, 1, 0, 0, 0, 0, None),
    ]


def test_standings_use_latest_snapshot_as_of_date_and_rank_ties_equally(run):
    snapshots = table(
        "season team_id snapshot_date points wins",
        (2024, 1, "2025-01-01", 1, 1),
        (2024, 1, "2025-01-01", 8, 4),
        (2024, 1, "2024-12-01", 2, 1),
        (2024, 1, "2025-01-02", 99, 9),
        (2024, 2, "2024-12-02", 8, 4),
        (2024, 3, "2024-12-02", 8, None),
        (2024, 4, "2024-12-02", None, 9),
        (2024, 9, "2024-12-02", 0, 0),
        (None, 2, "2024-12-03", 99, 9),
        (2024, 2, None, 99, 9),
    )
    standings_df = run(
        standings_as_of, standings_snapshot=snapshots, teams=[{"division": "A"}] * 4
    )
    assert to_sorted_tuples(
        standings_df,
        "string(as_of_date)",
        "team_id",
        "division",
        "points",
        "division_rank",
    ) == [
        ("2024-12-01", 1, "A", 2, 1),
        ("2025-01-01", 1, "A", 8, 1),
        ("2025-01-01", 2, "A", 8, 1),
        ("2025-01-01", 3, "A", 8, 3),
        ("2025-01-01", 4, "A", None, 4),
        ("2025-01-01", 9, None, 0, 1),
    ]


def test_ingestion_health_counts_all_runs_and_ignores_negative_durations(run):
    runs = table(
        "started_at finished_at status records_fetched",
        ("2025-01-01T23:59:59", "2025-01-02T00:00:01.5", "success", INT_MAX),
        ("2025-01-01T10:00", "2025-01-01T10:00", "failed", 1),
        ("2025-01-01T10:00", "2025-01-01T09:00", "Success", None),
        ("2025-01-01T00:00", None, "running", 0),
        (None, "2025-01-01", None, None),
    )
    assert to_sorted_tuples(
        run(ingestion_health, ingestion_runs=runs).drop("source", "endpoint")
    ) == [
        (None, 1, 0, 0, 0, 1, 0, None),
        (date(2025, 1, 1), 4, 1, 1, 1, 1, 2**31, 1.25),
    ]


def test_lineage_audit_reports_all_run_and_payload_issues(run):
    finished_at = "2025-01-01"
    runs = table(
        "status finished_at records_fetched",
        ("success", finished_at, 2),
        ("success", None, 0),
        ("failed", finished_at, 5),
        ("success", finished_at, None),
        ("success", finished_at, 0),
    )
    # The malformed payload is synthetic test data.
    duplicate_key_payload = '{"standings": [], "standings": "é🏒"}'
    payloads = table(
        "run_id payload",
        (1, duplicate_key_payload),
        (3, "{}"),
        (3, "7"),
        (4, "{}"),
        (5, "{"),
        (9, "{}"),
        (None, "{}"),
    )
    assert to_sorted_tuples(
        run(payload_lineage_audit, ingestion_runs=runs, raw_api_payloads=payloads)
    ) == [
        ("count_mismatch", 4, 4),
        ("count_mismatch", 5, 5),
        ("payload_without_run", None, 7),
        ("payload_without_run", 9, 6),
        ("several_payloads", 3, None),
        ("success_without_payload", 2, None),
        ("unfinished_run", 2, None),
    ]
