"""Test physical plan properties that matter at scale but don't show up in the results for small inputs."""

import re

import pytest

from rinkhouse import session
from rinkhouse.plans.documents.latest import latest_payload
from rinkhouse.plans.loads.snapshots import parse_standings_entries
from rinkhouse.plans.players.scoring import player_season_totals, scoring_leaders
from rinkhouse.plans.players.wide import denormalize_facts
from rinkhouse.session import overriding
from rinkhouse.sources.tables import read_table, read_tables
from tests.support import get_executed_plan, to_sorted_tuples


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_executed_plan(player_season_totals(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,final\)", plan)
    assert "ReadSchema: struct<game_id:bigint,season:int,status:string>" in plan


def test_latest_payload_looks_up_id_before_reading_payload_text(spark, small):
    plan = get_executed_plan(latest_payload(spark, small))
    assert "ReadSchema: struct<id:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(id,", plan)


def test_scoring_leaders_applies_window_group_limit_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(scoring_leaders(spark, small)),
    )


def test_filtering_entries_does_not_reparse_json(spark, small):
    entries = parse_standings_entries(read_table(spark, small, "raw_api_payloads"))
    filtered = entries.filter("reason IS NULL AND team_id > 0")
    assert (
        get_executed_plan(filtered).count("parseJson")
        == get_executed_plan(entries).count("parseJson")
        > 0
    )


def test_denormalize_facts_uses_skew_join_without_broadcast(spark, medium, as_if_large):
    facts, *dimensions = read_tables(
        spark, medium, "player_game_stats", "games", "players", "teams"
    )
    skewed = facts.selectExpr(
        "* EXCEPT (team_id)", "IF(hash(id) > 0, 1, id) AS team_id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, skew_join_conf):
        plan = get_executed_plan(denormalize_facts(skewed, *dimensions))
    assert "Broadcast" not in plan
    assert "SortMergeJoin(skew=true) [team_id" in plan


def test_season_totals_avoid_sort_and_scale_partitions_with_row_count(
    spark, small, as_if_large, monkeypatch
):
    expected = to_sorted_tuples(player_season_totals(spark, small))
    assert "Sort" not in get_executed_plan(player_season_totals(spark, small))
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100)
    totals = player_season_totals(spark, small)
    partitions_match = re.search(
        r"hashpartitioning\(player_id#\w+, game_id#\w+, (\d+)\)",
        get_executed_plan(totals),
    )
    assert (
        int(partitions_match[1])
        >= read_table(spark, small, "player_game_stats").count() / 100
        > 8
    )
    assert to_sorted_tuples(totals) == expected
