import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rinkhouse.session import overriding, get_shuffle_partitions
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.tables import read_table
from rinkhouse.streaming import boxscores, games, responses, runner
from rinkhouse.warehouse import Table, Warehouse
from tests.support import SPECS, frame, to_sorted_tuples, write_tables


class StreamHarness:
    """A test warehouse and its landing zones. Each `resume` recreates the job to simulate an application restart."""

    def __init__(self, spark, folder, define_job, *feeds):
        self.folder = Path(folder)
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self.define_job = define_job
        self.landings = {
            feed: LandingZone(spark, str(folder / feed), SPECS[feed].ddl)
            for feed in feeds
        }
        for feed in feeds:
            (folder / feed).mkdir()

    def resume(self, **rows_by_feed):
        for feed, rows in rows_by_feed.items():
            self.landings[feed].deliver(frame(self.warehouse.spark, feed, *rows))
        self.define_job(
            self.warehouse, *(landing.stream() for landing in self.landings.values())
        ).catch_up()

    def crash_after_first_commit(self, monkeypatch, **rows_by_feed):
        """Fail after the first table commit but before checkpointing, so the batch is replayed on restart."""
        original_commit = Table._commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_commit", commit_then_fail)
            self.resume(**rows_by_feed)


def make_timestamp(time):
    return datetime.fromisoformat(f"2025-03-09T{time}")


def test_requests_are_ingested_exactly_once_and_idle_restart_writes_nothing(
    spark, tmp_path, monkeypatch
):
    def make_responses(*request_ids):
        return [
            {"request_id": request_id, "http_status": 200, "body": "{}"}
            for request_id in request_ids
        ]

    harness = StreamHarness(
        spark, tmp_path, responses.ingest_responses, "api_responses"
    )
    harness.resume(api_responses=make_responses(5, 5, 6))
    harness.crash_after_first_commit(monkeypatch, api_responses=make_responses(5, 1))
    harness.resume()
    assert to_sorted_tuples(
        harness.warehouse.read("ingestion_runs", "request_id"),
        "request_id",
        "run_id",
        "status",
    ) == [
        (1, 3, "success"),
        (5, 1, "success"),
        (6, 2, "success"),
    ]
    assert to_sorted_tuples(harness.warehouse.read("raw_api_payloads"), "run_id") == [
        (1,),
        (2,),
        (3,),
    ]
    files_before = set(tmp_path.rglob("*"))
    harness.resume()
    assert set(tmp_path.rglob("*")) == files_before


def test_late_and_invalid_game_updates_are_not_applied(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, games.apply_game_updates, "game_updates")
    harness.resume(
        game_updates=[
            {"game_id": 1, "status": "final", "updated_at": make_timestamp("03:00")}
        ]
    )
    harness.resume(
        game_updates=[
            {
                "update_id": 2,
                "game_id": 1,
                "status": "final",
                "updated_at": make_timestamp("02:30"),
            },
            {
                "update_id": 3,
                "game_id": 1,
                "status": "live",
                "updated_at": make_timestamp("04:00"),
            },
            {
                "update_id": 4,
                "game_id": 1,
                "status": "final",
                "updated_at": make_timestamp("04:00"),
                "home_team_id": 9,
            },
        ]
    )
    assert to_sorted_tuples(
        harness.warehouse.read("games", "update_id"), "game_id", "update_id"
    ) == [(1, 1)]
    assert to_sorted_tuples(harness.warehouse.quarantine("games").read(), "reason") == [
        ("unknown_reference",)
    ]


def test_late_update_merges_sessions_and_is_counted_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_update(update_id, time):
        return {
            "update_id": update_id,
            "game_id": 1,
            "updated_at": make_timestamp(time),
        }

    harness = StreamHarness(spark, tmp_path, games.track_sessions, "game_updates")
    harness.resume(
        game_updates=[
            make_update(1, "01:45"),
            make_update(2, "02:45"),
            make_update(3, "03:15:00.000001"),
        ]
    )
    assert harness.warehouse.read(games.FEED_SESSIONS).count() == 3
    harness.crash_after_first_commit(
        monkeypatch, game_updates=[make_update(4, "02:15"), make_update(1, "01:45")]
    )
    harness.resume()
    assert to_sorted_tuples(harness.warehouse.read(games.FEED_SESSIONS)) == [
        (1, make_timestamp("01:45"), make_timestamp("02:45"), 3, False),
        (
            1,
            make_timestamp("03:15:00.000001"),
            make_timestamp("03:15:00.000001"),
            1,
            False,
        ),
    ]


def test_player_totals_deduplicate_lines_and_games_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_line(line_id, game_id):
        return {"line_id": line_id, "player_id": 1, "game_id": game_id, "goals": 2}

    harness = StreamHarness(
        spark, tmp_path, boxscores.track_player_totals, "boxscore_lines"
    )
    harness.resume(boxscore_lines=[make_line(1, 1), make_line(2, None)])
    harness.crash_after_first_commit(
        monkeypatch, boxscore_lines=[make_line(1, 1), make_line(3, 1), make_line(4, 2)]
    )
    harness.resume()
    assert to_sorted_tuples(
        harness.warehouse.read(boxscores.PLAYER_TOTALS),
        "line_count",
        "games_played",
        "goals",
    ) == [(4, 2, 8)]


def test_goal_is_unconfirmed_until_matching_update_arrives(spark, tmp_path):
    goal = {
        "game_id": 1,
        "team_id": 1,
        "goals": 2,
        "recorded_at": make_timestamp("03:30"),
    }
    update = {
        "game_id": 1,
        "home_team_id": 1,
        "away_team_id": 1,
        "home_score": 2,
        "away_score": 2,
    }
    harness = StreamHarness(
        spark, tmp_path, boxscores.match_goals, "boxscore_lines", "game_updates"
    )
    harness.resume(boxscore_lines=[goal])
    assert to_sorted_tuples(boxscores.get_goal_confirmations(harness.warehouse)) == [
        (1, None, 1, None)
    ]
    times = ["02:29:59.999999", "02:30", "03:29:58.5", "03:30", "03:30:00.000001"]
    harness.resume(
        boxscore_lines=[goal],
        game_updates=[update | {"updated_at": make_timestamp(time)} for time in times],
    )
    assert to_sorted_tuples(boxscores.get_goal_confirmations(harness.warehouse)) == [
        (1, 2, 1, 3600),
        (1, 3, 1, 1),
        (1, 4, 1, 0),
    ]


def test_backlog_in_multiple_batches_matches_single_batch(spark, awkward, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"), SPECS["api_responses"].ddl)
    landing.deliver(read_table(spark, awkward, "api_responses").repartition(3))
    results, batch_counts = [], []
    for stream_df in (landing.stream(), landing.stream(max_bytes_per_batch=1)):
        warehouse = Warehouse.empty(spark)
        responses.monitor_errors(warehouse, stream_df).catch_up()
        results.append(to_sorted_tuples(warehouse.read(responses.ERROR_WINDOWS)))
        batch_counts.append(warehouse.table(responses.ERROR_WINDOWS).version().number)
    assert batch_counts == [1, 3]
    assert results[0] == results[1]


def test_goal_join_distributes_skewed_game_across_partitions(
    spark, warehouse, as_if_large
):
    goal = {
        "game_id": 1,
        "team_id": 1,
        "goals": 1,
        "recorded_at": make_timestamp("03:30"),
    }
    update = {
        "game_id": 1,
        "home_team_id": 1,
        "home_score": 1,
        "updated_at": make_timestamp("03:10"),
    }
    lines_df = frame(spark, "boxscore_lines", *[goal] * 400)
    updates_df = frame(spark, "game_updates", update)
    job = boxscores.match_goals(warehouse, lines_df, updates_df)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = Counter(
            to_sorted_tuples(
                job.rows.filter("update_id IS NOT NULL"), "spark_partition_id()"
            )
        )
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 200


def test_small_parts_are_compacted_and_batches_use_session_shuffle_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_PARTS_FUSED", 3)
    landing = LandingZone(spark, str(tmp_path), "season int")
    table = warehouse.table("seasons")
    partition_counts = set()
    landing.deliver(
        spark.range(0, 14, numPartitions=14).selectExpr("int(id) AS season")
    )

    def append_batch(batch_df, batch_name):
        partition_counts.add(get_shuffle_partitions(batch_df.sparkSession))
        table.write(batch_df, batch_name)

    stream_df = landing.stream(max_bytes_per_batch=1)
    runner.StreamJob(
        warehouse,
        "seasons",
        stream_df,
        append_batch,
        appends_to=[table],
        state_partitions=2,
    ).catch_up()
    assert to_sorted_tuples(table.read(), "season") == [
        (season,) for season in range(14)
    ]
    assert to_sorted_tuples(table.read().groupBy("part").count(), "count") == [
        (1,),
        (1,),
        (3,),
        (9,),
    ]
    assert partition_counts == {get_shuffle_partitions(spark)}


def test_standings_stream_reads_only_attached_and_committed_payloads(
    spark, tmp_path, monkeypatch
):
    def make_payload(team_id):
        return {
            "id": team_id,
            "payload": json.dumps(
                {"standings": [{"team_id": team_id, "season": 2025}]}
            ),
        }

    warehouse = Warehouse.branch(
        spark,
        write_tables(tmp_path, raw_api_payloads=[make_payload(1)]),
        "raw_api_payloads",
    )
    payloads_table = warehouse.table("raw_api_payloads")
    responses.follow_standings(warehouse).catch_up()
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", lambda *_: None)
        payloads_table.write(frame(spark, "raw_api_payloads", make_payload(2)), "lost")
    payloads_table.write(frame(spark, "raw_api_payloads", make_payload(3)), "kept")
    responses.follow_standings(warehouse).catch_up()
    assert to_sorted_tuples(warehouse.read(responses.CURRENT_STANDINGS), "team_id") == [
        (1,),
        (3,),
    ]


def test_goal_join_stores_each_update_in_state_once(spark, tmp_path):
    update = {
        "game_id": 1,
        "home_team_id": 1,
        "away_team_id": 2,
        "home_score": 1,
        "away_score": 1,
    }
    harness = StreamHarness(
        spark, tmp_path, boxscores.match_goals, "boxscore_lines", "game_updates"
    )
    harness.landings["game_updates"].deliver(
        frame(spark, "game_updates", *[update] * 50)
    )
    job = boxscores.match_goals(
        harness.warehouse, *(landing.stream() for landing in harness.landings.values())
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert (
        sum(
            operator.numRowsUpdated
            for operator in state_operators
            if operator.operatorName == "symmetricHashJoin"
        )
        == 50
    )
