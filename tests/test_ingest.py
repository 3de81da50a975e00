"""Ingestion tests. All API responses, including the malformed ones, are synthetic."""

from datetime import date, datetime
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import lit

from rinkhouse.plans.ingest.backfill import run_backfill
from rinkhouse.plans.ingest.bulk import (
    append_responses,
    build_daily_batch_load,
    raw_payload_append,
)
from rinkhouse.plans.ingest.daily import load_daily_standings
from rinkhouse.plans.ingest.fetch import fetch
from rinkhouse.plans.ingest.ledger import (
    BatchLoad,
    RunLabels,
    close_runs_where,
    with_request_keys,
)
from rinkhouse.plans.ingest.recovery import recover_runs
from rinkhouse.plans.ingest.shared import shared_warehouse_ingest
from rinkhouse.plans.loads.snapshots import parse_standings_entries
from rinkhouse.schema import API_RESPONSES
from rinkhouse.sources.api import dated_replay_transport, http_transport
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.tables import read_table
from tests.support import (
    INVALID,
    with_read_counter,
    exact_json,
    get_executed_plan,
    frame,
    make_df,
    stored_rows,
    to_sorted_tuples,
)

NOW = datetime(2025, 3, 16, 8)


def responses(spark, *rows):
    defaults = {
        "endpoint": "/standings/now",
        "http_status": 200,
        "body": '{"standings": [1, 2]}',
    }
    return frame(spark, "api_responses", *(defaults | row for row in rows))


def test_batch_load_opens_runs_stores_payloads_then_closes_runs(spark, warehouse):
    batch_df = with_request_keys(
        responses(spark, {}, {"http_status": 503}, {"body": "[]"}, {"body": "{} x"})
    )
    load = BatchLoad(warehouse, batch_df, "first", RunLabels("job", "api"))

    load.open_runs()
    opened_runs = to_sorted_tuples(
        warehouse.read("ingestion_runs"),
        "dag_id",
        "source",
        "status",
        "records_fetched",
        "finished_at",
    )
    assert opened_runs == [("job", "api", "running", 0, None)] * 4
    assert warehouse.read("raw_api_payloads").isEmpty()

    load.store_documents()
    assert to_sorted_tuples(
        warehouse.read("raw_api_payloads"), "run_id", "payload"
    ) == [(1, '{"standings":[1,2]}'), (3, "[]")]

    load.close_runs(now=NOW)
    closed_runs_df = warehouse.read("ingestion_runs")
    assert to_sorted_tuples(
        closed_runs_df,
        "run_id",
        "status",
        "records_fetched",
        "error_message",
        "finished_at",
    ) == [
        (1, "success", 2, None, NOW),
        (2, "failed", 0, "http_error", NOW),
        (3, "failed", 0, "uncountable", NOW),
        (4, "failed", 0, "invalid_json", NOW),
    ]


def test_close_runs_where_updates_only_matching_runs(spark):
    runs_df = frame(
        spark, "ingestion_runs", *[{"status": "running", "error_message": "kept"}] * 2
    )
    updated_df = close_runs_where(
        runs_df, "run_id IN (2, 9)", {"status": lit("success")}, NOW
    )
    assert to_sorted_tuples(
        updated_df, "run_id", "status", "finished_at", "error_message"
    ) == [
        (1, "running", None, "kept"),
        (2, "success", NOW, "kept"),
    ]


def test_replaying_a_day_preserves_keys_and_other_partitions(spark, warehouse):
    responses_df = responses(
        spark, {"requested_at": "2025-01-01"}, {"requested_at": "2025-01-02"}
    )
    build_daily_batch_load(warehouse, responses_df).run()
    raw_table = warehouse.table("raw_api_payloads")
    rows_before = to_sorted_tuples(raw_table.read())
    folders_before = raw_table.version().folders
    build_daily_batch_load(warehouse, responses_df.filter("request_id = 2")).run()
    assert to_sorted_tuples(raw_table.read()) == rows_before
    assert [
        day
        for day, folder in raw_table.version().folders.items()
        if folder == folders_before[day]
    ] == ["2025-01-01"]


def test_append_continues_key_sequence_and_skips_existing_requests(spark, warehouse):
    append_responses(
        warehouse, responses(spark, {"request_id": 50}, {"request_id": 40}), "first"
    )
    for _ in range(2):
        append_responses(
            warehouse,
            responses(spark, {"request_id": 50}, {"request_id": 7}, {"request_id": 7}),
            "second",
        )
    assert to_sorted_tuples(
        warehouse.read("ingestion_runs", "request_id"), "run_id", "request_id"
    ) == [(1, 40), (2, 50), (3, 7)]
    assert to_sorted_tuples(warehouse.read("raw_api_payloads"), "id", "run_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_appended_payloads_match_response_bodies(spark, data_dir):
    existing_rows = stored_rows(data_dir, "raw_api_payloads")
    max_payload_id = max((row["id"] for row in existing_rows), default=0)
    max_run_id = max(
        (row["run_id"] for row in stored_rows(data_dir, "ingestion_runs")), default=0
    )
    valid_responses = {
        row["request_id"]: row
        for row in stored_rows(data_dir, "api_responses")
        if row["http_status"] not in (None, *range(400, 600))
        and exact_json(row["body"]) is not INVALID
    }
    actual = to_sorted_tuples(raw_payload_append(spark, data_dir))
    assert actual[: len(existing_rows)] == sorted(
        tuple(row.values()) for row in existing_rows
    )
    assert [(*row[:4], exact_json(row[4])) for row in actual[len(existing_rows) :]] == [
        (
            max_payload_id + n,
            max_run_id + n,
            row["endpoint"],
            row["requested_at"],
            exact_json(row["body"]),
        )
        for n, (_, row) in enumerate(sorted(valid_responses.items()), 1)
    ]


def test_daily_load_retries_once_and_skips_loaded_days(spark, warehouse):
    responses_df = responses(
        spark,
        {"requested_at": "2023-12-31T23:59:59"},
        {"requested_at": "2024-01-01T06:05", "body": '{"standings": 7}'},
        {"requested_at": "2024-01-01T06:00", "http_status": None},
        {"requested_at": "2024-01-02T06:00", "http_status": 500},
        {"requested_at": "2024-01-02T06:05", "body": "<html>"},
        {"requested_at": "2024-01-02T06:10"},
        {"requested_at": "2024-01-03T06:00"},
    )
    first_run = (date(2024, 1, 1), 1, 2, "/standings/now", "running", 0, 1)
    assert to_sorted_tuples(
        load_daily_standings(responses_df.filter("request_id < 7"), warehouse.location)
    ) == [first_run]
    assert to_sorted_tuples(load_daily_standings(responses_df, warehouse.location)) == [
        first_run,
        (date(2024, 1, 3), 2, 7, "/standings/now", "success", 2, 1),
    ]


def test_recovery_is_idempotent_and_closes_only_interrupted_batches(spark, warehouse):
    BatchLoad(
        warehouse, with_request_keys(responses(spark, {"request_id": 9})), "finished"
    ).run()
    interrupted_load = BatchLoad(
        warehouse,
        with_request_keys(responses(spark, {}, {"body": "1"}, {"body": ""})),
        "open",
    )
    interrupted_load.open_runs()
    interrupted_load.store_documents()
    runs_table = warehouse.table("ingestion_runs")
    version_before = runs_table.version()
    recover_runs(warehouse, NOW)
    recover_runs(warehouse)
    assert to_sorted_tuples(
        runs_table.read(only=["open"]),
        "run_id",
        "status",
        "error_message",
        "finished_at",
    ) == [
        (1, "success", None, NOW),
        (2, "failed", "uncountable", NOW),
        (3, "failed", "no_payload", NOW),
    ]
    assert runs_table.version().number == version_before.number + 1
    assert (
        runs_table.version().folders["finished"] == version_before.folders["finished"]
    )


def test_http_calls_are_retried_once_and_not_repeated_by_spark_actions(spark, tmp_path):
    def fake_urlopen(url, timeout):
        name = url.rpartition("/")[2]
        with open(tmp_path / name, "a") as log:
            log.write(".")
            call_count = log.tell()
        if name == "down":
            raise TimeoutError
        if name == "gone" or (name == "flaky" and call_count == 1):
            raise HTTPError(url, 404, "", {}, BytesIO(b"{}"))
        return addinfourl(BytesIO('"é"'.encode()), {}, url, 203)

    manifest_df = make_df(
        spark, "endpoint string", [("/a b",), ("/down",), ("/flaky",), ("/gone",)]
    )
    responses_df = fetch(
        manifest_df,
        "https://host.invalid",
        http_transport(connections=2, open_url=fake_urlopen),
    )
    for _ in range(2):
        assert to_sorted_tuples(responses_df.drop("url")) == [
            ("/a b", 1, 203, '"é"', True),
            ("/down", 2, None, None, False),
            ("/flaky", 2, 203, '"é"', True),
            ("/gone", 2, 404, "{}", False),
        ]
    call_counts = {log.name: len(log.read_text()) for log in tmp_path.iterdir()}
    assert call_counts == {"a%20b": 1, "down": 2, "flaky": 2, "gone": 2}


def test_responses_round_trip_through_json_lines_landing_zone(spark, awkward, tmp_path):
    responses_df = read_table(spark, awkward, "api_responses")
    landing = LandingZone(spark, str(tmp_path), API_RESPONSES.ddl, "json")
    landing.deliver(responses_df)
    assert to_sorted_tuples(landing.read()) == to_sorted_tuples(responses_df)
    (tmp_path / "damaged.json").write_text('{"request_id": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        landing.read().collect()


def test_fetch_rejects_non_utf8_body_without_lossy_decoding(spark):
    transport = http_transport(
        1, open_url=lambda url, timeout: addinfourl(BytesIO(b'"\xe9"'), {}, url, 200)
    )
    responses_df = fetch(
        make_df(spark, "endpoint string", [("/latin",)]),
        "https://host.invalid",
        transport,
    )
    assert to_sorted_tuples(responses_df, "http_status", "body", "ok") == [
        (200, None, False)
    ]


def test_payloads_exceeding_parser_limits_are_stored_counted_and_flattened(
    spark, warehouse
):
    long_text = "é" * 20_000_001
    long_name = "n" * 50_001
    long_number = "7" * 1001
    bodies = [
        f'{{"standings":"{long_text}"}}',
        f'{{"standings":{{"{long_name}a":1,"{long_name}b":2}}}}',
        f'{{"standings":[{{"points":3}},{{"points":{long_number}}}]}}',
        f'{{"deep":{"[" * 5000}{"]" * 5000},"standings":[{{"points":4}}]}}',
    ]
    responses_df = responses(
        spark, *({"body": f" {body}"} for body in bodies), {"body": bodies[2] + "]"}
    )
    BatchLoad(warehouse, with_request_keys(responses_df), "large").run()
    outcomes = to_sorted_tuples(
        warehouse.read("ingestion_runs"), "run_id", "records_fetched", "error_message"
    )
    assert outcomes == [
        (1, 20_000_001, None),
        (2, 2, None),
        (3, 2, None),
        (4, 1, None),
        (5, 0, "invalid_json"),
    ]
    payloads_df = warehouse.read("raw_api_payloads")
    assert [
        payload == body
        for (_, payload), body in zip(
            to_sorted_tuples(payloads_df, "id", "payload"), bodies
        )
    ] == [True] * 4
    entries = to_sorted_tuples(
        parse_standings_entries(payloads_df),
        "payload_id",
        "entry_no",
        "points",
        "reason",
    )
    assert entries == [(3, 0, 3, None), (3, 1, None, "bad_type"), (4, 0, 4, None)]


def test_three_loaders_share_key_sequences_and_record_own_timestamps(spark, awkward):
    rows = shared_warehouse_ingest(spark, awkward).toArrow().to_pylist()
    assert len({row["request_id"] for row in rows}) == len(rows)
    non_standings_ids = {
        row["request_id"]
        for row in stored_rows(awkward, "api_responses")
        if row["endpoint"] != "/standings/now"
    }
    assert {
        row["request_id"] for row in rows if row["load_no"] != 2
    } == non_standings_ids
    for table, key_col, output_col, count_col in [
        ("ingestion_runs", "run_id", "run_id", "visible_runs"),
        ("raw_api_payloads", "id", "payload_id", "visible_payloads"),
    ]:
        existing_keys = [row[key_col] for row in stored_rows(awkward, table)]
        for load_no in (1, 2, 3):
            loaded_rows = [
                row
                for row in rows
                if row["load_no"] == load_no and row[output_col] is not None
            ]
            assert min(row[output_col] for row in loaded_rows) > max(existing_keys)
            existing_keys += [row[output_col] for row in loaded_rows]
            assert (
                {row[count_col] for row in loaded_rows}
                == {len(existing_keys)}
                == {len(set(existing_keys))}
            )
    assert all(
        row["fetched_at"]
        == (row["payload_id"] and datetime(2025, 3, 16, row["load_no"]))
        for row in rows
    )


def test_backfill_resumes_after_crash_sets_snapshot_date_and_skips_filled_days(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    def backfill():
        date_range = (date(2024, 5, 1), date(2024, 5, 2))
        transport = dated_replay_transport(recorded_df)
        return to_sorted_tuples(
            run_backfill(spark, warehouse.location, *date_range, "", transport),
            "day(fetch_date)",
            "outcome",
        )

    recorded_df = responses(
        spark,
        {"requested_at": "2024-05-02T23:59", "body": '{"standings": [{"points": 9}]}'},
    )
    warehouse.table("ingestion_runs").replace(
        frame(spark, "ingestion_runs", {"endpoint": "/standings/now"})
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLoad, "close_runs", simulate_crash)
        backfill()
    assert backfill() == [(1, "unavailable"), (2, "filled")]
    assert backfill() == [(1, "unavailable")]
    assert to_sorted_tuples(
        warehouse.read("standings_snapshot"), "snapshot_date", "points"
    ) == [(date(2024, 5, 2), 9)]
    assert to_sorted_tuples(warehouse.read("ingestion_runs"), "status") == [
        (None,),
        ("success",),
    ]


def test_backfill_does_not_broadcast_gaps_or_ingestion_runs(spark, warehouse):
    warehouse.table("ingestion_runs").replace(
        frame(spark, "ingestion_runs", {"endpoint": "/standings/now"})
    )
    transport = dated_replay_transport(
        responses(spark, {"requested_at": "2024-05-02T12:00", "body": "{}"})
    )
    gaps_df = run_backfill(
        spark, warehouse.location, date(2024, 1, 1), date(2024, 12, 31), "", transport
    )
    assert "Broadcast" not in get_executed_plan(gaps_df)
    outcome_counts_df = gaps_df.groupBy("outcome", "still_missing").count()
    assert to_sorted_tuples(outcome_counts_df) == [
        ("filled", False, 1),
        ("unavailable", True, 365),
    ]


def test_open_runs_does_not_rescan_responses(spark, warehouse, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)
    original_open_runs = BatchLoad.open_runs
    reads_during_open = []

    def open_runs_and_count_reads(load):
        reads_before = read_counter.value
        original_open_runs(load)
        reads_during_open.append(read_counter.value - reads_before)

    monkeypatch.setattr(BatchLoad, "open_runs", open_runs_and_count_reads)
    append_responses(
        warehouse, with_read_counter(responses(spark, {}, {}), read_counter), "first"
    )
    assert reads_during_open == [0] and warehouse.read("ingestion_runs").count() == 2


def test_append_handles_empty_batches_nulls_and_duplicate_ids(
    spark, warehouse, as_if_large
):
    edge_case_rows = [
        {"request_id": 7},
        {"request_id": 7},
        {"request_id": 8, "body": None},
        {"request_id": None},
    ]
    late_rows = [{"request_id": 7}, {"request_id": 6, "http_status": None}]
    for batch_no, rows in enumerate([[], edge_case_rows, late_rows]):
        append_responses(warehouse, responses(spark, *rows), f"batch-{batch_no}")
    assert to_sorted_tuples(
        warehouse.read("ingestion_runs", "request_id"),
        "request_id",
        "run_id",
        "error_message",
    ) == [
        (6, 4, "transport_error"),
        (7, 2, None),
        (8, 3, "invalid_json"),
    ]
    assert to_sorted_tuples(warehouse.read("raw_api_payloads"), "id", "run_id") == [
        (2, 2)
    ]
