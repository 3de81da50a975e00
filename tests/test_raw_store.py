from datetime import datetime

import pytest

from rinkhouse.plans.documents.archive import (
    ARCHIVE,
    archive_payloads,
    raw_payload_archive,
)
from rinkhouse.plans.documents.content import payload_json_normalize
from rinkhouse.plans.documents.drift import profile_json_paths
from rinkhouse.warehouse import Table, Warehouse
from tests.support import (
    INVALID,
    exact_json,
    frame,
    stored_rows,
    to_sorted_tuples,
    write_tables,
)


def test_json_normalization_detects_duplicate_bodies(spark, data_dir):
    responses = sorted(
        stored_rows(data_dir, "api_responses"), key=lambda row: row["request_id"]
    )
    bodies = {row["request_id"]: exact_json(row["body"]) for row in responses}
    expected = [
        (
            (request_id, False, INVALID, None)
            if body is INVALID
            else (
                request_id,
                True,
                body,
                next(other_id for other_id in bodies if bodies[other_id] == body),
            )
        )
        for request_id, body in bodies.items()
    ]
    actual = to_sorted_tuples(payload_json_normalize(spark, data_dir))
    assert [
        (request_id, valid, exact_json(text), first_id)
        for request_id, valid, text, first_id in actual
    ] == expected


def test_json_path_profile_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    payload = (
        '{"a": {"gone": 1}, "a": '
        + "[" * 20
        + '1e400, 1e400, "x", 0.5'
        + "]" * 20
        + "}"
    )
    profile = profile_json_paths(
        frame(spark, "raw_api_payloads", {"payload": payload}, {"payload": payload})
    )
    assert to_sorted_tuples(
        profile, "json_path", "json_type", "occurrences", "documents"
    ) == [
        ("$", "object", 2, 2),
        *(("$.a" + "[]" * depth, "array", 2, 2) for depth in range(20)),
        ("$.a" + "[]" * 20, "number", 6, 2),
        ("$.a" + "[]" * 20, "string", 2, 2),
    ]


def test_archiving_is_lossless_and_retains_latest_document_per_endpoint(
    spark, data_dir
):
    documents = sorted(
        stored_rows(data_dir, "raw_api_payloads"), key=lambda row: row["id"]
    )
    latest_ids = {row["endpoint"]: row["id"] for row in documents}

    def get_archive_month(row):
        is_expired = row["fetched_at"] and row["fetched_at"] < datetime(2024, 12, 1)
        return (
            row["fetched_at"].isoformat()[:7]
            if is_expired and row["id"] != latest_ids[row["endpoint"]]
            else None
        )

    assert to_sorted_tuples(raw_payload_archive(spark, data_dir)) == [
        (*row.values(), get_archive_month(row)) for row in documents
    ]


def test_archive_rerun_after_failure_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    fetch_dates = ["2024-01-05", "2024-02-05", "2024-02-20", "2024-01-01"]
    data_dir = write_tables(
        tmp_path,
        raw_api_payloads=[{"fetched_at": fetch_date} for fetch_date in fetch_dates],
    )
    warehouse = Warehouse.branch(spark, data_dir, "raw_api_payloads")
    original_merge = Table.merge

    def fail_on_raw_table_merge(table, *args):
        if table.spec.name == "raw_api_payloads":
            raise InterruptedError
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "merge", fail_on_raw_table_merge)
        archive_payloads(warehouse, datetime(2024, 2, 10))
    assert (
        warehouse.read(ARCHIVE).count(),
        warehouse.read("raw_api_payloads").count(),
    ) == (2, 4)

    archive_payloads(warehouse, datetime(2024, 3, 1))
    assert to_sorted_tuples(warehouse.read("raw_api_payloads"), "id") == [(4,)]
    assert to_sorted_tuples(warehouse.table(ARCHIVE).read(), "id", "part") == [
        (1, "partition-2024-01"),
        (2, "partition-2024-02"),
        (3, "partition-2024-02"),
    ]
