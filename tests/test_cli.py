"""End-to-end CLI tests. The API is stubbed with synthetic responses served from `file:` URLs."""

import pytest

from rinkhouse.cli import main
from rinkhouse.jobs import find_jobs
from rinkhouse.streaming.responses import CURRENT_STANDINGS
from rinkhouse.warehouse import Warehouse
from tests.support import frame, make_df, to_sorted_tuples, write_tables


@pytest.fixture
def api(tmp_path):
    (tmp_path / "api/standings").mkdir(parents=True)
    (tmp_path / "api/standings/now").write_text(
        '{"standings": [{"team_id": 1, "season": 2025, "points": 4}]}'
    )
    return (tmp_path / "api").as_uri()


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_end_to_end_from_bootstrap_to_report(spark, run, api, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    run(
        "bootstrap",
        warehouse_dir,
        "from_cli",
        "--data",
        write_tables(tmp_path / "stored", teams=[{}]),
    )
    run("daily", warehouse_dir, api)
    latest_payload_df = spark.sql(
        "SELECT payload FROM from_cli.raw_api_payloads ORDER BY id DESC LIMIT 1"
    )
    assert to_sorted_tuples(latest_payload_df) == [
        ('{"standings":[{"points":4,"season":2025,"team_id":1}]}',)
    ]
    run("refresh", warehouse_dir, write_tables(tmp_path / "feeds"))
    run("recover", warehouse_dir)
    run("readmit", warehouse_dir)
    run("archive", warehouse_dir, "2020-01-01")
    run("job", warehouse_dir, "standings_movement", "--out", tmp_path / "report")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "season", "team_id", "points"
    ) == [(2025, 1, 4)]

    assert to_sorted_tuples(
        spark.table("from_cli.ingestion_runs"), "status", "records_fetched"
    ) == [("success", 1)]
    run("show-run", warehouse_dir, 1)
    assert "daily_standings" in capsys.readouterr().out


def test_daily_raises_and_records_no_run_when_fetch_retry_fails(
    spark, run, api, tmp_path
):
    with pytest.raises(ConnectionError):
        run("daily", tmp_path / "warehouse", f"{api}/missing")
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read("ingestion_runs").isEmpty()
    )


def test_streaming_fetched_responses_updates_ingestion_runs_and_standings(
    spark, run, api, tmp_path
):
    make_df(
        spark, "endpoint string", [("/standings/now",), ("/missing",)]
    ).write.parquet(str(tmp_path / "manifest"))
    run("fetch", tmp_path / "manifest", api, tmp_path / "feeds", "--connections", 2)
    run("stream", tmp_path / "warehouse", tmp_path / "feeds", "ingest")
    runs_df = Warehouse(spark, str(tmp_path / "warehouse")).read("ingestion_runs")
    assert to_sorted_tuples(runs_df, "endpoint", "error_message") == [
        ("/missing", "transport_error"),
        ("/standings/now", None),
    ]

    run("stream", tmp_path / "warehouse", tmp_path / "feeds", "standings")
    standings_df = Warehouse(spark, str(tmp_path / "warehouse")).read(CURRENT_STANDINGS)
    assert to_sorted_tuples(standings_df, "team_id", "points") == [(1, 4)]


def test_help_lists_all_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("job", "--help")
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in find_jobs())


def test_backfill_fetches_missing_days_from_date_specific_paths(
    spark, run, api, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.table("ingestion_runs").replace(
        frame(spark, "ingestion_runs", {"endpoint": "/standings"})
    )
    (tmp_path / "api/standings/2024-05-02").write_text('{"standings": [{"points": 9}]}')
    run(
        "backfill",
        warehouse.location,
        api,
        "2024-05-01",
        "2024-05-02",
        "--path",
        "endpoint || '/' || fetch_date",
    )
    assert to_sorted_tuples(
        warehouse.read("standings_snapshot"), "string(snapshot_date)", "points"
    ) == [("2024-05-02", 9)]
