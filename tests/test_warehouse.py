from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rinkhouse.plans.loads.bootstrap import bootstrap_warehouse, warehouse_bootstrap
from rinkhouse.plans.loads.corrections import merge_box_scores
from rinkhouse.plans.loads.dimensions import load_games, parse_scheduled_games
from rinkhouse.schema import TABLES, TableSpec
from rinkhouse.sources.scratch import materialize, get_shared_root
from rinkhouse.sources.tables import read_table
from rinkhouse.warehouse import DuplicateKeyError, Table, Warehouse
from tests.support import (
    with_read_counter,
    frame,
    make_df,
    sample_dir,
    stored_rows,
    to_sorted_tuples,
    write_tables,
)

NOTES = TableSpec.derived("notes", "id DIV 10", id="bigint", note="string")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, NOTES, str(tmp_path / "with space"))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.ddl, rows)


def content(table):
    return to_sorted_tuples(table.read(), "id", "note")


def test_write_overwrites_only_target_part(table, notes):
    assert content(table) == []
    assert table.write(notes((1, "a/b"), (2, "c d"), (3, "c d")), col("note")) == [
        "a/b",
        "c d",
    ]
    table.write(notes((4, "new")), "c d")
    assert content(table) == [(1, "a/b"), (4, "new")]
    table.write(notes(), "a/b")
    assert content(table) == [(4, "new")]


def test_reads_use_snapshot_isolation(table, notes):
    table.replace(notes((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "'new' AS note"))
    assert to_sorted_tuples(snapshot_df, "id", "note") == [(1, "old")]
    assert content(table) == [(2, "new")]


def test_failed_write_leaves_table_unchanged(spark, table, notes):
    table.replace(notes((1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, numPartitions=8).selectExpr(
                "id", "IF(id = 7, raise_error('lost'), '') AS note"
            )
        )
    assert content(table) == [(1, "old")]


def test_merge_rewrites_only_affected_partitions(table, notes):
    table.write(notes((1, "a"), (11, "b"), (21, "c")), "history")
    table.upsert(notes((1, "A")), ["id"])
    folders_before = table.version().folders
    table.write(notes((22, "d")), "appended")
    table.upsert(notes((11, "B"), (31, "E")), ["id"])
    folders_after = table.version().folders
    assert content(table) == [(1, "A"), (11, "B"), (21, "c"), (22, "d"), (31, "E")]
    assert [
        part
        for part in folders_after
        if folders_after[part] == folders_before.get(part)
    ] == ["partition-0"]


def test_merge_is_idempotent_per_change_id(table, notes):
    for change_id in ("first", "first", "second"):
        table.merge(
            notes((1, "")),
            lambda existing_df: existing_df.drop("part").union(notes((1, change_id))),
            change_id,
        )
    assert content(table) == [(1, "first"), (1, "second")]


def test_concurrent_write_conflict_rejects_second_commit(table, notes):
    def merge_with_concurrent_write(existing_df):
        table.replace(notes((1, "winner")))
        return notes((1, "loser"))

    with pytest.raises(FileExistsError):
        table.merge(notes((1, "")), merge_with_concurrent_write)
    assert content(table) == [(1, "winner")]


def test_branch_writes_do_not_modify_source(spark, tmp_path):
    data_dir = write_tables(tmp_path, teams=[{"name": "old"}])
    parent_branch = Warehouse.branch(spark, data_dir, "teams")
    parent_branch.table("teams").write(
        frame(spark, "teams", {"team_id": 2, "name": "new"}), "more"
    )
    child_branch = Warehouse.branch(spark, parent_branch.location, "teams")
    assert to_sorted_tuples(child_branch.read("teams"), "name") == [("new",), ("old",)]
    child_branch.table("teams").replace(frame(spark, "teams"))
    locations = (data_dir, parent_branch.location, child_branch.location)
    assert [read_table(spark, location, "teams").count() for location in locations] == [
        1,
        2,
        0,
    ]


def test_bootstrap_reports_metadata_and_counts_for_every_column(spark, data_dir):
    parent_tables = {
        "run_id": "ingestion_runs",
        "game_id": "games",
        "player_id": "players",
    }
    expected = []
    for name, spec in TABLES.items():
        rows = [] if name == "seasons" else stored_rows(data_dir, name)
        for ordinal, column in enumerate(spec.columns, 1):
            required = ordinal == 1 or column in (
                "dag_id",
                "source",
                "endpoint",
                "payload",
                "name",
                "full_name",
            )
            parent_table = (
                None
                if ordinal == 1
                else (
                    "teams" if column.endswith("team_id") else parent_tables.get(column)
                )
            )
            null_count = sum(row[column] is None for row in rows)
            expected.append(
                (name, column, ordinal, required, parent_table, len(rows), null_count)
            )
    assert len(expected) == 66
    assert to_sorted_tuples(warehouse_bootstrap(spark, data_dir)) == sorted(expected)


def test_published_tables_match_declared_schema_and_reflect_commits_immediately(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", teams=[{"name": "a"}])
    location = str(tmp_path / "ware house")
    bootstrap_warehouse(spark, "published", location, data_dir)
    files_before = set(Path(location).rglob("*"))
    bootstrap_warehouse(spark, "published", location, data_dir)
    assert set(Path(location).rglob("*")) == files_before
    for name, spec in TABLES.items():
        expected_dtypes = [(field.name, field.type) for field in spec.fields]
        assert (
            spark.table(f"published.{name}").dtypes
            == read_table(spark, location, name).dtypes
            == expected_dtypes
        )

    teams_table = Warehouse(spark, location).table("teams")
    teams_table.write(frame(spark, "teams", {"name": "b"}), "more")
    assert to_sorted_tuples(spark.table("published.teams"), "name") == [("a",), ("b",)]
    for name in "cd":
        teams_table.replace(frame(spark, "teams", {"name": name}))
        assert to_sorted_tuples(spark.table("published.teams"), "name") == [(name,)]
    assert set(Path(location).rglob("*")) >= files_before


def test_publish_switches_versions_atomically(spark, warehouse, monkeypatch):
    teams_table = warehouse.table("teams")
    original_sql = spark.sql
    snapshots = []
    teams_table.write(frame(spark, "teams", {"name": "old"}), "first")
    warehouse.publish("switched")

    def snapshot_then_execute(statement):
        snapshots.append(to_sorted_tuples(spark.table("switched.teams"), "name"))
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", snapshot_then_execute)
    teams_table.replace(frame(spark, "teams", {"name": "new"}))
    snapshot_then_execute("SELECT 1")
    assert len(snapshots) > 2 and snapshots == [[("old",)]] * (len(snapshots) - 1) + [
        [("new",)]
    ]


def test_duplicate_keys_are_rejected_and_deleted_keys_are_not_reused(spark, warehouse):
    runs_table = warehouse.table("ingestion_runs")
    runs_table.write(
        frame(spark, "ingestion_runs", {"run_id": 5}, {"run_id": 11}), "first"
    )
    with pytest.raises(DuplicateKeyError, match="run_id 11"):
        runs_table.write(
            frame(spark, "ingestion_runs", {"run_id": 11}, {"run_id": 12}), "second"
        )
    runs_table.write(frame(spark, "ingestion_runs", {"run_id": 7}), "third")
    assert to_sorted_tuples(runs_table.read(), "run_id") == [(5,), (7,), (11,)]
    runs_table.replace(runs_table.read().filter("run_id < 11"))
    assert runs_table.last_key() == runs_table.last_key("first") == 11


def test_latest_version_is_resolved_after_each_commit(warehouse):
    runs_table = warehouse.table("ingestion_runs")
    for version_number in range(20):
        assert (runs_table.version().number, runs_table.last_key()) == (
            version_number,
            version_number,
        )
        runs_table.reserve_keys(version_number + 1)


def test_growing_range_partitions_split_without_data_loss(spark, warehouse):
    table = warehouse.table(TableSpec.derived("ranged", id="bigint").in_ranges_of("id"))
    boundary_keys_df = make_df(spark, "id bigint", [(None,), (-(2**63),), (2**63 - 1,)])
    for df in (boundary_keys_df, spark.range(-5000, 5000), spark.range(4000, 60_000)):
        table.upsert(df, ["id"])
    partition_sizes = [
        size for _, size in to_sorted_tuples(table.read().groupBy("part").count())
    ]
    assert sum(partition_sizes) == 65_003 and max(partition_sizes) < 13_000
    assert (
        len(
            to_sorted_tuples(
                table.read_around(boundary_keys_df).join(boundary_keys_df, "id")
            )
        )
        == 2
    )


def test_merge_plans_ranges_in_one_scan_of_unsorted_rows_without_rereading_output(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("player_game_stats")
    original_read = Table._rows
    game_id_expr = "CASE WHEN id < 5 THEN NULL WHEN id % 5 = 0 THEN 7 ELSE id DIV 20 END AS game_id"
    table.write(spark.range(20_000).selectExpr("id", game_id_expr), "appended")
    rows_read = spark.sparkContext.accumulator(0)
    updates_df = frame(spark, "player_game_stats", {"id": 50_000, "game_id": 3})
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_rows",
            lambda *args: with_read_counter(original_read(*args), rows_read),
        )
        table.merge(
            updates_df, lambda existing_df: existing_df.unionByName(updates_df, True)
        )
    assert rows_read.value == 2 * 20_000
    partition_sizes = [
        size for _, size in to_sorted_tuples(table.read().groupBy("part").count())
    ]
    assert (
        sum(partition_sizes) == 20_001
        and max(partition_sizes) < 8000
        and table.last_key() == 50_000
    )


def test_empty_writes_preserve_key_sequence(spark, warehouse):
    table = warehouse.table("player_game_stats")
    empty_df = frame(spark, "player_game_stats")
    table.write(frame(spark, "player_game_stats", {"id": 4}), "first")
    table.write(empty_df, "empty")
    table.write(empty_df, col("game_id"))
    table.merge(empty_df, lambda existing_df: existing_df.join(empty_df, "id", "semi"))
    assert table.read().isEmpty() and table.last_key() == 4


def test_single_game_update_rewrites_small_fraction_of_games_and_facts(spark, tmp_path):
    warehouse = bootstrap_warehouse(
        spark, "laid_out", str(tmp_path), sample_dir("sf0.1")
    )
    fact = (
        warehouse.read("player_game_stats")
        .dropna()
        .select("game_id", "player_id", "team_id")
        .first()
        .asDict()
    )
    load_games(
        warehouse,
        frame(spark, "game_updates", {"game_id": fact["game_id"], "status": "final"}),
    )
    merge_box_scores(warehouse, frame(spark, "boxscore_lines", fact), "correction")
    for name, max_fraction in (("games", 0.2), ("player_game_stats", 0.05)):
        version = warehouse.table(name).version()
        assert (
            version.number == 2
            and spark.read.parquet(*version.added).count()
            < max_fraction * warehouse.read(name).count()
        )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_merging_scheduled_games_reads_each_payload_once(spark, warehouse, monkeypatch):
    # Simulate a cache miss on every lookup; the merge must not depend on Spark's cache.
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payloads_df = frame(
        spark,
        "raw_api_payloads",
        {"payload": '{"games": [{"game_id": 1}, {"game_id": "x"}]}'},
    )
    scheduled_df = parse_scheduled_games(
        payloads_df.mapInArrow(count_rows, payloads_df.schema)
    )
    load_games(
        warehouse,
        frame(spark, "game_updates", {"game_id": 2}).unionByName(scheduled_df, True),
    )
    assert rows_read.value == 1
    assert to_sorted_tuples(warehouse.read("games"), "game_id") == [(1,), (2,)]
    assert to_sorted_tuples(warehouse.quarantine("games").read(), "reason") == [
        ("bad_type",)
    ]
