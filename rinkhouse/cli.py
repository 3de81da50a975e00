"""Command-line interface. Run with `python -m rinkhouse COMMAND` or through `spark-submit`."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from rinkhouse.jobs import find_jobs, get_docstring_summary
from rinkhouse.plans.documents.archive import archive_payloads
from rinkhouse.plans.ingest.backfill import DATED_PATH, run_backfill
from rinkhouse.plans.ingest.daily import run_daily_job
from rinkhouse.plans.ingest.export import export_ledger
from rinkhouse.plans.ingest.fetch import to_response_rows, fetch
from rinkhouse.plans.ingest.recovery import recover_runs
from rinkhouse.plans.loads.bootstrap import bootstrap_warehouse
from rinkhouse.plans.loads.nightly import NightlyRefresh
from rinkhouse.plans.loads.readmission import reprocess_quarantined_facts
from rinkhouse.plans.monitoring.ledger import look_up_runs
from rinkhouse.schema import FEEDS
from rinkhouse.session import start_session
from rinkhouse.sources.api import http_transport
from rinkhouse.sources.jdbc import Database
from rinkhouse.sources.landing import LandingZone
from rinkhouse.sources.tables import read_table, read_tables
from rinkhouse.streaming import boxscores, games, responses
from rinkhouse.warehouse import Warehouse

# Maps each stream name to its job factory and input feeds.
STREAMING_JOBS = {
    "ingest": (responses.ingest_responses, "api_responses"),
    "errors": (responses.monitor_errors, "api_responses"),
    "standings": (responses.follow_standings,),
    "games": (games.apply_game_updates, "game_updates"),
    "sessions": (games.track_sessions, "game_updates"),
    "totals": (boxscores.track_player_totals, "boxscore_lines"),
    "goals": (boxscores.match_goals, "boxscore_lines", "game_updates"),
}


def _get_landing_zone(spark: SparkSession, feeds: str, name: str) -> LandingZone:
    return LandingZone(spark, f"{feeds}/{name}.parquet", FEEDS[name].ddl)


def bootstrap(
    spark: SparkSession, warehouse: str, namespace: str, data: str | None
) -> None:
    """Create any missing warehouse tables and enable publishing to the catalog."""
    bootstrap_warehouse(spark, namespace, warehouse, data)


def daily(spark: SparkSession, warehouse: str, base_url: str) -> None:
    """Fetch today's standings and store them."""
    run_daily_job(spark, warehouse, base_url, http_transport(connections=1))


def fetch_manifest(
    spark: SparkSession,
    manifest: str,
    base_url: str,
    feeds: str,
    path: str,
    connections: int,
) -> None:
    """Fetch every endpoint in a Parquet manifest and append the responses to the response feed."""
    endpoints_df = (
        spark.read.parquet(manifest).selectExpr(f"{path} AS endpoint").distinct()
    )
    responses_df = fetch(endpoints_df, base_url, http_transport(connections))
    _get_landing_zone(spark, feeds, "api_responses").deliver(
        to_response_rows(responses_df)
    )


def backfill(
    spark: SparkSession,
    warehouse: str,
    base_url: str,
    first_day: date,
    last_day: date,
    path: str,
) -> None:
    """Backfill every endpoint and date in the range that has no successful run yet."""
    gaps_df = run_backfill(
        spark, warehouse, first_day, last_day, base_url, http_transport(), path
    )
    gaps_df.groupBy("outcome").count().show()


def readmit(spark: SparkSession, warehouse: str) -> None:
    """Reprocess quarantined facts whose missing game, player or team has since arrived."""
    reprocess_quarantined_facts(Warehouse(spark, warehouse)).groupBy(
        "fact_table", "outcome"
    ).count().show()


def refresh(spark: SparkSession, warehouse: str, feeds: str, night: date) -> None:
    """Run the nightly load of all four feeds; after a failure, rerun it for the same night."""
    NightlyRefresh(Warehouse(spark, warehouse), feeds, night).run()


def stream(
    spark: SparkSession,
    warehouse: str,
    feeds: str,
    name: str,
    every: str | None,
    state_partitions: int | None,
) -> None:
    """Run a streaming job until all available data is processed, or indefinitely on a trigger interval."""
    job_factory, *input_feeds = STREAMING_JOBS[name]
    job = job_factory(
        Warehouse(spark, warehouse),
        *(_get_landing_zone(spark, feeds, feed).stream() for feed in input_feeds),
    )
    job = replace(job, state_partitions=state_partitions)
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()


def recover(spark: SparkSession, warehouse: str) -> None:
    """Close ingestion runs left open by a crash."""
    recover_runs(Warehouse(spark, warehouse))


def archive(spark: SparkSession, warehouse: str, before: datetime) -> None:
    """Move old raw payloads to the monthly archive."""
    archive_payloads(Warehouse(spark, warehouse), before)


def export(spark: SparkSession, warehouse: str, jdbc_url: str) -> None:
    """Export the run ledger and raw payloads to a database, using JDBC_USER and JDBC_PASSWORD if set."""
    env_vars = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    runs_df, payloads_df = read_tables(
        spark, warehouse, "ingestion_runs", "raw_api_payloads"
    )
    print(
        f"{export_ledger(runs_df, payloads_df, Database(spark, jdbc_url, credentials)).count()} runs read back"
    )


def show_run(spark: SparkSession, warehouse: str, run_id: int) -> None:
    """Show one ingestion run from the run ledger."""
    look_up_runs(read_table(spark, warehouse, "ingestion_runs"), run_id).show(
        truncate=False, vertical=True
    )


def run_job(spark: SparkSession, data: str, name: str, out: str | None) -> None:
    """Run a job by name against a warehouse or a directory of Parquet tables, without modifying the input."""
    result_df = find_jobs()[name](spark, data)
    if out:
        result_df.write.parquet(out)
    else:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rinkhouse", description="A hockey data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=get_docstring_summary(action),
            description=get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    command_parser = add_command("bootstrap", bootstrap, "warehouse", "namespace")
    command_parser.add_argument(
        "--data", help="a folder of Parquet tables to fill empty tables from"
    )
    add_command("daily", daily, "warehouse", "base_url")
    command_parser = add_command(
        "fetch", fetch_manifest, "manifest", "base_url", "feeds"
    )
    command_parser.add_argument(
        "--path",
        default="endpoint",
        help="SQL for a row's path, as in endpoint || '/' || fetch_date",
    )
    command_parser.add_argument(
        "--connections", type=int, default=16, help="the most requests open at a time"
    )
    command_parser = add_command("backfill", backfill, "warehouse", "base_url")
    command_parser.add_argument("first_day", type=date.fromisoformat)
    command_parser.add_argument("last_day", type=date.fromisoformat)
    command_parser.add_argument(
        "--path",
        default=DATED_PATH,
        help="SQL for the path of an endpoint and a fetch_date",
    )
    add_command("readmit", readmit, "warehouse")
    command_parser = add_command("refresh", refresh, "warehouse", "feeds")
    command_parser.add_argument(
        "--night", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    command_parser = add_command("stream", stream, "warehouse", "feeds")
    command_parser.add_argument("name", choices=STREAMING_JOBS)
    command_parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    command_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; by default as for shuffles",
    )
    add_command("recover", recover, "warehouse")
    add_command("archive", archive, "warehouse").add_argument(
        "before", type=datetime.fromisoformat
    )
    add_command("export", export, "warehouse", "jdbc_url")
    add_command("show-run", show_run, "warehouse").add_argument("run_id", type=int)

    jobs = find_jobs()
    command_parser = add_command("job", run_job, "data")
    command_parser.add_argument("name", choices=jobs, metavar="name")
    command_parser.add_argument(
        "--out",
        help="a new folder to write the result to, instead of showing its first rows",
    )
    command_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    command_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {get_docstring_summary(job)}" for name, job in sorted(jobs.items())
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given SparkSession, or in a new one if none is provided."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rinkhouse").setLevel(logging.INFO)
    args.pop("action")(spark or start_session(), **args)
