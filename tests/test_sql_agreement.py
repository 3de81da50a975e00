"""Check that each job with a companion `.sql` file returns the same rows as running that file in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rinkhouse import plans, streaming
from rinkhouse.jobs import find_jobs
from rinkhouse.plans.loads.lines import late_line_fact_refresh
from tests.support import assert_same_rows, run_duckdb_sql, to_sorted_tuples

JOBS = find_jobs()
SQL_FILES = {
    file.stem: file
    for package in (plans, streaming)
    for file in Path(*package.__path__).rglob("*.sql")
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. Small jobs mostly wait, so run them concurrently in separate sessions."""

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def expected(name, data_dir):
    return run_duckdb_sql(SQL_FILES[name].read_text(), data_dir)


@pytest.mark.parametrize(
    "name", sorted(SQL_FILES.keys() - {"response_outcomes", "facts_by_night"})
)
def test_job_matches_reference_sql(results, name, data_dir):
    assert_same_rows(results[name, data_dir].result(), expected(name, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "comeback_wins",
        "endpoint_outage_episodes",
        "feed_lateness",
        "line_roster_as_of",
        "payload_version_history",
        "player_dimension_history",
        "player_rate_percentiles",
        "player_rolling_form",
        "player_team_stints",
        "standings_as_of",
        "team_result_streaks",
    ],
)
def test_job_matches_reference_sql_when_skewed_keys_are_split(
    spark, name, awkward, as_if_large
):
    assert_same_rows(JOBS[name](spark, awkward).toArrow(), expected(name, awkward))


def test_nightly_fact_refresh_matches_full_load_and_preserves_ids(spark, data_dir):
    facts = late_line_fact_refresh(spark, data_dir).toArrow()
    assert_same_rows(facts.drop_columns("id"), expected("facts_by_night", data_dir))
    key_mappings = set(
        to_sorted_tuples(
            facts.select(["id", "fact_table", "game_id", "player_id", "team_id"])
        )
    )
    assert (
        len(key_mappings)
        == len({row[:2] for row in key_mappings})
        == len({row[1:] for row in key_mappings})
    )
