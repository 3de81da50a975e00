"""Estimate each team's playoff odds by Monte Carlo simulation of the rest of the season."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rinkhouse.functions import hashing
from rinkhouse.operators.joins import join_aggregate
from rinkhouse.plans.definitions import (
    alias_expressions,
    explode_game_sides,
    filter_not_null,
)
from rinkhouse.session import get_shuffle_partitions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_tables

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(hashing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trials are ranked in blocks of about this many win totals, to spread a large conference across tasks.
_TOTALS_PER_BLOCK = 1_000_000


def simulate_playoff_odds(
    games: DataFrame, teams: DataFrame, places: int = 4, trials: int = 8000
) -> DataFrame:
    """Return each team's latest-season record and its probabilities of finishing first and in the top `places`.

    A team's odds are (wins + 1) / (losses + 1), and its probability of winning a scheduled game is its share of the
    two teams' combined odds. Each random draw is a hash of the game id and trial number, so both teams get the same
    outcome without being co-located and reruns are deterministic. With 8,000 trials, the standard error of each
    probability is below 0.006.
    """
    valid_games = filter_not_null(games, "season").filter(
        "home_team_id <> away_team_id"
    )
    game_sides = explode_game_sides(
        valid_games.filter(col("season") == valid_games.agg(F.max("season")).first()[0])
    )
    team_records = game_sides.groupBy("team_id").agg(
        *alias_expressions(
            wins="count_if(status = 'final' AND goals_for > goals_against)",
            losses="count_if(status = 'final' AND goals_for < goals_against)",
            games_left="count_if(status = 'scheduled')",
        )
    )
    team_records = materialize(
        teams.select("team_id", "conference").join(team_records, "team_id", "right")
    )
    eligible_teams = filter_not_null(team_records, "conference")
    odds_expr = "(wins + 1) / (losses + 1)"
    scheduled_games = (
        game_sides.filter("status = 'scheduled'")
        .join(
            eligible_teams.selectExpr("team_id", "conference", f"{odds_expr} AS own"),
            "team_id",
        )
        .join(
            team_records.selectExpr("team_id AS opponent_id", f"{odds_expr} AS other"),
            "opponent_id",
        )
        .selectExpr(
            "conference",
            "team_id",
            "game_id",
            "side = 'home' AS at_home",
            "own / (own + other) AS chance",
        )
    )

    block_sizes = eligible_teams.groupBy("conference").agg(
        *alias_expressions(width=f"greatest({_TOTALS_PER_BLOCK} DIV count(*), 1)")
    )
    simulation_input = scheduled_games.unionByName(
        eligible_teams.select("conference", "team_id", "wins"), allowMissingColumns=True
    )
    finish_probabilities = (
        join_aggregate(simulation_input, block_sizes, ["conference"], "inner")
        # Range partitioning keeps a team's games in one task, unless there are too many, so its wins are
        # pre-aggregated before the shuffle.
        .repartitionByRange(
            get_shuffle_partitions(games.sparkSession),
            "conference",
            "team_id",
            "game_id",
        )
        .sortWithinPartitions("team_id")
        .withColumn("seed", xxhash64("game_id"))
        .mapInArrow(
            partial(_simulate_wins, trials=trials),
            "conference string, team_id bigint, first_trial bigint, wins binary",
        )
        .groupBy("conference", "first_trial")
        .applyInArrow(
            lambda block: _count_top_finishes(block, places),
            "team_id bigint, first bigint, placed bigint",
        )
        .groupBy("team_id")
        .agg(
            *alias_expressions(
                first_place_chance=f"sum(first) / {trials}",
                playoff_chance=f"sum(placed) / {trials}",
            )
        )
    )
    return eligible_teams.join(finish_probabilities, "team_id", "left").fillna(
        0.0, ["first_place_chance", "playoff_chance"]
    )


def _simulate_wins(
    batches: Iterator[pa.RecordBatch], trials: int
) -> Iterator[pa.RecordBatch]:
    """Sum actual and simulated wins, vectorized over trials. Emits one row per team and block of `width` trials."""
    trial_ids = np.arange(1, trials + 1)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conference, team_id, block_size), team_rows in groupby(
        rows, itemgetter("conference", "team_id", "width")
    ):
        wins = np.zeros(trials, "<i4")
        for team_row in team_rows:
            if team_row["wins"] is None:
                samples = (
                    (hashing.hash_int(trial_ids, team_row["seed"]) >> 12) + 0.5
                ) / 2**52
                wins += (samples if team_row["at_home"] else 1 - samples) < team_row[
                    "chance"
                ]
            else:
                wins += team_row["wins"]
        team_key = {"conference": conference, "team_id": team_id}
        yield pa.RecordBatch.from_pylist(
            [
                team_key
                | {
                    "first_trial": start + 1,
                    "wins": wins[start : start + block_size].tobytes(),
                }
                for start in range(0, trials, block_size)
            ]
        )


def _count_top_finishes(block: pa.Table, places: int) -> pa.Table:
    """Count the block's trials in which each team ranks first (`first`) and in the top `places` (`placed`)."""
    team_ids, team_indices = np.unique(block["team_id"].to_numpy(), return_inverse=True)
    partial_wins = [np.frombuffer(wins, "<i4") for wins in block["wins"].to_pylist()]
    win_totals = np.zeros((len(partial_wins[0]), len(team_ids)), np.int64)
    for team_index, wins in zip(team_indices, partial_wins):
        win_totals[:, team_index] += wins
    trial_ids = block["first_trial"][0].as_py() + np.arange(len(win_totals))
    tiebreakers = hashing.hash_long(
        team_ids, hashing.hash_int(trial_ids)[:, None]
    ).view(np.int64)
    top_indices = np.lexsort((tiebreakers, -win_totals))[:, :places]
    first_counts, playoff_counts = (
        np.bincount(indices.ravel(), minlength=len(team_ids))
        for indices in (top_indices[:, :1], top_indices)
    )
    return pa.table(
        {"team_id": team_ids, "first": first_counts, "placed": playoff_counts}
    )


def playoff_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing first in its conference and of making the playoffs (top four).

    Teams are ranked by wins, with ties broken pseudo-randomly. Teams without a conference count only as opponents.
    """
    return simulate_playoff_odds(*read_tables(spark, data_dir, "games", "teams"))
