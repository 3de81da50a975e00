"""Every model must outperform a constant baseline on held-out games and must not leak future data."""

from collections import Counter
from datetime import datetime
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import expr, percentile_approx

from rinkhouse.functions.hashing import hash_int, hash_long
from rinkhouse.plans.models import playoffs
from rinkhouse.plans.models.forecast import forecast_points, player_points_forecast
from rinkhouse.plans.models.games import (
    compute_calibration,
    game_goals_model,
    game_winner_model,
    predict_goals,
    predict_winners,
    project_wins,
    season_win_projection,
)
from rinkhouse.plans.models.live import live_win_probability, predict_live
from rinkhouse.plans.models.playoffs import simulate_playoff_odds
from rinkhouse.sources.tables import read_table, read_tables
from tests.support import (
    get_executed_plan,
    frame,
    make_df,
    run_duckdb_sql,
    to_sorted_tuples,
    write_tables,
)

FIXTURES_SQL = """
    WITH fixtures AS (
        SELECT *, season = max(season) OVER () AS is_latest,
               status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AS played
        FROM games WHERE season IS NOT NULL AND game_date IS NOT NULL AND home_team_id <> away_team_id)"""

LIVE_ROWS_SQL = """
    WITH scores AS (
        SELECT DISTINCT * FROM game_updates WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    ), outcomes AS (
        SELECT game_id, nullif(home_score, away_score) > away_score AS home_won, updated_at < '2025-02-01' AS is_past
        FROM scores WHERE status = 'final'
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1
    ), live AS (
        SELECT * FROM scores JOIN outcomes USING (game_id) WHERE status = 'live' AND home_won IS NOT NULL)"""


def log_loss_ratio(predictions, base_rate):
    won, prob = np.array(
        to_sorted_tuples(
            predictions.filter("home_won IS NOT NULL"),
            "double(home_won)",
            "home_win_probability",
        )
    ).T
    return (
        np.log(np.where(won, prob, 1 - prob)).mean()
        / np.log(np.where(won, base_rate, 1 - base_rate)).mean()
    )


def test_winner_model_scores_every_game_in_latest_season(spark, data_dir):
    expected_sql = f"""{FIXTURES_SQL}
        SELECT game_id, IF(played, home_score > away_score, NULL), true
        FROM fixtures WHERE is_latest AND (status = 'scheduled' OR played AND home_score <> away_score)"""
    in_range = "home_win_probability > 0 AND home_win_probability < 1"
    actual = to_sorted_tuples(
        game_winner_model(spark, data_dir), "game_id", "home_won", in_range
    )
    assert actual == to_sorted_tuples(run_duckdb_sql(expected_sql, data_dir))


def test_goals_model_scores_every_game_in_latest_season(spark, data_dir):
    expected_sql = f"""{FIXTURES_SQL}
        SELECT game_id, home_score, away_score, true
        FROM fixtures WHERE is_latest AND (status = 'scheduled' OR played)"""
    in_range = "least(expected_home_goals, expected_away_goals) > 0 AND expected_home_goals + expected_away_goals < 99"
    actual = to_sorted_tuples(
        game_goals_model(spark, data_dir),
        "game_id",
        "home_score",
        "away_score",
        in_range,
    )
    assert actual == to_sorted_tuples(run_duckdb_sql(expected_sql, data_dir))


def test_live_model_scores_every_held_out_update(spark, data_dir):
    expected_sql = f"{LIVE_ROWS_SQL} SELECT update_id, game_id, home_won, true FROM live WHERE NOT is_past"
    in_range = "home_win_probability > 0 AND home_win_probability < 1"
    actual = to_sorted_tuples(
        live_win_probability(spark, data_dir),
        "update_id",
        "game_id",
        "home_won",
        in_range,
    )
    assert actual == to_sorted_tuples(run_duckdb_sql(expected_sql, data_dir))


def test_forecast_covers_every_player_with_enough_history(spark, data_dir):
    expected_sql = """
        WITH played AS (
            SELECT *, season = max(season) OVER () AS is_target FROM player_game_stats JOIN games USING (game_id)
            WHERE status = 'final' AND season IS NOT NULL AND player_id IS NOT NULL)
        SELECT player_id, count(*) FILTER (is_target) AS games,
               sum(coalesce(goals::BIGINT, 0) + coalesce(assists, 0)) FILTER (is_target) / games, true
        FROM played GROUP BY player_id HAVING count(*) FILTER (NOT is_target) >= 10"""
    columns = [
        "player_id",
        "target_games",
        "actual_points_per_game",
        "forecast_points_per_game BETWEEN 0 AND 1e300",
    ]
    assert to_sorted_tuples(
        player_points_forecast(spark, data_dir), *columns
    ) == to_sorted_tuples(run_duckdb_sql(expected_sql, data_dir))


def test_winner_model_beats_home_win_rate_baseline(spark, medium):
    base_rate_sql = f"""{FIXTURES_SQL}
        SELECT avg((nullif(home_score, away_score) > away_score)::INT) FROM fixtures WHERE played AND NOT is_latest"""
    [(base_rate,)] = to_sorted_tuples(run_duckdb_sql(base_rate_sql, medium))
    assert log_loss_ratio(game_winner_model(spark, medium), base_rate) <= 0.97


def test_goals_model_beats_mean_baseline(spark, medium):
    means_sql = f"{FIXTURES_SQL} SELECT avg(home_score), avg(away_score) FROM fixtures WHERE played AND NOT is_latest"
    train_means = to_sorted_tuples(run_duckdb_sql(means_sql, medium))
    final_games = read_table(spark, medium, "games").filter("status = 'final'")
    scored = np.array(
        to_sorted_tuples(
            game_goals_model(spark, medium)
            .join(final_games, "game_id", "semi")
            .drop("game_id")
            .dropna()
        )
    )
    assert ((scored[:, :2] - scored[:, 2:]) ** 2).mean() <= 0.96 * (
        (scored[:, :2] - train_means) ** 2
    ).mean()


def test_live_model_beats_home_win_rate_baseline(spark, medium):
    [(base_rate,)] = to_sorted_tuples(
        run_duckdb_sql(
            f"{LIVE_ROWS_SQL} SELECT avg(home_won::INT) FROM live WHERE is_past", medium
        )
    )
    assert log_loss_ratio(live_win_probability(spark, medium), base_rate) <= 0.8


def test_forecast_explains_variance_between_players(spark, medium):
    regular_players = player_points_forecast(spark, medium).filter("target_games >= 5")
    actual, forecast = np.array(
        to_sorted_tuples(
            regular_players, "actual_points_per_game", "forecast_points_per_game"
        )
    ).T
    assert ((actual - forecast) ** 2).mean() <= 0.65 * actual.var()


def test_game_models_default_to_even_odds_without_history(spark, tmp_path):
    game = {
        "season": 1,
        "game_date": "2025-01-01",
        "home_team_id": 1,
        "away_team_id": 2,
        "status": "scheduled",
    }
    data_dir = write_tables(tmp_path, games=[game])
    assert to_sorted_tuples(game_winner_model(spark, data_dir)) == [(1, None, 0.5)]
    assert to_sorted_tuples(game_goals_model(spark, data_dir)) == [
        (1, None, None, 3, 3)
    ]


def test_live_model_reflects_large_lead_despite_early_outlier_update(
    spark, small, tmp_path
):
    rows = [
        ("2025-03-01", "live"),
        ("2025-03-05", "live"),
        ("2025-03-05T02:00", "live"),
        ("2025-03-06", "final"),
    ]
    game = {"game_id": 1, "home_score": 5, "away_score": 0}
    resumed = frame(
        spark,
        "game_updates",
        *(game | {"updated_at": ts, "status": status} for ts, status in rows),
    )
    updates = read_table(spark, small, "game_updates").union(resumed)
    scored = predict_live(
        updates, datetime(2025, 2, 1), str(tmp_path / "model")
    ).filter("game_id = 1")
    (_, outlier_prob), (_, resumed_prob), (_, late_game_prob) = to_sorted_tuples(
        scored, "update_id", "home_win_probability"
    )
    assert 0.7 < outlier_prob == resumed_prob < late_game_prob and late_game_prob > 0.95


def test_calibration_bins_include_only_decided_games(spark):
    games = [(True, 0.6), (False, 0.65), (True, 0.6999), (None, 0.6), (False, 0.0999)]
    low_bin, high_bin = to_sorted_tuples(
        compute_calibration(
            make_df(spark, "home_won boolean, home_win_probability double", games)
        )
    )
    assert low_bin == pytest.approx((0, 1, 0, 0.0999, 0, -0.0999, -np.log(0.9001)))
    assert high_bin == pytest.approx(
        (6, 3, 2, 1.9499 / 3, 2 / 3, 0.0501 / 3, -np.log([0.6, 0.35, 0.6999]).mean())
    )


def test_simulated_playoff_odds_approximate_exact_enumeration(spark, as_if_large):
    played = [(1, 2), (1, 3), (2, 3), (9, 1), (9, 2)]
    scheduled = [(3, 1), (2, 1), (3, 2), (3, 9), (9, 1), (3, 2)]
    home_win = {"season": 2, "status": "final", "home_score": 1, "away_score": 0}
    games = [
        home_win | {"home_team_id": home, "away_team_id": away} for home, away in played
    ]
    games += [
        {"season": 2, "status": "scheduled", "home_team_id": home, "away_team_id": away}
        for home, away in scheduled
    ]
    excluded_variants = [
        {"season": 1},
        {"away_score": 1},
        {"status": "FINAL"},
        {"away_team_id": 1},
    ]
    games += [games[0] | overrides for overrides in excluded_variants]
    wins, losses = (Counter(side) for side in zip(*played))
    odds = {team: (wins[team] + 1) / (losses[team] + 1) for team in (1, 2, 3, 9)}
    expected = {team: np.zeros(2) for team in (1, 2, 3)}
    for outcomes in product(*([game, game[::-1]] for game in scheduled)):
        probability = np.prod(
            [odds[winner] / (odds[winner] + odds[loser]) for winner, loser in outcomes]
        )
        totals = wins + Counter(winner for winner, _ in outcomes)
        for tiebreak_order in permutations(expected):
            for rank, team in enumerate(
                sorted(tiebreak_order, key=lambda team: -totals[team])
            ):
                expected[team] += probability / 6 * np.array([rank < 1, rank < 2])

    teams = frame(spark, "teams", *[{"conference": "East"}] * 4, {"team_id": 9})
    actual = to_sorted_tuples(
        simulate_playoff_odds(frame(spark, "games", *games), teams, places=2)
    )
    assert [row[:5] for row in actual] == [
        (1, "East", 2, 1, 3),
        (2, "East", 1, 2, 3),
        (3, "East", 0, 2, 4),
    ]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array(list(expected.values())), abs=0.02
    )
    assert to_sorted_tuples(simulate_playoff_odds(frame(spark, "games"), teams)) == []


def test_playoff_simulation_avoids_explode_and_is_independent_of_block_size(
    spark, small, monkeypatch
):
    odds = playoffs.playoff_odds(spark, small)
    assert "explode" not in get_executed_plan(odds)
    monkeypatch.setattr(playoffs, "_TOTALS_PER_BLOCK", 7000)
    assert (
        to_sorted_tuples(playoffs.playoff_odds(spark, small))
        == to_sorted_tuples(odds)
        != []
    )


def test_numpy_hash_matches_spark_xxhash64(spark):
    pairs = make_df(
        spark,
        "small int, large bigint",
        [(-(2**31), 2**63 - 1), (-1, -(2**63)), (0, 0), (8000, -7)],
    )
    ints, longs, expected = map(
        np.array,
        zip(*to_sorted_tuples(pairs, "small", "large", "xxhash64(small, large)")),
    )
    assert hash_long(longs, hash_int(ints)).view(np.int64).tolist() == expected.tolist()


def assert_same_last_column(left_df, right_df):
    values = [[row[-1] for row in to_sorted_tuples(df)] for df in (left_df, right_df)]
    assert values[0] and values[0] == pytest.approx(values[1], abs=1e-7)


@pytest.mark.parametrize("predict", [predict_winners, predict_goals])
def test_game_models_do_not_leak_same_day_or_future_data(
    spark, small, tmp_path, predict
):
    games, facts = read_tables(spark, small, "games", "team_game_stats")
    cutoff = (
        games.filter("season = 2024 AND status = 'final'")
        .agg(percentile_approx("game_date", 0.5))
        .first()[0]
    )
    since_cutoff = f"game_date >= DATE '{cutoff}'"
    perturbed_games = games.withColumn(
        "home_score",
        expr(f"home_score + IF({since_cutoff} AND home_score <> away_score, 20, 0)"),
    )
    perturbed_facts = facts.join(games, "game_id").withColumn(
        "shots", expr(f"IF({since_cutoff}, team_id % 50, shots)")
    )
    games_through_cutoff = games.filter(f"game_date <= DATE '{cutoff}'")
    assert_same_last_column(
        predict(games, facts, str(tmp_path / "a")).join(
            games_through_cutoff, "game_id", "semi"
        ),
        predict(perturbed_games, perturbed_facts, str(tmp_path / "b")).join(
            games_through_cutoff, "game_id", "semi"
        ),
    )


def test_live_model_does_not_leak_final_result(spark, small, tmp_path):
    updates = read_table(spark, small, "game_updates")
    cutoff = datetime(2025, 2, 1)
    condition = "status = 'final' AND updated_at >= TIMESTAMP_NTZ '2025-02-01' AND home_score <> away_score"
    perturbed = updates.withColumn(
        "home_score", expr(f"IF({condition}, 99, home_score)")
    )
    perturbed = perturbed.withColumn(
        "updated_at", expr(f"IF({condition}, updated_at + INTERVAL 1 DAY, updated_at)")
    )
    assert_same_last_column(
        predict_live(updates, cutoff, str(tmp_path / "a")),
        predict_live(perturbed, cutoff, str(tmp_path / "b")),
    )


def test_forecast_does_not_leak_target_season(spark, small, tmp_path):
    facts, games, players = read_tables(
        spark, small, "player_game_stats", "games", "players"
    )
    perturbed = facts.join(games, "game_id").withColumn(
        "goals", expr("IF(season = 2024, 9, goals)")
    )
    perturbed = perturbed.select(*facts.columns)
    assert_same_last_column(
        forecast_points(facts, games, players, str(tmp_path / "a")),
        forecast_points(perturbed, games, players, str(tmp_path / "b")),
    )


def test_projected_wins_add_win_probabilities_of_remaining_games(spark):
    games = frame(
        spark,
        "games",
        *(
            {"season": 1, "home_team_id": home, "away_team_id": 3 - home}
            for home in (1, 2)
        ),
    )
    predictions = make_df(
        spark,
        "game_id bigint, home_won boolean, home_win_probability double",
        [(1, True, 0.1), (2, None, 0.2)],
    )
    first_team, second_team = to_sorted_tuples(project_wins(games, predictions))
    assert first_team == pytest.approx((1, 1, 1, 1, 1.8, 0.4))
    assert second_team == pytest.approx((1, 2, 0, 1, 0.2, 0.4))


def test_projected_wins_sum_to_season_game_count(spark, small):
    scheduled_or_decided = "status = 'scheduled' OR played AND home_score <> away_score"
    games = run_duckdb_sql(
        f"{FIXTURES_SQL} SELECT * FROM fixtures WHERE is_latest AND ({scheduled_or_decided})",
        small,
    )
    assert to_sorted_tuples(
        season_win_projection(spark, small), "sum(projected_wins)"
    ) == [(pytest.approx(len(games)),)]
