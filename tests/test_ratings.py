from collections import Counter, defaultdict

import numpy as np
import pytest

from rinkhouse.plans.ratings.elo import team_elo_ratings
from rinkhouse.plans.ratings.seasonal import team_margin_ratings, team_win_network_rank
from tests.support import stored_rows, to_sorted_tuples, write_tables


def results_by_period(data_dir, get_period):
    """Group final results by period, with one (team, opponent, margin) tuple for each team in a game."""
    periods = defaultdict(list)
    for game in stored_rows(data_dir, "games"):
        home, away, home_score, away_score = (
            game[column]
            for column in ("home_team_id", "away_team_id", "home_score", "away_score")
        )
        if (
            game["status"] == "final"
            and None not in (home, away, home_score, away_score, get_period(game))
            and home != away
        ):
            periods[get_period(game)] += [
                (home, away, home_score - away_score),
                (away, home, away_score - home_score),
            ]
    return sorted(periods.items())


def assert_ratings_match(ratings, expected, **tolerance):
    actual, expected = to_sorted_tuples(ratings), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], **tolerance
    )


def test_monthly_elo_ratings_match_reference_implementation(spark, data_dir):
    rating, expected = defaultdict(lambda: 1500.0), []
    for month, results in results_by_period(
        data_dir, lambda game: game["game_date"] and game["game_date"].replace(day=1)
    ):
        game_counts, residuals = Counter(), Counter()
        for team, opponent, margin in results:
            game_counts[team] += 1
            residuals[team] += (np.sign(margin) + 1) / 2 - 1 / (
                1 + 10 ** ((rating[opponent] - rating[team]) / 400)
            )
        for team, count in game_counts.items():
            rating[team] += min(20, 700 / count) * residuals[team]
            expected.append((team, month, count, rating[team]))
    assert_ratings_match(team_elo_ratings(spark, data_dir), expected, rel=1e-12)


def expected_margin_ratings(data_dir):
    expected = []
    for season, results in results_by_period(data_dir, lambda game: game["season"]):
        teams = sorted({team for team, _, _ in results})
        matchup_counts, margins = np.zeros((len(teams), len(teams))), np.zeros(
            len(teams)
        )
        for team, opponent, margin in results:
            matchup_counts[teams.index(team), teams.index(opponent)] += 1
            margins[teams.index(team)] += margin
        ratings = np.linalg.solve(
            np.diag(matchup_counts.sum(axis=1) + 2) - matchup_counts, 200 + margins
        )
        expected += [
            (season, *row)
            for row in zip(teams, matchup_counts.sum(axis=1), margins, ratings)
        ]
    return expected


def test_margin_ratings_match_linear_system_solution(spark, data_dir):
    assert_ratings_match(
        team_margin_ratings(spark, data_dir),
        expected_margin_ratings(data_dir),
        rel=1e-9,
    )


def test_outlier_score_does_not_reduce_accuracy_in_other_seasons(
    spark, small, tmp_path
):
    outlier = {
        "season": 1,
        "home_team_id": 1,
        "away_team_id": 2,
        "home_score": 2**31 - 1,
        "away_score": 0,
    }
    data_dir = write_tables(
        tmp_path, games=[*stored_rows(small, "games"), outlier | {"status": "final"}]
    )
    assert_ratings_match(
        team_margin_ratings(spark, data_dir),
        expected_margin_ratings(data_dir),
        rel=1e-9,
    )


def test_network_scores_match_pagerank_of_loss_graph(spark, data_dir):
    expected = []
    for season, results in results_by_period(data_dir, lambda game: game["season"]):
        teams = sorted({team for team, _, margin in results if margin})
        win_matrix = np.zeros((len(teams), len(teams)))
        for team, opponent, margin in results:
            if margin > 0:
                win_matrix[teams.index(team), teams.index(opponent)] += 1
        losses = win_matrix.sum(axis=0)
        transition_matrix = np.where(
            losses > 0, win_matrix / np.maximum(losses, 1), 1 / len(teams)
        )
        scores = np.linalg.solve(
            np.eye(len(teams)) - 0.85 * transition_matrix,
            np.full(len(teams), 0.15 / len(teams)),
        )
        expected += [
            (season, *row) for row in zip(teams, win_matrix.sum(axis=1), losses, scores)
        ]
    assert_ratings_match(team_win_network_rank(spark, data_dir), expected, rel=1e-9)
