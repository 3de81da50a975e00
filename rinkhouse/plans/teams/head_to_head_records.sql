-- The record between every two teams.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
)
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings,
       count(*) FILTER (scored > conceded) AS a_wins, count(*) FILTER (scored < conceded) AS b_wins,
       count(*) FILTER (scored = conceded) AS tied,
       sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals, max(game_date) AS last_meeting
FROM sides
WHERE team_id < opponent_id
GROUP BY team_a, team_b
