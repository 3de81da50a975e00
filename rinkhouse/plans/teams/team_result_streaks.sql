-- Each team's longest and last streaks per season.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
), lettered AS (
    SELECT *, CASE WHEN scored > conceded THEN 'W' WHEN scored < conceded THEN 'L' ELSE 'T' END AS letter,
           row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS n,
           row_number() OVER (PARTITION BY season, team_id, letter ORDER BY game_date, game_id) AS m
    FROM sides
    WHERE season IS NOT NULL AND game_date IS NOT NULL
), streaks AS (
    SELECT season, team_id, letter, count(*) AS games, max(n) AS last_n
    FROM lettered GROUP BY season, team_id, letter, n - m
)
SELECT season, team_id, coalesce(max(games) FILTER (letter = 'W'), 0) AS longest_win_streak,
       coalesce(max(games) FILTER (letter = 'L'), 0) AS longest_loss_streak,
       arg_max(letter, last_n) AS current_result, arg_max(games, last_n) AS current_length
FROM streaks
GROUP BY season, team_id
