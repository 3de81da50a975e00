-- Each side's results in the 60 days before a game, and its days of rest.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
), fixtures AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, game_date FROM games
    UNION ALL
    SELECT game_id, 'away', away_team_id, game_date FROM games
), history AS (
    SELECT f.*, scored, conceded, f.game_date - sides.game_date AS days_ago
    FROM fixtures AS f LEFT JOIN sides ON sides.team_id = f.team_id AND sides.game_date < f.game_date
    WHERE f.team_id IS NOT NULL AND f.game_date IS NOT NULL
)
SELECT game_id, side, team_id, game_date, count(*) FILTER (days_ago <= 60) AS recent_games,
       avg((scored > conceded)::INT) FILTER (days_ago <= 60) AS win_rate,
       avg(scored) FILTER (days_ago <= 60) AS mean_goals_for,
       avg(conceded) FILTER (days_ago <= 60) AS mean_goals_against,
       min(days_ago)::INT AS rest_days
FROM history
GROUP BY game_id, side, team_id, game_date
