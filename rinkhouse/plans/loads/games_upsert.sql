-- Each game's furthest and then newest row among the stored one and the valid updates.
WITH candidates AS (
    SELECT * FROM game_updates
    WHERE game_id IS NOT NULL
      AND (home_team_id IS NULL OR home_team_id IN (SELECT team_id FROM teams))
      AND (away_team_id IS NULL OR away_team_id IN (SELECT team_id FROM teams))
    UNION ALL
    SELECT NULL, NULL, * FROM games
)
SELECT game_id, season, game_date, home_team_id, away_team_id, home_score, away_score, status, venue, update_id
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY CASE status WHEN 'final' THEN 3 WHEN 'live' THEN 2 WHEN 'scheduled' THEN 1 ELSE 0 END DESC,
             updated_at DESC NULLS LAST, update_id DESC) = 1
