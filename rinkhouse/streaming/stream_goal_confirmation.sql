-- Each goal line with each update that confirms it, or with none.
SELECT DISTINCT line_id, update_id, l.game_id, (epoch_us(recorded_at) - epoch_us(updated_at)) // 1000000 AS lag_seconds
FROM boxscore_lines AS l
LEFT JOIN game_updates AS u
  ON u.game_id = l.game_id
 AND updated_at BETWEEN recorded_at - INTERVAL 60 MINUTE AND recorded_at
 AND (team_id = home_team_id AND home_score >= goals OR team_id = away_team_id AND away_score >= goals)
WHERE goals > 0
