-- The player facts with every sent game replaced by what was sent.
WITH sent AS (
    SELECT game_id, player_id, arg_max(team_id, line_id) AS team_id,
           [sum(goals), sum(assists), sum(shots), sum(plus_minus), sum(penalty_minutes), sum(time_on_ice_seconds), 0]
               AS sums,
           list_min(sums) >= -2147483648 AND list_max(sums) <= 2147483647 AS fits
    FROM (SELECT DISTINCT * FROM boxscore_lines)
    WHERE game_id IN (SELECT game_id FROM games)
      AND player_id IN (SELECT player_id FROM players)
      AND team_id IN (SELECT team_id FROM teams)
    GROUP BY game_id, player_id
)
SELECT stored.id AS stored_id, game_id, player_id, sent.team_id,
       sums[1]::INT AS goals, sums[2]::INT AS assists, sums[3]::INT AS shots, sums[4]::INT AS plus_minus,
       sums[5]::INT AS penalty_minutes, sums[6]::INT AS time_on_ice_seconds,
       IF(stored.id IS NULL, 'inserted', 'updated') AS merge_action
FROM sent LEFT JOIN player_game_stats AS stored USING (game_id, player_id)
WHERE fits
UNION ALL
SELECT stored.*, 'kept'
FROM player_game_stats AS stored LEFT JOIN sent USING (game_id, player_id)
WHERE NOT fits OR game_id IS NULL OR game_id NOT IN (SELECT game_id FROM sent)
