-- Each player's totals over the distinct box-score lines.
SELECT player_id, full_name, count(*) AS line_count, count(DISTINCT game_id) AS games_played,
       coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(assists), 0)::BIGINT AS assists,
       coalesce(sum(shots), 0)::BIGINT AS shots,
       coalesce(sum(time_on_ice_seconds), 0)::BIGINT AS time_on_ice_seconds,
       max(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM boxscore_lines) LEFT JOIN players USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY player_id, full_name
