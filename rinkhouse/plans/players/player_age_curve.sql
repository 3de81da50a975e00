-- Scoring and ice time by position and age.
SELECT position,
       ((strftime(game_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000)::INT AS age,
       count(*) AS appearances, count(DISTINCT player_id) AS distinct_players,
       avg(coalesce(goals::BIGINT, 0) + coalesce(assists, 0)) AS points_per_game,
       median(time_on_ice_seconds::DOUBLE) AS median_ice_seconds
FROM player_game_stats JOIN games USING (game_id) JOIN players USING (player_id)
WHERE status = 'final' AND birth_date <= game_date
GROUP BY 1, 2
