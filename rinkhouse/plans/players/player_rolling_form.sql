-- Each player's form after every final game.
WITH played AS (
    SELECT id, player_id, game_date, time_on_ice_seconds,
           coalesce(goals::BIGINT, 0) + coalesce(assists, 0) AS points,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, id) AS n
    FROM player_game_stats JOIN games USING (game_id)
    WHERE status = 'final' AND game_date IS NOT NULL AND player_id IS NOT NULL
)
SELECT id, player_id, game_date, points,
       (sum(points) OVER last10)::BIGINT AS last10_points, avg(time_on_ice_seconds) OVER last10 AS last10_mean_ice,
       (sum(points) OVER career)::BIGINT AS career_points, n - max(IF(points > 0, 0, n)) OVER career AS point_streak
FROM played
WINDOW career AS (PARTITION BY player_id ORDER BY n), last10 AS (PARTITION BY player_id ORDER BY n ROWS 9 PRECEDING)
