-- Each regular player's points per hour, and its percentile among their peers.
WITH rates AS (
    SELECT season, player_id, position, sum(time_on_ice_seconds)::BIGINT AS ice_seconds,
           sum(coalesce(goals::BIGINT, 0) + coalesce(assists, 0))::BIGINT AS points,
           3600 * points / ice_seconds AS points_per_60
    FROM player_game_stats JOIN games USING (game_id) JOIN players USING (player_id)
    WHERE status = 'final' AND season IS NOT NULL AND time_on_ice_seconds > 0
    GROUP BY season, player_id, position
    HAVING ice_seconds >= 3600
)
SELECT *, percent_rank() OVER (PARTITION BY season, position ORDER BY points_per_60) AS rate_percentile FROM rates
