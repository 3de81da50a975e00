-- Each player's totals per season.
WITH totals AS (
    SELECT season, player_id, count(DISTINCT game_id) AS games_played,
           coalesce(sum(goals), 0)::BIGINT AS goals,
           coalesce(sum(assists), 0)::BIGINT AS assists,
           coalesce(sum(shots), 0)::BIGINT AS shots,
           coalesce(sum(plus_minus), 0)::BIGINT AS plus_minus,
           coalesce(sum(penalty_minutes), 0)::BIGINT AS penalty_minutes,
           coalesce(sum(time_on_ice_seconds), 0)::BIGINT AS time_on_ice_seconds
    FROM player_game_stats JOIN games USING (game_id)
    WHERE status = 'final' AND season IS NOT NULL AND player_id IS NOT NULL
    GROUP BY season, player_id
)
SELECT *, goals + assists AS points, goals / nullif(shots, 0) AS shooting_rate FROM totals
