-- Each team's totals per season.
SELECT season, team_id, count(DISTINCT game_id) AS games_played,
       coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(shots), 0)::BIGINT AS shots,
       coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(sum(power_play_goals), 0)::BIGINT AS power_play_goals,
       count(*) FILTER (penalty_kill_success) / nullif(count(penalty_kill_success), 0) AS penalty_kill_rate
FROM team_game_stats JOIN games USING (game_id)
WHERE status = 'final' AND season IS NOT NULL AND team_id IS NOT NULL
GROUP BY season, team_id
