-- The accepted facts of all lines up to each night, without their ids.
WITH lines AS (
    SELECT DISTINCT *
    FROM boxscore_lines, range(1, 4) AS nights(night)
    WHERE night = 3 OR recorded_at < [TIMESTAMP '2025-02-01 20:00:00', TIMESTAMP '2025-03-01 20:00:00'][night]
), facts AS (
    SELECT night, 'player_game_stats' AS fact_table, game_id, player_id, team_id, player_id AS partner,
           [sum(goals), sum(assists), sum(shots), sum(plus_minus), sum(penalty_minutes), sum(time_on_ice_seconds),
            NULL, NULL, 0] AS sums,
           NULL::BOOLEAN AS penalty_kill_success
    FROM lines GROUP BY night, game_id, player_id, team_id
    UNION ALL
    SELECT night, 'team_game_stats', game_id, NULL, team_id, team_id,
           [sum(goals), NULL, sum(shots), NULL, NULL, NULL, sum(hits), sum(power_play_goals), 0], bool_and(penalty_killed)
    FROM lines GROUP BY night, game_id, team_id
), stored AS (
    SELECT 'player_game_stats' AS fact_table, game_id, player_id AS partner FROM player_game_stats
    UNION ALL
    SELECT 'team_game_stats', game_id, team_id FROM team_game_stats
), accepted AS MATERIALIZED (
    SELECT * FROM facts ANTI JOIN stored USING (fact_table, game_id, partner)
    WHERE list_min(sums) >= -2147483648 AND list_max(sums) <= 2147483647
      AND (game_id IS NULL OR game_id IN (SELECT game_id FROM games))
      AND (player_id IS NULL OR player_id IN (SELECT player_id FROM players))
      AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
    QUALIFY game_id IS NULL OR partner IS NULL OR count(*) OVER (PARTITION BY night, fact_table, game_id, partner) = 1
)
SELECT night::INT AS night, fact_table, game_id, player_id, team_id,
       sums[1]::INT AS goals, sums[2]::INT AS assists, sums[3]::INT AS shots, sums[4]::INT AS plus_minus,
       sums[5]::INT AS penalty_minutes, sums[6]::INT AS time_on_ice_seconds, sums[7]::INT AS hits,
       sums[8]::INT AS power_play_goals, penalty_kill_success
FROM accepted
