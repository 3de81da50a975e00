-- Every team fact in the box-score feed with its outcome.
WITH facts AS (
    SELECT game_id, team_id,
           sum(goals)::BIGINT AS goals,
           sum(shots)::BIGINT AS shots,
           sum(hits)::BIGINT AS hits,
           sum(power_play_goals)::BIGINT AS power_play_goals,
           min(penalty_killed) AS penalty_kill_success
    FROM (SELECT DISTINCT * FROM boxscore_lines)
    GROUP BY game_id, team_id
), judged AS (
    SELECT *,
           CASE WHEN greatest(goals, shots, hits, power_play_goals) > 2147483647
                     OR least(goals, shots, hits, power_play_goals) < -2147483648
                THEN 'bad_type'
                WHEN NOT ((game_id IS NULL OR game_id IN (SELECT game_id FROM games))
                          AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams)))
                THEN 'unknown_reference'
                WHEN EXISTS (FROM team_game_stats AS s WHERE s.game_id = f.game_id AND s.team_id = f.team_id)
                THEN 'already_stored'
                ELSE 'loaded' END AS outcome
    FROM facts AS f
)
SELECT game_id, team_id,
       IF(outcome = 'loaded',
          row_number() OVER (PARTITION BY outcome ORDER BY game_id NULLS FIRST, team_id NULLS FIRST),
          NULL) + (SELECT coalesce(max(id), 0) FROM team_game_stats) AS id,
       goals, shots, hits, power_play_goals, penalty_kill_success, outcome
FROM judged
