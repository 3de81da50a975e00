-- Every player fact in the box-score feed with its outcome.
WITH facts AS (
    SELECT game_id, player_id, team_id,
           sum(goals)::BIGINT AS goals,
           sum(assists)::BIGINT AS assists,
           sum(shots)::BIGINT AS shots,
           sum(plus_minus)::BIGINT AS plus_minus,
           sum(penalty_minutes)::BIGINT AS penalty_minutes,
           sum(time_on_ice_seconds)::BIGINT AS time_on_ice_seconds
    FROM (SELECT DISTINCT * FROM boxscore_lines)
    GROUP BY game_id, player_id, team_id
), checked AS (
    SELECT *,
           CASE WHEN greatest(goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds) > 2147483647
                     OR least(goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds) < -2147483648
                THEN 'bad_type'
                WHEN NOT ((game_id IS NULL OR game_id IN (SELECT game_id FROM games))
                          AND (player_id IS NULL OR player_id IN (SELECT player_id FROM players))
                          AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams)))
                THEN 'unknown_reference' END AS fault
    FROM facts
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN (SELECT count(*) FROM checked AS o
                      WHERE o.fault IS NULL AND o.game_id = c.game_id AND o.player_id = c.player_id) > 1
                THEN 'duplicate_in_batch'
                WHEN EXISTS (FROM player_game_stats AS s WHERE s.game_id = c.game_id AND s.player_id = c.player_id)
                THEN 'already_stored'
                ELSE 'loaded' END AS outcome
    FROM checked AS c
)
SELECT game_id, player_id, team_id,
       IF(outcome = 'loaded',
          row_number() OVER (
              PARTITION BY outcome ORDER BY game_id NULLS FIRST, player_id NULLS FIRST, team_id NULLS FIRST),
          NULL) + (SELECT coalesce(max(id), 0) FROM player_game_stats) AS id,
       goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds, outcome
FROM judged
