-- What a second try makes of each quarantined fact. New ids follow the order of the quarantine.
WITH held AS (
    SELECT 'player_game_stats' AS fact_table, *, player_id AS partner FROM quarantined_player_facts
    UNION ALL BY NAME
    SELECT 'team_game_stats' AS fact_table, *, team_id AS partner FROM quarantined_team_facts
), stored AS (
    SELECT 'player_game_stats' AS fact_table, id, game_id, player_id AS partner FROM player_game_stats
    UNION ALL
    SELECT 'team_game_stats', id, game_id, team_id FROM team_game_stats
), checked AS (
    SELECT *,
           [goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds, hits, power_play_goals, 0] AS sums,
           nullif(concat_ws(',',
               IF(game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games), 'games', NULL),
               IF(player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players), 'players', NULL),
               IF(team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams), 'teams', NULL)), '')
               AS missing_parents
    FROM held
), screened AS (
    SELECT *, CASE WHEN list_min(sums) < -2147483648 OR list_max(sums) > 2147483647 THEN 'bad_type'
                   WHEN missing_parents IS NOT NULL THEN 'unknown_reference' END AS reason
    FROM checked
), judged AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN game_id IS NULL OR partner IS NULL THEN 'loaded'
                WHEN count(*) OVER (PARTITION BY fact_table, game_id, partner, reason) > 1 THEN 'duplicate_in_batch'
                WHEN EXISTS (FROM stored AS s WHERE s.fact_table = f.fact_table AND s.game_id = f.game_id
                             AND s.partner = f.partner) THEN 'already_stored'
                ELSE 'loaded' END AS outcome
    FROM screened AS f
)
SELECT fact_table, quarantine_id,
       IF(outcome = 'loaded',
          coalesce(last_id, 0) + row_number() OVER (PARTITION BY fact_table, outcome ORDER BY quarantine_id), NULL) AS id,
       game_id, player_id, team_id, goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds,
       hits, power_play_goals, penalty_kill_success, missing_parents, outcome
FROM judged LEFT JOIN (SELECT fact_table, max(id) AS last_id FROM stored GROUP BY fact_table) USING (fact_table)
