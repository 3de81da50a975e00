-- Each game's candidate facts, their violations, and the rows that get in.
WITH facts AS (
    SELECT game_id, player_id, team_id,
           [sum(goals), sum(assists), sum(shots), sum(plus_minus), sum(penalty_minutes), sum(time_on_ice_seconds), 0]
               AS sums
    FROM (SELECT DISTINCT * FROM boxscore_lines)
    GROUP BY ALL
), judged AS (
    SELECT game_id,
           list_min(sums) < -2147483648 OR list_max(sums) > 2147483647
           OR NOT ((game_id IS NULL OR game_id IN (SELECT game_id FROM games))
                AND (player_id IS NULL OR player_id IN (SELECT player_id FROM players))
                AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams)))
           OR (SELECT count(*) FROM facts AS o WHERE o.game_id = f.game_id AND o.player_id = f.player_id) > 1
           OR EXISTS (FROM player_game_stats AS s WHERE s.game_id = f.game_id AND s.player_id = f.player_id) AS violates
    FROM facts AS f
)
SELECT game_id, count(*) AS candidates, count(*) FILTER (violates) AS violations,
       IF(bool_or(violates), 0, count(*)) AS rows_written
FROM judged
GROUP BY game_id
