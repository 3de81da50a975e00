-- The pairs of players with ten or more final games in one line-up.
WITH appearances AS (
    SELECT game_id, team_id, player_id, bool_or(goals > 0 OR assists > 0) AS scored
    FROM player_game_stats JOIN games USING (game_id)
    WHERE status = 'final'
    GROUP BY game_id, team_id, player_id
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games_together,
       count(*) FILTER (a.scored AND b.scored) AS both_scored
FROM appearances AS a JOIN appearances AS b USING (game_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY player_a, player_b
HAVING count(*) >= 10
