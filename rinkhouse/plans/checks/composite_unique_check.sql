-- The fact keys in the box-score feed that would occur twice.
WITH keys AS (
    SELECT 'player_game_stats' AS target_table, game_id, player_id AS member_id, count(*) AS batch_rows,
           (SELECT count(*) FROM player_game_stats AS s
            WHERE s.game_id = c.game_id AND s.player_id = c.player_id) AS stored_rows
    FROM (SELECT DISTINCT game_id, player_id, team_id FROM boxscore_lines) AS c
    GROUP BY game_id, player_id
    UNION ALL
    SELECT 'team_game_stats', game_id, team_id, 1,
           (SELECT count(*) FROM team_game_stats AS s WHERE s.game_id = c.game_id AND s.team_id = c.team_id)
    FROM (SELECT DISTINCT game_id, team_id FROM boxscore_lines) AS c
)
SELECT * FROM keys WHERE game_id IS NOT NULL AND member_id IS NOT NULL AND batch_rows + stored_rows > 1
