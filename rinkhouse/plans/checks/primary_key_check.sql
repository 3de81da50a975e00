-- The keys in the feeds that are null, repeated or stored.
WITH keys AS (
    SELECT 'players' AS target_table, player_id AS key_value, count(*) AS batch_rows,
           coalesce(player_id IN (SELECT player_id FROM players), false) AS already_stored
    FROM player_updates GROUP BY player_id
    UNION ALL
    SELECT 'games', game_id, count(*), coalesce(game_id IN (SELECT game_id FROM games), false)
    FROM game_updates GROUP BY game_id
)
SELECT * FROM keys WHERE key_value IS NULL OR batch_rows > 1 OR already_stored
