-- The required values that the feeds lack.
SELECT 'player_updates' AS feed, update_id, 'player_id' AS column_name FROM player_updates WHERE player_id IS NULL
UNION SELECT 'player_updates', update_id, 'full_name' FROM player_updates WHERE full_name IS NULL
UNION SELECT 'game_updates', update_id, 'game_id' FROM game_updates WHERE game_id IS NULL
