-- The stored or next fact id of each game and player in the box-score feed.
WITH pairs AS (
    SELECT game_id, player_id, min(line_id) AS first_line, min(id) AS stored_id
    FROM boxscore_lines LEFT JOIN player_game_stats USING (game_id, player_id)
    WHERE game_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY game_id, player_id
)
SELECT game_id, player_id,
       coalesce(stored_id, row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_line)
                           + (SELECT coalesce(max(id), 0) FROM player_game_stats)) AS id,
       stored_id IS NULL AS is_new
FROM pairs
